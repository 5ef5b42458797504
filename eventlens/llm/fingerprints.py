"""Document fingerprints by consistent weighted sampling.

A document's terms are its words, weighted by how often they occur. Each coordinate of the fingerprint samples
one term and a rounded weight with gamma-distributed random numbers that depend on the term and the coordinate
alone. Two documents agree in a coordinate with a probability equal to their generalised Jaccard similarity: the
smaller weights of all terms added up, divided by the larger ones added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import documents
from eventlens.llm.words import mix, text_blocks, word_hashes
from eventlens.operators.ordered import bucketing

COORDINATES = 128
_AT_ONCE = 8
_BLOCK_BYTES = 8 << 20
_CELLS = 1 << 16
_LOW = np.uint64((1 << 32) - 1)


def _gamma_quantiles(shares: np.ndarray) -> np.ndarray:
    """Where the Gamma(2, 1) distribution reaches the given shares: solve 1 - (1 + x) * exp(-x) = share."""
    x = np.sqrt(2 * shares)
    for _ in range(60):  # Newton's method
        x -= (1 - shares - (1 + x) * np.exp(-x)) / (x * np.exp(-x))
    return x


_GAMMA = _gamma_quantiles((np.arange(_CELLS) + 0.5) / _CELLS)
_LOG_GAMMA, _GAMMA = np.log(_GAMMA).astype(np.float32), _GAMMA.astype(np.float32)


def _log_gamma(bits: np.ndarray) -> np.ndarray:
    """The logarithm of Gamma(2, 1) numbers from 32 random bits, of which the upper 16 choose a quantile.

    Among the lowest quantiles, where the least of many samples lies, it is worked out from all bits.
    """
    out = _LOG_GAMMA.take(bits >> 16)
    low = np.flatnonzero(bits < 256 << 16)
    root = np.sqrt((2 * bits.ravel()[low].astype(np.float64) + 1) / _CELLS**2)
    out.ravel()[low] = np.log(root + root**2 / 3 + root**3 * 11 / 72)
    return out


def _samples(terms: np.ndarray, weights: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
    """For each weighted term and coordinate a sortable number: how far off its sample is, then which one it is.

    With r and c from Gamma(2, 1) and b from (0, 1), the weight is rounded down to exp(r * (t - b)), where
    t = floor(log(weight) / r + b). The term with the least c / exp(r * (t - b + 1)) is the document's sample.
    """
    seeds = mix((coordinates + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    bits = mix(terms[:, None] ^ seeds)
    low = (bits & _LOW).view(np.int64)
    r = _GAMMA.take(low & 0xFFFF)
    b = (low >> 16).astype(np.float32) / np.float32(_CELLS)
    t = np.floor(np.log(weights).astype(np.float32)[:, None] / r + b)
    off = (_log_gamma((bits >> np.uint64(32)).view(np.int64)) - r * (t - b + 1)).view(np.int32)
    order = off ^ ((off >> 31) | np.int32(-(1 << 31)))  # sorts as the numbers do when read as unsigned
    identity = (bits + t.astype(np.int32).astype(np.uint64)) * np.uint64(0xD1B54A32D192ED03) >> np.uint64(32)
    return (order.view(np.uint32).astype(np.uint64) << np.uint64(32)) | identity


def _block_fingerprints(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    words, first = word_hashes(data, offsets)
    texts = len(offsets) - 1
    out = np.zeros((texts, size), dtype=np.uint16)
    if not len(words):
        return out
    text = np.repeat(np.arange(texts), np.diff(first))
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])]))
    counts = np.diff(np.concatenate([new, [len(words)]]))
    # a word that is as frequent in several texts gets the same sample in all of them
    _, kind, place = np.unique(mix(words[new] + counts.astype(np.uint64)), return_index=True, return_inverse=True)
    terms, weights = words[new][kind], counts[kind].astype(np.float64)
    filled, starts = np.unique(text[new], return_index=True)
    for at in range(0, size, _AT_ONCE):
        coordinates = np.arange(at, min(at + _AT_ONCE, size), dtype=np.uint64)
        samples = np.concatenate([_samples(terms[i : i + 4096], weights[i : i + 4096], coordinates) for i in range(0, len(terms), 4096)])
        out[filled, at : at + len(coordinates)] = np.minimum.reduceat(samples.take(place, axis=0), starts, axis=0) & np.uint64(0xFFFF)
    return out


def text_fingerprints(texts: pa.Array, size: int = COORDINATES) -> np.ndarray:
    """A row of ``size`` 16-bit numbers for each text. Texts without words, null ones included, have only zeros."""
    found = [_block_fingerprints(data, offsets, size) for _, data, offsets in text_blocks(texts, _BLOCK_BYTES)]
    return np.concatenate([np.zeros((0, size), np.uint16), *found])


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of coordinates in which fingerprints agree: an estimate of the generalised Jaccard similarity."""
    return (left == right).mean(axis=1)


def _written(fingerprints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in fingerprints.astype("<u2")], pa.string())


def fingerprint_texts(docs: DataFrame, size: int = COORDINATES) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (hexadecimal, four digits for each coordinate) for every row.

    Equal texts have equal fingerprints, and so have texts with the same words in another order. A null text
    counts as empty.
    """

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _written(text_fingerprints(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(fingerprinted, "doc_id long, fingerprint string")


def _in_falling_order(docs: DataFrame) -> DataFrame:
    """Deal rows into ranges of ``doc_id``, each in falling order and followed by the first row of the next one.

    Returns ``range``, ``follows`` (true for the row that only ends the range), ``doc_id`` and ``text``. The row
    after the last is the first. Rows without an id come in ranges of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = bucketing(rows, "doc_id").apply(rows.where("doc_id is not null"), "doc_id", "range")
    firsts = sorted((r["range"], r["first"]) for r in known.groupBy("range").agg(F.max("doc_id").alias("first")).collect())
    ending = {}  # for the first id of a range, the range that it follows
    for i, (_, first) in enumerate(firsts):
        ending[first] = firsts[(i + 1) % len(firsts)][0]
    guests = known.where(F.col("doc_id").isin(list(ending)))
    if ending:
        looked_up = F.create_map(*[F.lit(x) for pair in ending.items() for x in pair])
        guests = guests.withColumn("range", F.element_at(looked_up, F.col("doc_id")))
    strays = rows.where("doc_id is null").withColumn("range", -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 20)))
    names = ["range", "follows", "doc_id", "text"]
    every = known.withColumn("follows", F.lit(False)).select(*names)
    every = every.unionByName(guests.withColumn("follows", F.lit(True)).select(*names))
    every = every.unionByName(strays.withColumn("follows", F.lit(False)).select(*names))
    return every.repartition("range").sortWithinPartitions("range", "follows", F.desc("doc_id"), "text")


def _compared(size: int, names: list[str]):
    """Pair each row with the one after it in its range."""

    def finish(rows: list[tuple[int | None, str, str | None]], upto: int) -> pa.RecordBatch:
        """``rows`` are ids, texts and the texts that follow; the last one is only there to be compared with."""
        edited = []
        for _, text, following in rows[:upto]:
            cut = len(text) // 3
            edited.append(text[: len(text) - cut] + (following or "")[:cut])
        # a text beside its copy: they share most terms, which are then sampled once
        texts = [x for pair in zip((x[1] for x in rows), edited) for x in pair] + [x[1] for x in rows[upto:]]
        found = text_fingerprints(pa.array(texts, pa.large_string()), size)
        own, new = np.concatenate([found[: 2 * upto : 2], found[2 * upto :]]), found[1 : 2 * upto : 2]
        follows = np.array([x[2] is not None for x in rows[:upto]], dtype=bool)
        alike = np.where(follows, likeness(own[:upto], own[1 : upto + 1] if len(own) > upto else own[:upto]), 0.0)
        columns = [
            pa.array([x[0] for x in rows[:upto]], pa.int64()),
            pa.array([len(x[1]) for x in rows[:upto]], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            _written(own[:upto]),
            _written(new),
            pa.array(likeness(own[:upto], new)),
            pa.array(alike),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, place, ended, held = [], None, False, 0
        for batch in batches:
            for at in range(0, len(batch), 64):
                for found, follows, doc, text in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns), strict=True):
                    if found == place and not ended and waiting and doc is not None:
                        waiting[-1] = (*waiting[-1][:2], text)
                    if found != place:
                        place, ended = found, False
                    if follows:
                        if not ended:
                            waiting.append((None, text, None))
                            yield finish(waiting, len(waiting) - 1)
                            waiting, held = [], 0
                        ended = True
                        continue
                    waiting.append((doc, text, None))
                    held += len(text)
                    if held > _BLOCK_BYTES // 2 and doc is None:
                        yield finish(waiting, len(waiting))
                        waiting, held = [], 0
                    elif held > _BLOCK_BYTES // 2 and len(waiting) > 1:
                        yield finish(waiting, len(waiting) - 1)
                        waiting, held = waiting[-1:], len(text)
        if waiting:
            yield finish(waiting, len(waiting))

    return compared


def compare_with_edited(docs: DataFrame, size: int = COORDINATES) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    In the copy, the last third of the characters gives way to as many from the start of the next text, in
    falling order of ``doc_id``; the last document is followed by the first. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next`` (likeness to the copy and to the next
    text). Null texts are empty. Rows that share an id follow one another in the order of their texts. Rows
    without an id have no next text: their copy ends early, and ``near_next`` is 0.
    """
    kinds = {
        "doc_id": "long", "n_chars": "long", "edited_sha256": "string", "fingerprint": "string",
        "edited_fingerprint": "string", "near_edited": "double", "near_next": "double",
    }
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return _in_falling_order(docs).mapInArrow(_compared(size, list(kinds)), schema)


def corpus_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like they are to an edited copy and to the next document."""
    return compare_with_edited(documents(spark, tables_dir))
