"""Benchmark passages in a corpus, found by greedy string tiling.

Documents and benchmark items that share a run of five words are tiled: the longest matches that do not
overlap are marked one after the other. The share of an item's words under tiles shows how much of it a
document holds, whatever the order of its parts.

Both tables stay in Spark. A bitmap of fixed size tells each task which three-word runs the benchmark may
hold; of a document, only the words under such runs are joined with the items. Equal texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace, documents
from eventlens.llm.words import mix, text_blocks, word_hashes
from eventlens.tables import table_path

SEED_WORDS = 5
TILE_WORDS = 3
COVERAGE = 0.8
BITMAP_BITS = 1 << 23
_STEP = 0x5851F42D4C957F2D
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_GAP = np.zeros(1, np.uint64)  # stands for the words between two runs


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RunHashes:
    """Karp-Rabin hashes of the runs of a word sequence, for runs of any size."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(_STEP, len(words)), out=self.sums[1:])
        self.inverses = _powers(_STEP_INVERSE, len(words))

    def of(self, size: int) -> np.ndarray:
        count = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:count]) * self.inverses[:count])


def _free_runs(used: np.ndarray, size: int) -> np.ndarray:
    """Starts of the runs of ``size`` words of which none is used."""
    sums = np.concatenate([[0], np.cumsum(used)])
    return np.flatnonzero(sums[size:] == sums[: max(len(sums) - size, 0)])


def tile(document: np.ndarray, item: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: ``(place in item, place in document, words)``.

    The longest match of at least ``least`` free words is marked first; of several, the first in the item and
    then in the document. Its length is found by halving, so that matches are never listed in pairs.
    """
    hashes, wanted = RunHashes(document), RunHashes(item)
    used_doc, used_item, tiles = np.zeros(len(document), bool), np.zeros(len(item), bool), []

    def common(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Free runs of the item and the document whose hash the other side has too, and the hashes."""
        mine, theirs = _free_runs(used_item, size), _free_runs(used_doc, size)
        own, other = wanted.of(size)[mine], hashes.of(size)[theirs]
        held = np.isin(other, own)
        theirs, other = theirs[held], other[held]
        held = np.isin(own, other)
        return mine[held], own[held], theirs, other

    longest = min(len(document), len(item))
    while longest >= least:
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[0]) else (low, middle - 1)
        if low < least:
            break
        size = low
        mine, own, theirs, other = common(size)
        order = np.argsort(other, kind="stable")
        theirs, other = theirs[order], other[order]
        begin, end = np.searchsorted(other, own, "left"), np.searchsorted(other, own, "right")
        reached: dict[int, int] = {}  # where the search for a free run of each hash goes on
        for i, a, b in zip(mine.tolist(), begin.tolist(), end.tolist(), strict=True):
            if used_item[i : i + size].any():
                continue
            k = reached.get(a, a)
            while k < b and used_doc[theirs[k] : theirs[k] + size].any():
                k += 1
            reached[a] = k
            if k < b:
                j = int(theirs[k])
                used_item[i : i + size] = used_doc[j : j + size] = True
                tiles.append((i, j, size))
        longest = size - 1
    return tiles


def _whole(words: np.ndarray) -> np.ndarray:
    """One hash for a sequence that is shorter than a seed."""
    return mix(RunHashes(words).of(len(words)) + np.uint64(len(words)))


def _item_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An item's words, distinct seeds and distinct runs that a tile may start with."""
    if len(words) < SEED_WORDS:
        return words, _whole(words), _whole(words)
    hashes = RunHashes(words)
    return words, np.unique(hashes.of(SEED_WORDS)), np.unique(hashes.of(TILE_WORDS))


def _found_runs(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A document's words that the benchmark may hold, with a gap after each stretch of them, and its seeds."""
    none = words[:0]
    if len(words) < SEED_WORDS:
        whole = _whole(words)
        return (words, whole, none) if known[whole % BITMAP_BITS].all() else (none, none, none)
    hashes = RunHashes(words)
    near = known[hashes.of(TILE_WORDS) % BITMAP_BITS]
    steps = SEED_WORDS - TILE_WORDS + 1
    seeds = np.logical_and.reduce([near[k : len(near) - steps + 1 + k] for k in range(steps)])
    if not seeds.any():
        return none, none, none
    covered = np.zeros(len(words) + 1, bool)
    for k in range(TILE_WORDS):
        covered[k : k + len(near)] |= near
    kept = covered.copy()
    kept[1:] |= covered[:-1]
    shown = np.where(covered, np.concatenate([words, _GAP]), _GAP)[kept]
    return shown, np.unique(hashes.of(SEED_WORDS)[seeds]), none


_LISTS = pa.list_(pa.int64())


def _run_table(runs):
    """Map rows of a key and a text to the key and three lists of hashes; rows without seeds are left out."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                words, first = word_hashes(data, offsets)
                found = [
                    (row + t, *runs(words[a:b])) for t, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)) if b > a
                ]
                found = [f for f in found if len(f[2])]
                lists = [pa.array([f[c].view(np.int64) for f in found], _LISTS) for c in (1, 2, 3)]
                size = pa.array([int(np.count_nonzero(f[1])) for f in found], pa.int64())
                keys = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, size, *lists], names=["key", "size", "words", "seeds", "runs"])

    return mapped


_RUNS = "key binary, size long, words array<long>, seeds array<long>, runs array<long>"


def _bitmap(runs: DataFrame) -> np.ndarray:
    """Which hashes, by their remainder, a table holds. Its size does not depend on the table's."""
    place = F.col("run").bitwiseAND(BITMAP_BITS - 1) + 1
    places = runs.select(F.explode("runs").alias("run")).select(place.alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(bytes(row["bits"]), np.uint8)
        out[(row["part"] - 1) * len(bits) : row["part"] * len(bits)] = bits
    return np.unpackbits(out, bitorder="little").view(bool)


def _tiled(coverage: float):
    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(len(batch)):
                text, item = (batch.column(c)[row].values.to_numpy().view(np.uint64) for c in (2, 3))
                tiles = [(0, 0, len(item))] if len(item) < SEED_WORDS else tile(text, item)
                share = sum(t[2] for t in tiles) / len(item)
                if share >= coverage:
                    found.append((row, share, len(tiles)))
            rows = pa.array([f[0] for f in found], pa.int64())
            columns = [batch.column(0).take(rows), batch.column(1).take(rows)]
            columns += [pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["text_key", "item_key", "coverage", "tiles"])

    return tiled


def _text_key(text: str = "text"):
    return F.unhex(F.md5(F.col(text).cast("string")))


def leaking_texts(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``text_key``, ``item_key``, ``coverage`` and ``tiles`` for each text and item that match.

    The keys are MD5 sums. A pair is tiled only if it shares a seed and the text has enough words that occur
    in benchmark runs at all, which rules out most pairs with a common phrase.
    """
    work = Workspace(docs.sparkSession, "benchmark-leaks")
    texts = benchmark.select(_text_key().alias("key"), F.col("text").cast("string")).where("text is not null")
    items = work.store(texts.dropDuplicates(["key"]).mapInArrow(_run_table(_item_runs), _RUNS), "items")
    known = _bitmap(items)
    texts = docs.select(_text_key().alias("key"), F.col("text").cast("string")).where("text is not null")
    found = texts.mapInArrow(_run_table(lambda words: _found_runs(words, known)), _RUNS)
    found = work.store(found.drop("runs").dropDuplicates(["key"]), "texts")

    seeds = items.select(F.col("key").alias("item_key"), F.col("size").alias("wanted"), F.explode("seeds").alias("seed"))
    pairs = found.select(F.col("key").alias("text_key"), "size", F.explode("seeds").alias("seed")).join(seeds, "seed")
    pairs = pairs.where(F.col("size") >= coverage * F.col("wanted")).select("text_key", "item_key").distinct()
    pairs = pairs.join(found.select(F.col("key").alias("text_key"), F.col("words").alias("text_words")), "text_key")
    pairs = pairs.join(items.select(F.col("key").alias("item_key"), F.col("words").alias("item_words")), "item_key")
    pairs = pairs.select("text_key", "item_key", "text_words", "item_words")
    return pairs.mapInArrow(_tiled(coverage), "text_key binary, item_key binary, coverage double, tiles int")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of documents and benchmark items of which the document holds ``coverage`` or more.

    Returns ``doc_id``, ``item_id``, ``coverage`` and the number of ``tiles``, once for each row of ``docs``;
    repeated rows of ``benchmark`` count once. Null and empty texts hold nothing. An item of fewer than five
    words occurs by chance within longer texts, so it matches only texts that consist of it.
    """
    found = leaking_texts(docs, benchmark, coverage)
    ids = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _text_key().alias("item_key")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"))
    return texts.join(found.join(ids, "item_key"), "text_key").select("doc_id", "item_id", "coverage", "tiles")


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Keep the rows of ``docs`` that hold no benchmark item, with all their columns; see ``benchmark_leaks``.

    Rows without a text stay, and so do all copies of a row that stays.
    """
    leaks = leaking_texts(docs, benchmark, coverage).select(F.col("text_key").alias("_leaking_text")).distinct()
    return docs.join(leaks, _text_key() == F.col("_leaking_text"), "left_anti")


def corpus_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds four fifths or more of a benchmark item, and the item."""
    return benchmark_leaks(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
