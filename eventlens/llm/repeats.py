"""Passages that repeat anywhere in a corpus, byte for byte.

Every string of ``length`` bytes is represented by its anchor: of the 40-byte strings in it, the one with the
lowest hash. Equal strings have equal anchors in the same place, so only strings whose anchor occurs twice
in the corpus can repeat. The texts around those anchors are suffix-sorted in both directions, deep-shallow:
multikey quicksort for the first bytes, blind tries for what still ties. Two strings are equal where the
common prefixes on both sides of their anchors add up to their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace, documents
from eventlens.llm.words import text_blocks

LENGTH = 100
ANCHOR = 40
GROUP_BYTES = 4 << 20
SHALLOW_WORDS = 2
_RANDOM = np.random.default_rng(40)
_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _RANDOM.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every 40-byte string, put together from those of 32 and 8 bytes."""
    sums, size = {1: _CODES[data]}, 1
    while size < 32:
        part = sums[size]
        sums[2 * size] = part[:-size] * _FACTORS[size.bit_length()] + part[size:]
        size *= 2
    count = len(data) - ANCHOR + 1
    out = sums[32][:count] * _FACTORS[7] + sums[8][32 : 32 + count]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor hash: ``(hashes of all places, hash, start, end)``, and the
    hashes that occur at several places of one run."""
    hashes, wide = _anchor_hashes(data), length - ANCHOR + 1
    least, size = hashes, 1
    while 2 * size <= wide:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    count = len(hashes) - wide + 1
    least = np.minimum(least[:count], least[wide - size : wide - size + count])
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    goes_on = (least[1:] == least[:-1]) & (hashes[: count - 1] == least[:-1])
    return hashes, least[start], start, np.append(start[1:], count), least[:-1][goes_on]


def _anchors(length: int, groups: int, parts: int):
    """Pack the anchor hashes of each group of documents by the part that will count them."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            keys = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                for i in range(len(offsets) - 1):
                    text = data[offsets[i] : offsets[i + 1]]
                    if len(text) >= length:
                        _, hashes, _, _, again = anchor_runs(text, length)
                        found += [hashes, again]
                        owner.append(np.full(len(hashes) + len(again), keys[row + i] % groups))
            hashes, group = np.concatenate(found), np.concatenate(owner)
            part = (hashes >> np.uint64(16)).astype(np.int64) % parts
            order = np.lexsort((group, part))
            hashes, group, part = hashes[order], group[order], part[order]
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(group) != 0)) + 1
            first = np.concatenate([[0], cuts]) if len(hashes) else cuts
            packed = [x.tobytes() for x in np.split(hashes, cuts)] if len(hashes) else []
            columns = [pa.array(part[first]), pa.array(group[first]), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "group", "hashes"])

    return anchors


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each group of documents those of its anchor hashes that occur twice in the corpus."""
    groups, packed = [np.empty(0, np.int64)], []
    for batch in batches:
        lengths = [len(x) // 8 for x in batch.column(2).to_pylist()]
        groups.append(np.repeat(batch.column(1).to_numpy(), lengths))
        packed += batch.column(2).to_pylist()
    hashes, group = np.frombuffer(b"".join(packed), np.uint64), np.concatenate(groups)
    order = np.argsort(hashes)
    hashes, group = hashes[order], group[order]
    same = hashes[1:] == hashes[:-1]
    twice = np.append(same, False) | np.append(False, same) if len(hashes) else np.empty(0, bool)
    hashes, group = hashes[twice], group[twice]
    order = np.argsort(group, kind="stable")
    hashes, group = hashes[order], group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    first = np.concatenate([[0], cuts]) if len(group) else cuts
    packed = [np.unique(x).tobytes() for x in np.split(hashes, cuts)] if len(group) else []
    yield pa.RecordBatch.from_arrays([pa.array(group[first]), pa.array(packed, pa.binary())], names=["group", "hashes"])


_CONTEXT = "anchor long, doc long, key long, start int, at int, strings int, text binary"


def _contexts(length: int):
    """The texts around repeated anchors, for one group of documents.

    A context holds ``strings`` strings that start one after the other from ``start``; their anchor is ``at``
    bytes on. Of equal contexts in the group only the first goes on: the others repeat for certain, and are
    returned without an anchor, those that touch as one.
    """

    def contexts(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        copies = {k for k in repeated.column("copy").to_pylist() if k is not None}
        packed = b"".join(x for x in repeated.column("hashes").to_pylist() if x)
        known = np.unique(np.frombuffer(packed, np.uint64))
        out: dict[str, list] = {n: [] for n in ("anchor", "doc", "key", "start", "at", "strings", "text")}
        seen: set[tuple[bytes, int]] = set()
        last = None
        rows = texts.select(["doc", "key", "text"]).combine_chunks().sort_by([("doc", "ascending"), ("key", "ascending")])
        for doc, key, text in zip(*(rows.column(i) for i in range(3)), strict=True):
            doc, key, text = doc.as_py(), key.as_py(), (text.as_py() or "").encode()
            if key in copies or key == last or len(text) < length or not len(known):
                continue
            last = key
            hashes, value, start, end, _ = anchor_runs(np.frombuffer(text, np.uint8), length)
            place = np.minimum(np.searchsorted(known, value), len(known) - 1)
            found = known[place] == value
            value, start, end = value[found], start[found], end[found]
            here: list[dict] = []
            while len(value):
                ahead = start[:, None] + np.arange(length - ANCHOR + 1)
                at = (hashes[ahead] == value[:, None]).argmax(axis=1)
                stop = np.minimum(end, start + at + 1)
                for h, a, b, c in zip(value.view(np.int64).tolist(), start.tolist(), at.tolist(), stop.tolist(), strict=True):
                    context = text[a : c + length - 1]
                    if (context, b) not in seen:
                        seen.add((context, b))
                        for name, x in zip(out, (h, doc, key, a, b, c - a, context), strict=True):
                            out[name].append(x)
                    else:
                        here.append({"start": a, "end": c})
                rest = stop < end
                value, start, end = value[rest], stop[rest], end[rest]
            for a, c in merged(here):
                for name, x in zip(out, (None, doc, key, a, 0, c - a, None), strict=True):
                    out[name].append(x)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
        return pa.table([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], names=list(out))

    return contexts


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The order of different strings of equal length.

    A node only knows the place where its strings part. So an insertion walks down without comparing,
    compares once with the string it ends at, and branches off where the two differ.
    """
    size, root = len(strings[0]), 0
    for number in range(1, len(strings)):
        new, node = strings[number], root
        while not isinstance(node, int):
            step = new[node[0]]
            node = node[1][step] if step in node[1] else next(iter(node[1].values()))
        other = strings[node]
        differ = int.from_bytes(new, "big") ^ int.from_bytes(other, "big")
        place = size - (differ.bit_length() + 7) // 8
        above, node = None, root
        while not isinstance(node, int) and node[0] < place:
            above, node = node, node[1][new[node[0]]]
        if not isinstance(node, int) and node[0] == place:
            node[1][new[place]] = number
            continue
        branch = (place, {new[place]: number, other[place]: node})
        if above is None:
            root = branch
        else:
            above[1][new[above[0]]] = branch
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, int):
            order.append(node)
        else:
            stack += [node[1][c] for c in sorted(node[1], reverse=True)]
    return order


def deep_shallow_sort(groups: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort byte rows within their groups.

    Returns the order, and for each place in it the length of the prefix shared with the row before (-1 where
    a group begins).
    """
    width = -(-rows.shape[1] // 8) * 8
    padded = np.zeros((len(rows), width), np.uint8)
    padded[:, : rows.shape[1]] = rows
    words = padded.view(">u8").astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    tied = np.concatenate([[False], groups[order][1:] == groups[order][:-1]])
    for word in range(min(SHALLOW_WORDS, words.shape[1])):  # multikey quicksort: only rows that tie go on
        part = np.cumsum(~tied)
        open_ = np.flatnonzero(tied | np.append(tied[1:], False))
        value = words[order[open_], word]
        step = np.lexsort((value, part[open_]))
        order[open_] = order[open_][step]
        value = words[order, word]
        tied[1:] &= value[1:] == value[:-1]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], tied, [False]]).astype(np.int8)))
    for first, end in zip((edges[::2] - 1).tolist(), edges[1::2].tolist(), strict=True):
        members: dict[bytes, list[int]] = {}
        for i in order[first:end].tolist():
            members.setdefault(padded[i].tobytes(), []).append(i)
        if len(members) > 1:
            strings = list(members)
            order[first:end] = [i for s in blind_trie_order(strings) for i in members[strings[s]]]
    differ = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    shared[groups[order[1:]] != groups[order[:-1]]] = -1
    return order, np.concatenate([[-1], shared])


def _classes(order: np.ndarray, shared: np.ndarray, size: int) -> np.ndarray:
    """Rows with the same first ``size`` bytes get the same number."""
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(shared < size)
    return out


def _later_strings(length: int):
    """Spans made of strings that also start earlier: a smaller document, or earlier in the same one."""
    side = length - ANCHOR

    def resolve(part: pa.Table) -> pa.Table:
        part = part.combine_chunks().sort_by([("doc", "ascending"), ("key", "ascending"), ("start", "ascending")])
        anchor, key, start, at, strings = (part.column(n).to_numpy() for n in ("anchor", "key", "start", "at", "strings"))
        texts = part.column("text").to_pylist()
        data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        size = np.array([len(t) for t in texts])
        begin = np.cumsum(size) - size
        before = at[:, None] - 1 - np.arange(side)
        after = at[:, None] + ANCHOR + np.arange(side)
        left = np.where(before >= 0, data[begin[:, None] + np.maximum(before, 0)], 0).astype(np.uint8)
        right = np.where(after < size[:, None], data[np.minimum(begin[:, None] + after, len(data) - 1)], 0).astype(np.uint8)
        lefts, rights = deep_shallow_sort(anchor, left), deep_shallow_sort(anchor, right)
        repeats = np.zeros((len(anchor), side + 2), bool)  # by number of string in the context, from 1
        for bytes_before in range(side + 1):
            number = at - bytes_before
            rows = np.flatnonzero((number >= 0) & (number < strings))
            both = _classes(*lefts, bytes_before)[rows] << 32 | _classes(*rights, side - bytes_before)[rows]
            _, first, of = np.unique(both, return_index=True, return_inverse=True)
            later = first[of] != np.arange(len(rows))
            repeats[rows[later], number[rows[later]] + 1] = True
        change = np.diff(np.pad(repeats, ((0, 0), (0, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(change == 1)
        _, end = np.nonzero(change == -1)
        return pa.table([pa.array(key[row]), pa.array(start[row] + first), pa.array(start[row] + end + length - 1)], names=_SPAN)

    return resolve


_SPAN = ["key", "start", "end"]


def _spans(length: int):
    resolve = _later_strings(length)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:  # sorted by anchor: whole anchors are resolved together, a few thousand at a time
            anchors = batch.column(0).to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if waiting and len(anchors) and size + last >= 20_000:
                if last or waiting[-1].column(0)[-1].as_py() != anchors[0]:
                    yield from resolve(pa.Table.from_batches([*waiting, batch.slice(0, last)])).to_batches()
                    waiting, size, batch = [], 0, batch.slice(last)
            waiting.append(batch)
            size += len(batch)
        if size:
            yield from resolve(pa.Table.from_batches(waiting)).to_batches()

    return spans


def repeated_spans(work: Workspace, rows: DataFrame, length: int) -> DataFrame:
    """``(key, spans)``: for each text with repeats the bytes to remove, as unordered ``start`` and ``end``.

    ``rows`` has ``doc`` (order of documents), ``key`` (one for each document), ``digest`` (equal for equal
    texts) and ``text``. A whole text that equals an earlier one is one span.
    """
    ids = work.store(rows.select("doc", "key", "digest", F.octet_length("text").alias("size")), "ids")
    total = ids.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = max(256, total // GROUP_BYTES)
    first = ids.groupBy("digest").agg(F.min(F.struct("doc", "key")).alias("first"))
    copies = ids.join(first, "digest").where("key <> first.key").select("key", "size")
    copies = work.store(copies.distinct(), "copies")
    texts = rows.select("doc", "key", "text", (F.col("key") % groups).alias("group"))
    packed = rows.select("key", "text").mapInArrow(_anchors(length, groups, groups), "part long, group long, hashes binary")
    repeated = packed.repartition(groups, "part").mapInArrow(_repeated, "group long, hashes binary")
    nothing = F.lit(None)
    known = repeated.select("group", "hashes", nothing.cast("long").alias("copy")).unionByName(
        copies.select((F.col("key") % groups).alias("group"), nothing.cast("binary").alias("hashes"), F.col("key").alias("copy"))
    )
    contexts = texts.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(_contexts(length), _CONTEXT)
    contexts = work.store(contexts, "contexts")
    here = contexts.where("anchor is null").select("key", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    open_ = contexts.where("anchor is not null").repartition("anchor").sortWithinPartitions("anchor")
    spans = open_.mapInArrow(_spans(length), "key long, start long, end long")
    whole = copies.where(F.col("size") >= length).select("key", F.lit(0).alias("start"), F.col("size").alias("end"))
    every = work.store(spans.union(here).union(whole), "spans")
    work.drop(contexts)
    return every.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """The columns of ``docs``, renamed to their positions so that none clashes, and last the spans."""
    columns = [f"c{i}" for i in range(len(docs.columns))]
    text, doc_id = (F.col(columns[docs.columns.index(name)]) for name in ("text", "doc_id"))
    order = F.coalesce(doc_id.cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    rows = docs.toDF(*columns).select("*", text.alias("text"), order, F.md5(F.coalesce(text, F.lit(""))).alias("digest"))
    rows = rows.withColumn("key", F.abs(F.xxhash64("doc", "digest") % (1 << 62)))
    spans = repeated_spans(Workspace(docs.sparkSession, "repeats"), rows.select("doc", "key", "digest", "text"), length)
    return rows.select(*columns, "key").join(spans.hint("shuffle_hash"), "key", "left").select(*columns, "spans")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from ``text`` every passage of ``length`` bytes or more that an earlier text holds too.

    Other columns stay; ``n_chars`` is set to the new length if there is one. A letter goes only if all its
    bytes do. Documents of which nothing is left keep their row with an empty text.
    """
    names = docs.columns
    place, count = names.index("text"), len(names)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place).to_pylist(), batch.column(count).to_pylist(), strict=True):
                if spans:
                    raw, cuts = text.encode(), []
                    for start, end in merged(spans):
                        while start < end and raw[start] & 0xC0 == 0x80:
                            start += 1
                        while end < len(raw) and end > start and raw[end] & 0xC0 == 0x80:
                            end -= 1
                        cuts.append((start, end))
                    text = without(raw, cuts).decode()
                texts.append(text)
            columns = batch.columns[:count]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kept = _with_spans(docs, length).mapInArrow(removed, docs.schema)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What removing repeats does to each text, as UTF-8 bytes.

    Removes every byte under a string of ``length`` bytes that also starts earlier, in a document with a
    smaller ``doc_id`` or earlier in the same one. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256`` of what is left. Null texts are empty. Rows with the same id
    and text count as one document; a null id comes last.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw, cuts = (text or "").encode(), merged(spans)
                left = without(raw, cuts)
                rows.append((doc, len(raw), len(raw) - len(left), len(cuts), hashlib.sha256(left).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_spans(texts, length).mapInArrow(reported, schema)


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 100 bytes or more in all documents."""
    return repeat_report(documents(spark, tables_dir), 100)
