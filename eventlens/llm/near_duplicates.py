"""Near-duplicate documents by circulant MinHash.

Two fixed permutations give a whole signature: the first scatters a document's word shingles over a
ring, the second ranks the ring's places, and coordinate k is the lowest rank when the ranks are
turned by k places. Documents that agree on a band of coordinates are compared on their signatures;
promising pairs are then confirmed on the full shingle sets, and groups are connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import Workspace, documents
from eventlens.llm.words import mix, text_shingles

SHINGLE_WORDS = 5
RING = 1 << 20
COORDINATES = 256
COMPARED_ROWS = 512
BEST_PARTNERS = 4
CELL_ROWS = 2048


def band_rows(similarity: float, coordinates: int = COORDINATES, missed: float = 1e-4) -> int:
    """The most coordinates a band can have while a pair of this similarity is missed by all bands with
    probability ``missed`` at most."""
    for rows in range(16, 1, -1):
        if (1 - similarity**rows) ** (coordinates // rows) <= missed:
            return rows
    return 1


@lru_cache(maxsize=1)
def _turned_ranks() -> np.ndarray:
    """Row s holds the ranks of the places s, s + 1, ... of the ring: a view, not a copy."""
    ranks = np.random.default_rng(71).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:COORDINATES]]), COORDINATES)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of one document's signature."""
    ranks = _turned_ranks()
    places = (mix(shingles ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)
    out = np.full(COORDINATES, RING, dtype=np.uint32)
    for i in range(0, len(places), 256):
        np.minimum(out, ranks[places[i : i + 256]].min(axis=0), out=out)
    return out


_SKETCH = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"


def _sketch(rows: int):
    """Signatures, of which the low byte of every coordinate is kept, and their band buckets: a bucket's last
    eight bits are the number of its band, the others a hash of the band's bytes."""
    weights = np.random.default_rng(72).integers(1, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)
    bands = COORDINATES // rows
    numbers = np.arange(bands, dtype=np.uint64)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, low, keys = [], [], [], []
            seen: dict[bytes, tuple] = {}
            for shingles in text_shingles(batch.column(1), SHINGLE_WORDS):
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), low.append(None), keys.append(None)
                    continue
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                if digest not in seen:
                    full = signature(shingles).astype(np.uint8)
                    parts = full[: bands * rows].reshape(bands, rows).astype(np.uint64)
                    band = mix((parts * weights).sum(axis=1, dtype=np.uint64)) >> np.uint64(8) << np.uint64(8)
                    seen[digest] = (full.tobytes(), (band | numbers).view(np.int64))
                digests.append(digest)
                low.append(seen[digest][0]), keys.append(seen[digest][1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(low, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "signature", "bands"],
            )

    return sketches


def _alike(signs: np.ndarray, sign: np.ndarray) -> np.ndarray:
    """Estimated similarity to each row; of every coordinate only the low byte is kept."""
    return (np.count_nonzero(signs == sign, axis=1) / COORDINATES - 1 / 256) / (1 - 1 / 256)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _best_partners(least: float):
    """For each document of a band bucket its best partners among those just before it.

    The rows come sorted by bucket and signature, so alike documents lie close together, in an order that
    differs from band to band. What this finds ties most groups together at a cost in proportion to the
    rows; ``_links_across`` finds the links that are left.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, ids, signs = None, np.empty(0, np.int64), np.empty((0, COORDINATES), np.uint8)
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            docs = batch.column(1).to_numpy(zero_copy_only=False)
            rows = _signatures(batch.column(2))
            out_a, out_b, out_s = [], [], []
            edges = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if start == end:
                    continue
                if keys[start] != bucket:
                    bucket, ids, signs = keys[start], ids[:0], signs[:0]
                before = len(ids)
                ids, signs = np.concatenate([ids, docs[start:end]]), np.concatenate([signs, rows[start:end]])
                for i in range(max(before, 1), len(ids)):
                    lo = max(0, i - COMPARED_ROWS)
                    alike = _alike(signs[lo:i], signs[i])
                    near = np.flatnonzero(alike >= least)
                    if len(near) > BEST_PARTNERS:
                        near = near[np.argpartition(-alike[near], BEST_PARTNERS)[:BEST_PARTNERS]]
                    out_a += [int(ids[i])] * len(near)
                    out_b += ids[lo + near].tolist()
                    out_s += alike[near].tolist()
                ids, signs = ids[-COMPARED_ROWS:], signs[-COMPARED_ROWS:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64()), pa.array(out_s, pa.float64())],
                names=["x", "y", "alike"],
            )

    return pairs


def _likely_pairs(cell: pa.Table, least: float, rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """The searching rows of a cell, each with the rows of other groups that look alike enough.

    A pair counts only in the first band that it shares, and only once where both documents search.
    """
    bands = COORDINATES // rows
    doc, root, searching, outside, band = (cell.column(i).to_numpy() for i in range(1, 6))
    signs = _signatures(cell.column(6))
    others = np.flatnonzero(~searching)
    other_signs = signs[others]
    for i in np.flatnonzero(searching).tolist():
        asked = (root[others] != root[i]) & (~outside[others] | (doc[others] < doc[i]))
        near = np.flatnonzero((_alike(other_signs, signs[i]) >= least) & asked)
        same = (other_signs[near, : bands * rows] == signs[i, : bands * rows]).reshape(-1, bands, rows).all(axis=2)
        yield i, others[near[same[:, band[i]] & ~same[:, : band[i]].any(axis=1)]]


def _each_cell(found):
    """Apply ``found`` to the rows of each cell; the rows come sorted by cell."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                if waiting and waiting[0].column(0)[0].as_py() != cell[start]:
                    yield from found(pa.Table.from_batches(waiting)).to_batches()
                    waiting = []
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield from found(pa.Table.from_batches(waiting)).to_batches()

    return cells


def _rows_alike(least: float, rows: int):
    """The rows of a cell that look like a row of another group."""

    def alike(cell: pa.Table) -> pa.Table:
        kept = np.zeros(len(cell), bool)
        for i, near in _likely_pairs(cell, least, rows):
            kept[near] = True
            kept[i] |= len(near) > 0
        return cell.filter(pa.array(kept))

    return _each_cell(alike)


def _links_across(least: float, rows: int, percent: int):
    """Links between the groups of a cell, confirmed on the full shingle sets.

    Groups that a link of the cell has joined are not compared again, so a cell has fewer links than rows.
    """

    def links(cell: pa.Table) -> pa.Table:
        doc, root = cell.column(1).to_numpy(), cell.column(2).to_numpy().copy()
        sets = [s for chunk in cell.column(7).chunks for s in text_shingles(chunk, SHINGLE_WORDS)]
        a, b = [], []
        for i, near in _likely_pairs(cell, least, rows):
            for j in near.tolist():
                if root[i] == root[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    a.append(int(doc[i])), b.append(int(doc[j]))
                    root[root == root[j]] = root[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _each_cell(links)


def _cells(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """The comparisons that buckets with several groups still need: ``(cell, doc_id, root, searching, outside, band)``.

    Documents ``outside`` a bucket's largest group search the whole bucket. Both the searching and the
    searched rows are dealt into parts of about ``CELL_ROWS``, and a cell is one part of each, so no task
    holds a whole bucket and the largest group is not compared with itself.
    """
    rooted = entries.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rooted = rooted.select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    largest = (
        rooted.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), F.max(F.struct("count", "root")).alias("top"))
        .where("size > top.count")
        .select(
            "bucket",
            F.col("top.root").alias("top"),
            F.ceil(F.col("size") / CELL_ROWS).cast("int").alias("parts"),
            F.ceil((F.col("size") - F.col("top.count")) / CELL_ROWS).cast("int").alias("searches"),
        )
    )
    mixed = rooted.join(largest, "bucket")

    def dealt(rows: DataFrame, own: str, other: str, searching: bool) -> DataFrame:
        spread = rows.select(
            "*",
            F.pmod(F.xxhash64("doc_id"), F.col(own)).cast("int").alias("own"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"),
        )
        part, search = ("other", "own") if searching else ("own", "other")
        return spread.select(
            F.xxhash64("bucket", part, search).alias("cell"),
            "doc_id",
            "root",
            F.lit(searching).alias("searching"),
            (F.col("root") != F.col("top")).alias("outside"),
            F.col("bucket").bitwiseAND(255).cast("int").alias("band"),
        )

    return dealt(mixed, "parts", "searches", False).union(dealt(mixed.where("root <> top"), "searches", "parts", True))


def _confirm(percent: int):
    """Keep the pairs whose full shingle sets share at least ``percent`` hundredths of their union."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sets = zip(text_shingles(batch.column(2), SHINGLE_WORDS), text_shingles(batch.column(3), SHINGLE_WORDS), strict=True)
            for left, right in sets:
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirmed


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``similarity`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept`` (the row's own id is
    that id). A text of fewer than five words is one shingle. Null, empty and blank texts have no shingle
    and link with nothing. Rows that repeat an id count as one document with several texts.

    Equal sets are one class before anything is compared, so large groups of copies cost one grouped
    minimum. Each document's best partner is confirmed first. Then all likely pairs whose groups are still apart
    are confirmed where their rows meet, so only links are written, not pairs.
    """
    percent = round(100 * similarity)
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    rows = band_rows(similarity)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = work.store(texts.mapInArrow(_sketch(rows), _SKETCH), "sketches")
    classes = (
        sketched.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    first = sketched.select("doc_id", "digest", "signature", "bands").join(
        classes.withColumnRenamed("digest", "d"), F.expr("digest = d and doc_id = class_id"), "left_semi"
    )
    first = work.store(first.dropDuplicates(["doc_id", "digest"]), "classes")

    entries = first.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    crowded = work.store(entries.join(shared.select("bucket"), "bucket", "left_semi"), "crowded")
    signs = first.select("doc_id", "signature")
    least = similarity - 3.5 * math.sqrt(similarity * (1 - similarity) / COORDINATES)
    likely = (
        crowded.join(signs, "doc_id")
        .select("bucket", "doc_id", "signature")
        .repartitionByRange("bucket", "signature")
        .sortWithinPartitions("bucket", "signature", "doc_id")
        .mapInArrow(_best_partners(least), "x long, y long, alike double")
        .where("x <> y")
    )
    a, b = F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    best = likely.select(a, b, "alike").groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b"))
    involved = crowded.select("doc_id").distinct()
    compared = work.store(texts.join(involved.hint("shuffle_hash"), "doc_id", "left_semi"), "compared-texts")

    def links(pairs: DataFrame) -> DataFrame:
        left = compared.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
        right = compared.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
        joined = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return work.store(joined.mapInArrow(_confirm(percent), "a long, b long"), "links")

    roots = connected_components(work, links(best))
    cells = _cells(crowded, roots).join(signs, "doc_id")
    cells = cells.select("cell", "doc_id", "root", "searching", "outside", "band", "signature").repartition("cell")
    alike = work.store(cells.sortWithinPartitions("cell").mapInArrow(_rows_alike(least, rows), cells.schema), "alike")
    with_texts = alike.join(compared, "doc_id").select(*alike.columns, "text").repartition("cell").sortWithinPartitions("cell")
    across = work.store(with_texts.mapInArrow(_links_across(least, rows, percent), "a long, b long"), "links-across")
    if not across.isEmpty():
        roots = connected_components(work, roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(across))

    grouped = classes.join(roots, F.col("class_id") == F.col("node"), "left")
    grouped = grouped.select("digest", F.coalesce("root", "class_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (
        sketched.select("doc_id", "n_shingles", "digest")
        .join(grouped, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"),
        )
    )


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.85."""
    return near_duplicate_groups(documents(spark, tables_dir), 0.85)


def keep_first_of_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, with all its columns.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = near_duplicate_groups(docs, similarity)
    gone = groups.where("doc_id is not null and not kept").select("doc_id").distinct()
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
