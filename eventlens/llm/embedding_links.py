"""Near-duplicate embeddings: every pair of vectors with a cosine at or above a threshold.

Vectors are assigned to the nearest of a bounded number of pivots, and visit every other pivot's cell in
which a partner can lie. In a cell, tiles of int8 vectors are multiplied. The rounding error of each vector
is known, which bounds the error of a product; only pairs within that bound of the threshold are computed
in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import Workspace
from eventlens.tables import table_path

COSINE = 0.9
TILE_ROWS = 4096
VISITORS = 16_384
PIVOTS = 2048
_STEP_ROWS = 512


class Quantized:
    """Unit vectors as int8 numbers with a scale, and the norms that bound what rounding can change."""

    def __init__(self, rows: np.ndarray):
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        self.exact = rows / norms
        peak = np.abs(self.exact).max(axis=1, keepdims=True)
        self.step = (peak / 127).astype(np.float64)
        self.numbers = np.rint(self.exact / self.step).astype(np.int8)
        kept = self.numbers * self.step
        self.size = np.linalg.norm(kept, axis=1)
        self.lost = np.linalg.norm(self.exact - kept, axis=1)
        wide = rows.shape[1] * 127 * 127 >= 1 << 24  # beyond that, single precision no longer holds the sums
        self.factors = self.numbers.astype(np.float64 if wide else np.float32)

    def __len__(self) -> int:
        return len(self.numbers)


def linked_pairs(left: Quantized, right: Quantized, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows, as two arrays of places, whose cosine is ``cosine`` or more."""
    products = left.factors @ right.factors.T
    products *= right.step.T.astype(products.dtype)
    doubt = left.lost * right.size.max() + left.size * right.lost.max() + left.lost * right.lost.max() + 1e-5
    a, b = np.nonzero(products >= ((cosine - doubt) / left.step[:, 0])[:, None].astype(products.dtype))
    about = products[a, b] * left.step[a, 0]
    error = left.lost[a] * right.size[b] + left.size[a] * right.lost[b] + left.lost[a] * right.lost[b] + 1e-5
    linked = about - error >= cosine
    unsure = np.flatnonzero(~linked & (about + error >= cosine))
    for i in range(0, len(unsure), 1 << 16):
        part = unsure[i : i + (1 << 16)]
        linked[part] = np.einsum("ij,ij->i", left.exact[a[part]], right.exact[b[part]]) >= cosine
    return a[linked], b[linked]


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1).astype(kind)


def _homes(pivots: np.ndarray):
    """Pack each vector and find the pivot it is nearest to."""

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column(2).flatten(), dtype=np.float64).reshape(len(batch), -1)
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            home = (unit @ pivots.T).argmax(axis=1) if len(batch) else np.empty(0, np.int64)
            packed = pa.array([row.tobytes() for row in rows], pa.binary())
            names = ["vec_id", "copies", "vector", "home"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed, pa.array(home)], names=names)

    return homes


def _visits(pivots: np.ndarray, blocks: np.ndarray, groups: int, cosine: float):
    """Send every vector to the tiles in which it is looked up or has to be looked for.

    A vector in the cell of pivot c lies on c's side of the plane halfway between c and any other pivot h.
    So a vector of h's cell can only have a partner there if it is near enough to that plane.
    """
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + 1e-9
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) if len(pivots) < 512 else None

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                rows, home = _matrix(batch.column(2)), batch.column(3).to_numpy()
                near = rows @ pivots.T / np.linalg.norm(rows, axis=1, keepdims=True)
                own = near[np.arange(len(rows)), home][:, None]
                gaps = apart[home] if apart is not None else np.sqrt(
                    np.maximum(2 - 2 * np.clip(pivots[home] @ pivots.T, -1, 1), 0)
                )
                row, cell = np.nonzero(own - near <= reach * gaps + 1e-9)
                spread = np.repeat(np.arange(len(row)), blocks[cell])
                first = np.repeat(np.cumsum(blocks[cell]) - blocks[cell], blocks[cell])
                ids = batch.column(0).to_numpy()
                block = np.arange(len(spread)) - first
                looked_up = [row[spread], cell[spread], block, ids[row[spread]] % groups, np.zeros(len(spread), bool)]
                every = np.repeat(np.arange(len(rows)), groups)
                stays = [
                    every, home[every], ids[every] // groups % blocks[home[every]],
                    np.tile(np.arange(groups), len(rows)), np.ones(len(every), bool),
                ]
                row, cell, block, group, is_home = (np.concatenate(x) for x in zip(looked_up, stays, strict=True))
                tile = (cell.astype(np.int64) * (int(blocks.max()) + 1) + block) * groups + group
                columns = [pa.array(tile), pa.array(is_home), *(batch.column(i).take(pa.array(row)) for i in range(3))]
                yield pa.RecordBatch.from_arrays(columns, names=["tile", "is_home", "vec_id", "copies", "vector"])

    return visits


def _links(cosine: float):
    """Per tile: how many links each visitor has there, and edges that connect what the links connect."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, home = None, [], None
        for batch in batches:
            tiles, is_home = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            ids, copies = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            changes = np.flatnonzero((tiles[1:] != tiles[:-1]) | (is_home[1:] != is_home[:-1])) + 1
            edges = [0, *changes.tolist(), len(tiles)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if start == end:
                    continue
                if tiles[start] != tile:
                    tile, parts, home = tiles[start], [], None
                rows = _matrix(batch.column(4).slice(start, end - start))
                if is_home[start]:
                    parts.append((ids[start:end], copies[start:end], rows))
                    continue
                if home is None and parts:
                    label, weight, vectors = (np.concatenate(x) for x in zip(*parts, strict=True))
                    home, own, label = Quantized(vectors), label, label.copy()
                for at in range(start, end if parts else start, _STEP_ROWS):
                    upto = min(at + _STEP_ROWS, end)
                    a, b = linked_pairs(Quantized(rows[at - start : upto - start]), home, cosine)
                    other = ids[at:upto][a] != own[b]
                    a, b = a[other], b[other]
                    if not len(a):
                        continue
                    count = np.bincount(a, weight[b], upto - at).astype(np.int64)
                    least = np.full(upto - at, np.iinfo(np.int64).max)
                    np.minimum.at(least, a, label[b])
                    some = count > 0
                    out.append((ids[at:upto][some], least[some], count[some]))
                    lower = label.copy()
                    np.minimum.at(lower, b, least[a])
                    moved = lower < label
                    out.append((label[moved], lower[moved], np.zeros(moved.sum(), np.int64)))
                    label = lower
            columns = [np.concatenate([x[i] for x in out]) if out else np.empty(0, np.int64) for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "links"])

    return links


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Count links and find groups of vectors with a cosine of ``cosine`` or more.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns for each row ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (the smallest id that links reach) and ``kept`` (the row's
    own id is that id). Vectors that are null, empty or zero or hold a null or non-finite number link with
    nothing, nor do vectors of another length than most. Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "embedding-links")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("embedding", F.when(F.coalesce(sound, F.lit(False)), F.col("embedding")))
    # the squares of very small and very large numbers leave the range of doubles; a cosine does not depend on length
    peak = F.array_max(F.transform("embedding", F.abs))
    scaled = F.transform("embedding", lambda x: x / F.col("peak"))
    rows = rows.withColumn("peak", peak).withColumn("embedding", F.when(F.col("peak").between(1e-100, 1e100), F.col("embedding")).otherwise(scaled))
    rows = rows.withColumn("key", F.when(F.col("embedding").isNotNull(), F.sha2(F.to_json("embedding"), 256)))
    known = rows.where("key is not null and vec_id is not null")
    size = known.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    classes = known.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = classes.where(F.size("embedding") == (size["size"] if size else 0))
    distinct = work.store(distinct.select("vec_id", "copies", "embedding", "key"), "classes")

    total = distinct.count()
    wanted = min(PIVOTS, max(1, total // TILE_ROWS))
    sample = distinct.orderBy(F.xxhash64("vec_id"), "key").limit(wanted).select("embedding").collect()
    pivots = np.array([r["embedding"] for r in sample], dtype=np.float64).reshape(len(sample), size["size"] if size else 1)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    schema = "vec_id long, copies long, vector binary, home long"
    at_home = work.store(distinct.select("vec_id", "copies", "embedding").mapInArrow(_homes(pivots), schema), "homes")
    blocks = np.ones(max(len(pivots), 1), dtype=np.int64)
    for r in at_home.groupBy("home").count().collect():
        blocks[r["home"]] = -(-r["count"] // TILE_ROWS)
    sent = at_home.mapInArrow(
        _visits(pivots, blocks, -(-max(total, 1) // VISITORS), cosine),
        "tile long, is_home boolean, vec_id long, copies long, vector binary",
    )
    by_tile = sent.repartition("tile").sortWithinPartitions("tile", F.desc("is_home"))
    found = work.store(by_tile.mapInArrow(_links(cosine), "a long, b long, links long"), "links")
    roots = connected_components(work, found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    whole = (
        classes.select("key", "vec_id", "copies")
        .join(counts, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("key", F.coalesce("root", "vec_id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id", "key")
        .join(whole, "key", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
        )
    )


def corpus_embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return link_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")), 0.9)
