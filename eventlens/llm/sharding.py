"""Shards of bounded size by extendible hashing.

A document's shard is a prefix of its hash's bits. The directory starts with one shard for everything; a
shard over the byte limit splits on the next bit, and only that one, until all fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace, documents

SHARD_BYTES = 16 << 20
ROUND_BITS = 8
HASH_BITS = 63

# The first bits of a route. A leading 1 before them keeps prefixes of different lengths apart.
_PREFIX = f"shiftright(route, {HASH_BITS} - {{0}}) | shiftleft(1L, {{0}})"


def shard_directory(work: Workspace, sized: DataFrame, limit: int) -> DataFrame:
    """``(shard, depth, shard_bytes)`` of all shards for rows of ``route`` and ``bytes``.

    Each round looks up to ``ROUND_BITS`` bits ahead: bytes are summed by the longest prefix first and then
    rolled up, so a round shuffles a row for each prefix and not one for each document.
    """
    total = sized.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.count("*")).first()
    depth, found, open_ = 0, None, sized
    reach = max(1, math.ceil(math.log2(max(total[0] / limit, 1))) + 2)
    while True:
        last = min(depth + reach, HASH_BITS)
        cells = open_.groupBy(F.shiftright("route", HASH_BITS - last).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
        )
        levels = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"))
        marked = F.expr(f"shiftright(cell, {last} - depth) | shiftleft(1L, depth)")
        sums = levels.groupBy("depth", marked.alias("shard")).agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows")
        )
        sums = work.store(sums, "prefixes")
        fits = (F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == HASH_BITS)
        split = sums.where(~fits).select(F.col("shard").alias("above"), F.col("depth").alias("above_depth"))
        top = sums.where(fits).join(split, F.expr("shiftright(shard, 1) = above"), "left_semi")
        if depth == 0:
            top = top.union(sums.where(fits & (F.col("depth") == 0)))
        closed = work.store(top.select("shard", "depth", "shard_bytes"), "directory")
        found = closed if found is None else found.union(closed)
        full = split.where(F.col("above_depth") == last).select("above")
        if last == HASH_BITS or full.isEmpty():
            return found
        open_ = open_.join(full, F.expr(_PREFIX.format(last)) == F.col("above"), "left_semi")
        depth, reach = last, ROUND_BITS


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Give every document a shard of at most ``limit`` bytes of UTF-8 text.

    Takes ``doc_id`` and ``text``. Returns ``doc_id``, ``bytes``, ``shard`` (its hash prefix in binary, after a
    leading 1), ``depth`` (bits of that prefix) and ``shard_bytes``. Null texts have no bytes. A document
    over the limit gets a shard of its own. Rows of one id stay together until they outgrow a shard: the
    last bits of a route come from the row, not the id.
    """
    work = Workspace(docs.sparkSession, "shards")
    by_id = "shiftleft(shiftrightunsigned(xxhash64(doc_id), 32), 31)"
    by_row = "(xxhash64(row) & 2147483647L)"
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")
    rows = docs.select("doc_id", size, F.monotonically_increasing_id().alias("row"))
    sized = work.store(rows.select("doc_id", "bytes", F.expr(f"{by_id} | {by_row}").alias("route")), "routes")
    directory = shard_directory(work, sized, limit)
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect())
    if not depths:
        depths = [0]
    prefixes = F.explode(F.array(*[F.expr(_PREFIX.format(d)) for d in depths])).alias("prefix")
    found = sized.select("doc_id", "bytes", prefixes).join(directory, F.col("prefix") == F.col("shard"))
    return found.select("doc_id", "bytes", F.bin("shard").alias("shard"), "depth", "shard_bytes")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents under ``path``, a folder for each shard. ``doc_id`` must be unique; one may be null.

    A column ``shard`` of the documents is replaced.
    """
    places = assigned.select(F.col("doc_id").alias("placed_id"), "shard")
    placed = docs.drop("shard").join(places, F.col("doc_id").eqNullSafe(F.col("placed_id"))).drop("placed_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in shards of at most 16 MiB."""
    return assign_shards(documents(spark, tables_dir))
