"""Writers: routed outputs, quarantine tables, fan-out and changelog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_routed(df: DataFrame, path: str, route_col: str, mode: str = "overwrite") -> None:
    """Write every route to its own folder (``<path>/<route_col>=<route>``) in one pass."""
    df.write.mode(mode).partitionBy(route_col).parquet(path)


def read_routed(spark: SparkSession, path: str, written: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read a routed table back with the route column in its original place.

    ``written`` is what was stored there; its schema also fits a table without any file.
    """
    return spark.read.schema(written.schema).parquet(path).select(*columns)


def write_with_quarantine(parsed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Valid records go to ``<path>/status=ok``, invalid ones (with their source position and
    text) to ``<path>/status=bad`` -- one job, no second scan of the input."""
    write_routed(parsed, path, "status", mode)


def write_tagged(df: DataFrame, path: str, tag: str, mode: str = "append") -> None:
    """Write rows unchanged under ``<path>/tag=<tag>``."""
    df.withColumn("tag", F.lit(tag)).write.mode(mode).partitionBy("tag").parquet(path)


def write_batch_changelog(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of updated rows under its batch id.

    Replaying a batch after a failure overwrites the same folder, so the changelog never
    holds a batch twice.
    """
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def latest_from_changelog(
    spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """The newest version of every key in a changelog written by ``write_batch_changelog``.

    ``schema`` is that of the rows written; with it a changelog without any row can be read too.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("batch_id", LongType())]))
    log = reader.parquet(path)
    if not keys:
        newest = log.agg(F.max("batch_id").alias("batch_id"))
        return log.join(newest, on="batch_id").select(*columns)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("batch_id")).alias("_row"))
    return latest.select("_row.*").select(*columns)
