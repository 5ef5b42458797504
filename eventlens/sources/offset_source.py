"""Event tables addressed by offset: a row's arrival position in its feed.

Spark's own Parquet source does the reading. So partitions follow the table's size, any path that Spark
can open works, and a range of offsets is a filter that reaches the scan. A stream takes every file that
lands once and goes on from its checkpoint after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.tables import read_table, stream_table


def read_offsets(
    spark: SparkSession, tables_dir: str, name: str, after: int | None = None, up_to: int | None = None
) -> DataFrame:
    """The rows of a table with their ``offset``: those above ``after`` and up to ``up_to``, where given."""
    events = read_table(spark, tables_dir, name)
    if after is not None:
        events = events.where(F.col("seq") > after)
    if up_to is not None:
        events = events.where(F.col("seq") <= up_to)
    return events.withColumnRenamed("seq", "offset")


def stream_offsets(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rows of a table as a stream, each with its ``offset``."""
    return stream_table(spark, tables_dir, name, max_files_per_trigger).withColumnRenamed("seq", "offset")
