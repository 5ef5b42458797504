"""The raw event tables and their schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables folder. Times are
integer epoch seconds unless the column name ends in ``_ms``; ``seq`` is a row's arrival
position in its feed (unique and increasing with arrival, not contiguous).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "water_sensor": "seq bigint, id string, ts bigint, vc int, arrival_ms bigint",
    "user_behavior": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts bigint",
    "app_marketing": "seq bigint, user_id bigint, behavior string, channel string, ts_ms bigint",
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "order_log": "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint",
    "receipt_log": "seq bigint, tx_id string, pay_channel string, ts bigint",
    "text_lines": "seq bigint, line string, arrival_ms bigint",
    "landing_messages": (
        "topic string, partition int, offset bigint, msg_key string, value string, ingest_time timestamp"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns are pruned and filters pushed by Spark)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream; every Parquet file that lands is new input.

    The table is ``<name>.parquet``, one file or a folder of part files, or loose files ``<name>-*.parquet``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}{{,-*}}.parquet")
