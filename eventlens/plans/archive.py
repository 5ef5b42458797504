"""A daily archive of the event feeds without re-sent copies.

Rows that are equal but for their arrival position ``seq`` are copies of one event; the archive keeps the one that
came first. Loads may come in any order and more than once: they leave the same archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefns import tumbling_start
from eventlens.session import materialize, run_folder
from eventlens.tables import SCHEMAS, read_table

# Each archived feed's seconds of event time.
FEEDS = {
    "user_behavior": "ts",
    "app_marketing": "floor(ts_ms / 1000)",
    "order_log": "ts",
    "receipt_log": "ts",
}


def archive_events(rows: DataFrame, folder: str, seconds: str) -> DataFrame:
    """Add ``rows`` to the archive in ``folder``, which has a partition ``day_start`` for each UTC day.

    ``seconds`` is an expression for the event time, never null. Only days that the rows touch are written again,
    after they are complete in a work folder. Returns for each of them ``day_start``, ``rows_read`` and
    ``rows_kept``, the archive's rows of that day.
    """
    spark = rows.sparkSession
    event = [c for c in rows.columns if c != "seq"]
    days = rows.withColumn("day_start", tumbling_start(F.expr(seconds), 86_400))
    loaded = materialize(days.groupBy("day_start", *event).agg(F.min("seq").alias("seq"), F.count("*").alias("copies")), "archive-load")
    merged = loaded.drop("copies")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        stored = spark.read.schema(days.schema).parquet(folder).join(loaded.select("day_start").distinct(), "day_start", "left_semi")
        merged = merged.unionByName(stored).groupBy("day_start", *event).agg(F.min("seq").alias("seq"))
        merged = materialize(merged, "archive-days")
    writer = merged.select(*rows.columns, "day_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day_start").parquet(folder)
    kept = merged.groupBy("day_start").agg(F.count("*").alias("rows_kept"))
    return loaded.groupBy("day_start").agg(F.sum("copies").alias("rows_read")).join(kept, "day_start")


def daily_event_archive(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Archive the shop, marketing, order and receipt feeds by day; report rows read and kept.

    ``archive`` holds a table for each feed; give the same folder again to add to it. By default it is a new one.
    """
    archive = archive or run_folder(spark, "event_archive")
    reports = [
        archive_events(read_table(spark, tables_dir, name), f"{archive}/{name}", seconds).select(
            F.lit(name).alias("source"), "day_start", "rows_read", "rows_kept"
        )
        for name, seconds in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, reports)


DAILY_EVENT_ARCHIVE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, CAST(floor(({seconds}) / 86400) * 86400 AS BIGINT) AS day_start,
       CAST(sum(copies) AS BIGINT) AS rows_read, count(*) AS rows_kept
FROM (SELECT * EXCLUDE (seq), count(*) AS copies FROM {name} GROUP BY ALL) GROUP BY 2"""
    for name, seconds in FEEDS.items()
)
