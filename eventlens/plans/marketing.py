"""App-store marketing analyses over ``app_marketing`` (seq, user_id, behavior, channel, ts_ms).

Behaviours and channels group exactly as written; a null channel is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordered import ordered_scan
from eventlens.session import run_folder
from eventlens.sources import sinks
from eventlens.sources.offset_source import read_offsets
from eventlens.tables import read_table


def marketing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_marketing")


def count_downloads(events: DataFrame) -> DataFrame:
    """Download rows (behaviour exactly ``DOWNLOAD``) per channel."""
    return events.where(F.col("behavior") == "DOWNLOAD").groupBy("channel").agg(F.count(F.lit(1)).alias("downloads"))


def downloads_with_raw_copy(events: DataFrame, raw_path: str) -> DataFrame:
    """Write every raw event unchanged to a second, tagged output and return download counts."""
    sinks.write_tagged(events, raw_path, "raw_events", mode="overwrite")
    return count_downloads(events)


def downloads_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downloads per channel; every raw event is also written to a tagged second output."""
    events = marketing_events(spark, tables_dir)
    return downloads_with_raw_copy(events, run_folder(spark, "marketing_raw_events"))


DOWNLOADS_BY_CHANNEL_SQL = "SELECT channel, count(*) AS downloads FROM app_marketing WHERE behavior = 'DOWNLOAD' GROUP BY channel"


def behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per behaviour over all channels."""
    return marketing_events(spark, tables_dir).groupBy("behavior").agg(F.count(F.lit(1)).alias("count"))


BEHAVIOR_COUNTS_SQL = "SELECT behavior, count(*) AS count FROM app_marketing GROUP BY behavior"


def marketing_channel_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per channel and behaviour."""
    return marketing_events(spark, tables_dir).groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))


MARKETING_CHANNEL_BEHAVIOR_COUNTS_SQL = (
    "SELECT channel, behavior, count(*) AS events FROM app_marketing GROUP BY channel, behavior"
)


def marketing_offset_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing events served by the offset-addressed table source (offset = seq), batch read."""
    return read_offsets(spark, tables_dir, "app_marketing").select("offset", "user_id", "behavior", "channel", "ts_ms")


MARKETING_OFFSET_SOURCE_SQL = "SELECT seq AS offset, user_id, behavior, channel, ts_ms FROM app_marketing"


def install_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each install to the user's last click or download before it, however long ago.

    One touch may be credited with several installs. The credited channel is null if the touch has none or if
    there is no touch.
    """
    touch = F.col("behavior").isin("CLICK", "DOWNLOAD")
    rows = marketing_events(spark, tables_dir).where(touch | (F.col("behavior") == "INSTALL"))
    last = F.when(touch, F.struct("ts_ms", "seq", "channel"))
    scanned = ordered_scan(rows, ["user_id"], ["ts_ms", "seq"], running={"touch": ("max", last)})
    installs = scanned.where(F.col("behavior") == "INSTALL")
    return installs.select(
        F.col("seq").alias("install_seq"), "user_id", F.col("touch.seq").alias("touch_seq"), F.col("touch.channel").alias("touch_channel")
    )


INSTALL_ATTRIBUTION_SQL = """
WITH r AS (SELECT *, max(CASE WHEN behavior <> 'INSTALL' THEN i END) OVER (PARTITION BY user_id ORDER BY i) AS touch
           FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS i
                 FROM app_marketing WHERE behavior IN ('CLICK', 'DOWNLOAD', 'INSTALL')))
SELECT r.seq AS install_seq, r.user_id, t.seq AS touch_seq, t.channel AS touch_channel
FROM r LEFT JOIN r t ON t.user_id = r.user_id AND t.i = r.touch WHERE r.behavior = 'INSTALL'
"""
