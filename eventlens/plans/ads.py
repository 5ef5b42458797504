"""Ad-click analyses over ``ad_click_log``. Provinces group exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefns import tumbling_start
from eventlens.operators import sketches, windows
from eventlens.session import run_folder
from eventlens.tables import read_table


def ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_click_log")


def ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per province and ad (re-sent copies included)."""
    return ad_clicks(spark, tables_dir).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, ad_id, count(*) AS clicks FROM ad_click_log GROUP BY province, ad_id"


def ad_clicks_by_province_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event-time hour, province and ad."""
    df = windows.tumbling(ad_clicks(spark, tables_dir), "ts", 3600)
    return df.groupBy("window_start", "window_end", "province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


AD_CLICKS_BY_PROVINCE_HOURLY_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end,
       province, ad_id, count(*) AS clicks
FROM ad_click_log GROUP BY ALL
"""


def approx_ad_clickers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clicks and estimated distinct clicking users per province."""
    return ad_clicks(spark, tables_dir).groupBy("province").agg(
        F.count(F.lit(1)).alias("clicks"), sketches.estimate(sketches.sketch(F.col("user_id"))).alias("users_estimate")
    )


def ad_click_fraud_filter(spark: SparkSession, tables_dir: str, limit: int = 100, clean_log: str | None = None) -> DataFrame:
    """Users with more than ``limit`` clicks on one ad in a UTC day, and how many clicks they made.

    Every other click is written unchanged to the folder ``clean_log``, by default a new one for this run.
    """
    log = ad_clicks(spark, tables_dir)
    keys = ["user_id", "ad_id", "day_start"]
    clicks = log.withColumn("day_start", tumbling_start(F.col("ts"), 86_400))
    suspicious = clicks.groupBy(*keys).agg(F.count("*").alias("clicks")).where(F.col("clicks") > limit)
    clean = clicks.join(suspicious, keys, "left_anti").select(*log.columns)
    clean.write.mode("overwrite").parquet(clean_log or run_folder(spark, "clean_ad_clicks"))
    return suspicious


AD_CLICK_FRAUD_FILTER_SQL = """
SELECT user_id, ad_id, CAST(floor(ts / 86400) * 86400 AS BIGINT) AS day_start, count(*) AS clicks
FROM ad_click_log GROUP BY ALL HAVING count(*) > 100
"""
