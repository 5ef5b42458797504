"""Distinct-count estimates stay within 5% of the exact counts and merge across inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators import sketches
from eventlens.plans import ads, clicks


def test_estimates_within_error(spark, small_tables):
    est = clicks.approx_unique_visitors(spark, small_tables).first().uv_estimate
    exact = clicks.unique_visitors(spark, small_tables).first().uv
    assert abs(est - exact) <= 0.05 * exact
    hourly = {r.window_start: r for r in clicks.approx_hourly_unique_visitors(spark, small_tables).collect()}
    for r in clicks.hourly_unique_visitors(spark, small_tables).collect():
        assert hourly[r.window_start].pv == r.pv
        assert abs(hourly[r.window_start].uv_estimate - r.uv) <= 0.05 * r.uv
    per_province = ads.approx_ad_clickers_by_province(spark, small_tables)
    exact_p = ads.ad_clicks(spark, small_tables).groupBy("province").agg(F.count_distinct("user_id").alias("u"), F.count("*").alias("c"))
    joined = per_province.join(exact_p, "province").collect()
    assert len(joined) == exact_p.count()
    for r in joined:
        assert r.clicks == r.c and abs(r.users_estimate - r.u) <= 0.05 * r.u


def test_merged_sketches_ignore_repeats(spark):
    a = spark.range(0, 5000).select(F.col("id").alias("user_id"), F.lit("a").alias("part"))
    b = spark.range(2500, 7500).select(F.col("id").alias("user_id"), F.lit("b").alias("part"))
    both = a.unionByName(b).unionByName(a)
    per_part = sketches.sketches_by(both, ["part"], "user_id")
    est = sketches.merged_estimate(per_part, []).first().estimate
    assert abs(est - 7500) <= 0.05 * 7500
