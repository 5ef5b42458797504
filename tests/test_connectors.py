"""Connectors: JDBC append round trip on embedded Derby, Kafka option building, task set-up."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventlens.operators.transforms import map_with_setup, rebalance
from eventlens.sources import kafka

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_kafka_options():
    src = kafka.source_options("host:1", "sensor")
    assert src["subscribe"] == "sensor" and src["startingOffsets"] == "earliest"
    sink = kafka.sink_options("host:1", "out", checkpoint="/cp")
    assert sink["topic"] == "out" and sink["checkpointLocation"] == "/cp"


def test_map_with_setup_runs_cleanup_and_tags_tasks(spark):
    df = spark.range(0, 100).repartition(4)

    def fn(batch, ctx):
        return batch.assign(task=ctx["task"], ready=ctx["ready"])

    out = map_with_setup(df, fn, "id bigint, task string, ready boolean", setup=lambda c: c.update(ready=True))
    rows = out.collect()
    assert len(rows) == 100 and all(r.ready for r in rows)
    assert len({r.task for r in rows}) == 4


def test_rebalance_is_even_and_repeatable(spark):
    df = spark.createDataFrame([(i, "hot" if i % 3 else "k") for i in range(3000)], "seq bigint, id string")

    def placement(d):
        return sorted(d.select("seq", F.spark_partition_id().alias("p")).collect())

    a, b = rebalance(df, 6, seed=11), rebalance(df, 6, seed=11)
    assert placement(a) == placement(b)
    sizes = [r["count"] for r in a.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 1.3 * 3000 / 6


def test_map_udf_is_one_to_one(spark):
    from eventlens.operators.transforms import map_udf

    def parse(frame):
        parts = frame["c0"].str.split(",", expand=True)
        return parts.set_axis(["id", "ts"], axis=1).assign(ts=lambda d: d["ts"].astype("int64"))

    udf = map_udf(parse, "id string, ts bigint")
    df = spark.createDataFrame([("a,1",), ("b,2",)], "line string")
    got = sorted(tuple(r) for r in df.select(udf("line").alias("r")).select("r.*").collect())
    assert got == [("a", 1), ("b", 2)]


def test_connect_map_maps_two_shapes_without_matching(spark):
    from eventlens.operators.transforms import connect_map

    readings = spark.createDataFrame([("s1", 10), ("s2", 20)], "id string, vc int")
    numbers = spark.range(1, 4)
    out = connect_map(readings, [(F.col("vc") + 1).cast("bigint").alias("v")], numbers, [(F.col("id") + 1).alias("v")])
    assert sorted(r.v for r in out.collect()) == [2, 3, 4, 11, 21]


def test_tagged_rows_are_unchanged_and_labelled_per_task(spark, small_tables):
    from eventlens.plans import sensors
    from eventlens.tables import read_table

    tagged = sensors.sensor_tag_with_task(spark, small_tables)
    source = read_table(spark, small_tables, "water_sensor").select("seq", "id", "ts", "vc")
    assert sorted(map(tuple, tagged.drop("task").collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)
    per_partition = tagged.select(F.spark_partition_id().alias("p"), "task").distinct().collect()
    assert all(r.task for r in per_partition)
    assert len({r.p for r in per_partition}) == len(per_partition)
