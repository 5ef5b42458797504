"""Aggregates and folds written by the caller, against built-in ones and row-by-row loops."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from eventlens.operators import folds
from eventlens.plans.sensors import LEVEL_VARIANCE, sensor_running_user_fold

READINGS = "seq bigint, id string, ts bigint, vc int"


def levels(count: int = 400) -> list[tuple]:
    rng = random.Random(3)
    return [(i * 3, rng.choice(["hot", "hot", "hot", "a", "b "]), rng.randrange(50), rng.randrange(9)) for i in range(count)]


def test_aggregate_equals_the_built_in_variance(spark):
    df = spark.createDataFrame(levels(), READINGS).repartition(6)
    got = {r.id: (r.readings, r.vc_sum, r.vc_variance) for r in folds.aggregate_by(df, ["id"], ["vc"], LEVEL_VARIANCE).collect()}
    for r in df.groupBy("id").agg(F.count("*").alias("n"), F.sum("vc").alias("s"), F.var_pop("vc").alias("v")).collect():
        assert got.pop(r.id) == (r.n, r.s, pytest.approx(r.v))
    assert not got
    (whole,) = folds.aggregate_by(df, [], ["vc"], LEVEL_VARIANCE).collect()
    assert whole.vc_variance == pytest.approx(statistics.pvariance(x[3] for x in levels()))


def test_each_task_sends_one_accumulator_for_a_key(spark):
    merges = spark.sparkContext.accumulator(0)

    def merge(a, b):
        merges.add(1)
        return LEVEL_VARIANCE.merge(a, b)

    counted = folds.Aggregate(LEVEL_VARIANCE.create, LEVEL_VARIANCE.add, merge, LEVEL_VARIANCE.result, LEVEL_VARIANCE.state, LEVEL_VARIANCE.output)
    df = spark.createDataFrame([(i, "hot", 0, 5) for i in range(5000)], READINGS).repartition(4)
    (row,) = folds.aggregate_by(df, ["id"], ["vc"], counted).collect()
    assert (row.readings, row.vc_variance) == (5000, 0.0)
    assert merges.value == 3


def test_keys_are_passed_on_when_too_many_are_held(spark, monkeypatch):
    monkeypatch.setattr(folds, "HELD_KEYS", 2)
    df = spark.createDataFrame([(i, None if i % 7 == 0 else str(i % 7), 0, 1) for i in range(70)], READINGS)
    rows = folds.aggregate_by(df, ["id"], ["vc"], LEVEL_VARIANCE).collect()
    assert sorted((r.id or "", r.readings) for r in rows) == [(str(i) if i else "", 10) for i in range(7)]
    assert folds.aggregate_by(df.limit(0), ["id"], ["vc"], LEVEL_VARIANCE).collect() == []


@pytest.mark.parametrize("n_buckets", [1, 2, 7])
def test_fold_that_depends_on_order_equals_a_loop(spark, n_buckets):
    rows = levels(60)
    df = spark.createDataFrame(rows, READINGS).repartition(5)
    start, joined = [F.col("vc").cast("string")], lambda a, b: (a[0] + b[0],)  # text is joined in order
    got = folds.running_fold(df, ["id"], ["ts", "seq"], start, "said string", joined, n_buckets=n_buckets)
    expected, said = {}, {}
    for seq, gauge, _, vc in sorted(rows, key=lambda r: (r[2], r[0])):
        said[gauge] = said.get(gauge, "") + str(vc)
        expected[seq] = said[gauge]
    assert {r.seq: r.said for r in got.collect()} == expected
    whole = folds.reduce_in_order(df, ["id"], ["ts", "seq"], start, "said string", joined, n_buckets=n_buckets)
    assert {r.id: r.said for r in whole.collect()} == said


def test_running_rise_of_hand_worked_levels(spark, tmp_path):
    rows = [(i, "g", 100 - i, vc, 0) for i, vc in enumerate([5, 9, None, 4, 6, 6])] + [(9, "G", 1, 7, 0)]
    spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int, arrival_ms bigint").write.parquet(f"{tmp_path}/water_sensor.parquet")
    got = sorted(tuple(r) for r in sensor_running_user_fold(spark, str(tmp_path)).collect())
    assert got == [(0, "g", 100, 0), (1, "g", 99, 4), (3, "g", 97, 4), (4, "g", 96, 6), (5, "g", 95, 6), (9, "G", 1, 0)]
