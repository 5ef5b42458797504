"""Worked examples for the order-sensitive rules, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.operators import lateness, running, windows
from eventlens.operators.alarms import rising_alarms
from eventlens.operators.matching import annotate_match_once, tag_sides

SENSOR = "seq bigint, id string, ts bigint, vc int"
# a ten-reading sample: three gauges, times as offsets from 1549044100
SAMPLE = [
    (1, "s1", 22, 10), (2, "s1", 23, 20), (3, "s2", 24, 30), (4, "s1", 25, 40), (5, "s2", 26, 50),
    (6, "s2", 27, 60), (7, "s1", 28, 70), (8, "s3", 29, 80), (9, "s1", 30, 90), (10, "s3", 30, 100),
]
BASE = 1549044100


def sample(spark):
    return spark.createDataFrame([(s, i, BASE + t, v) for s, i, t, v in SAMPLE], SENSOR)


def test_split_keeps_leading_and_inner_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "  "), (4, " a"), (5, "x\ty")], "seq bigint, line string")
    got = {r.seq: r.t for r in df.select("seq", tokens(F.col("line")).alias("t")).collect()}
    assert got == {1: ["a", "", "b"], 2: [""], 3: [], 4: ["", "a"], 5: ["x\ty"]}


def test_running_sum_keeps_first_row_fields(spark):
    out = running.running_sum(sample(spark), "id", "seq", "vc", "vc_sum", keep_first=["ts"])
    got = {}
    for r in out.orderBy("seq").collect():
        got.setdefault(r.id, []).append(r.vc_sum)
        assert r.ts == BASE + {"s1": 22, "s2": 24, "s3": 29}[r.id]
    assert got == {"s1": [10, 30, 70, 140, 230], "s2": [30, 80, 140], "s3": [80, 180]}


def test_running_min_by_earliest_wins_ties(spark):
    df = spark.createDataFrame([(1, "a", 1, 5), (2, "a", 2, 3), (3, "a", 3, 3), (4, "a", 4, 9)], SENSOR)
    out = running.running_min_by(df, "id", "seq", "vc", ["ts"]).orderBy("seq")
    assert [r.min_seq for r in out.collect()] == [1, 2, 2, 2]


def test_gap_sessions_include_rows_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([(1, "k", 100), (2, "k", 103), (3, "k", 107)], "seq bigint, k string, t bigint")
    out = windows.gap_sessions(df, ["k"], "t", 3, tiebreak=["seq"])
    sessions = out.groupBy("session_start").agg(F.count("*").alias("n"), (F.max("t") + 3).alias("end"))
    assert sorted(map(tuple, sessions.collect())) == [(100, 2, 106), (107, 1, 110)]


def test_count_windows(spark):
    ones = spark.createDataFrame([(i, "k", i, 1) for i in range(1, 8)], SENSOR)
    numbered = windows.count_window_numbers(ones, ["id"], ["seq"])
    tumbling = windows.tumbling_count_window(numbered, ["id"], "n", 3, [F.sum("vc").alias("s")])
    assert sorted(r.s for r in tumbling.collect()) == [3, 3]
    sliding = windows.sliding_count_window(numbered, ["id"], "n", 3, 2, "vc", "seq")
    assert [r.vc_sum for r in sliding.orderBy("n").collect()] == [2, 3, 3]


def test_sample_count_windows(spark):
    numbered = windows.count_window_numbers(sample(spark), ["id"], ["seq"])
    tumbling = windows.tumbling_count_window(numbered, ["id"], "n", 3, [F.sum("vc").alias("s")])
    assert sorted((r.id, r.s) for r in tumbling.collect()) == [("s1", 70), ("s2", 140)]
    sliding = windows.sliding_count_window(numbered, ["id"], "n", 3, 2, "vc", "seq")
    assert sorted((r.id, r.vc_sum) for r in sliding.collect()) == [("s1", 30), ("s1", 130), ("s2", 80), ("s3", 180)]


def _walk(spark, sides):
    rows = [(i + 1, "k", s) for i, s in enumerate(sides)]
    df = spark.createDataFrame(rows, "seq bigint, tx string, side string")
    o = df.where("side = 'o'").select("tx", "seq")
    r = df.where("side = 'r'").select("tx", "seq")
    ann = annotate_match_once(tag_sides(o, r, ["tx", "seq"]), ["tx"], ["seq"], carry=["seq"])
    return sorted(tuple(sorted((x.seq, x.prev_seq))) for x in ann.where("matched").collect())


def test_match_once_consumes_and_replaces(spark):
    assert _walk(spark, ["o", "o", "r"]) == [(2, 3)]
    assert _walk(spark, ["o", "r", "r"]) == [(1, 2)]
    assert _walk(spark, ["r", "o", "o", "r"]) == [(1, 2), (3, 4)]


def test_allowed_lateness_re_emits_and_drops(spark):
    times = [101, 106, 102, 107, 103, 109, 104]
    df = spark.createDataFrame([(i + 1, "k", t, 1) for i, t in enumerate(times)], SENSOR)
    audited = lateness.watermark_audit(df, 2000, 5, lateness_ms=2000)
    classes = [r["class"] for r in audited.orderBy("seq").collect()]
    assert classes == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "dropped"]
    out = lateness.allowed_lateness_emissions(audited, ["id"], 5)
    got = sorted((r.window_start, r.emission, r.readings) for r in out.collect())
    assert got == [(100, 0, 2), (100, 1, 3), (105, 0, 3)]


def _alarms(spark, rows):
    df = spark.createDataFrame([(i + 1, "k", t, v) for i, (t, v) in enumerate(rows)], SENSOR)
    return sorted(r.alarm_ts for r in rising_alarms(df, ["id"], "ts", "seq", "vc").collect())


def test_rising_alarm_cases(spark):
    assert _alarms(spark, [(100, 1), (103, 2), (105, 2)]) == []
    assert _alarms(spark, [(100, 1), (106, 2), (112, 3)]) == [105]
    assert _alarms(spark, [(100, 5), (106, 1)]) == [105]


def test_rising_alarm_sample_per_gauge(spark):
    out = rising_alarms(sample(spark), ["id"], "ts", "seq", "vc").collect()
    assert sorted((r.id, r.alarm_ts - BASE) for r in out) == [("s1", 27), ("s2", 29), ("s3", 34)]


def test_early_firing_ticks(spark):
    df = spark.createDataFrame([(1, "k", 100, 1), (2, "k", 102, 1)], SENSOR)
    out = windows.early_firing_counts(df, ["id"], "ts", "vc", 3)
    got = sorted((r.window_start, r.tick, r.readings, r.is_final) for r in out.collect())
    assert got == [(99, 101, 1, False), (99, 102, 1, True), (102, 103, 1, False), (102, 104, 1, False), (102, 105, 1, True)]


def test_tumbling_windows_on_sample(spark):
    df = windows.tumbling(sample(spark), "ts", 5)
    agg = df.groupBy("id", "window_start").agg(F.count("*").alias("n"), F.sum("vc").alias("s"))
    got = sorted((r.id, r.window_start - BASE, r.n, r.s) for r in agg.collect())
    assert got == [
        ("s1", 20, 2, 30), ("s1", 25, 2, 110), ("s1", 30, 1, 90),
        ("s2", 20, 1, 30), ("s2", 25, 2, 110), ("s3", 25, 1, 80), ("s3", 30, 1, 100),
    ]


def test_latest_state_is_the_same_for_any_increments(spark):
    import random
    import tempfile

    from eventlens.plans.sensors import maintain_latest_state

    rng = random.Random(5)
    rows = [(i * 2 + 1, rng.choice(["a", "a", "b", "c "]), 100 + rng.randint(0, 9), rng.randint(0, 99)) for i in range(60)]
    df = spark.createDataFrame(rows, SENSOR)
    results = []
    for parts in (1, 3, 5):
        cuts = sorted(rng.sample(range(1, 120), parts - 1))
        bounds = [0, *cuts, 10_000]
        increments = [df.where((F.col("seq") >= lo) & (F.col("seq") < hi)) for lo, hi in zip(bounds, bounds[1:])]
        table = maintain_latest_state(spark, increments, tempfile.mkdtemp(prefix="latest-"))
        results.append(sorted(map(tuple, table.collect())))
    assert results[0] == results[1] == results[2]
    expected = {}
    for seq, gauge, ts, vc in rows:
        n = expected.get(gauge, (0, 0, 0, 0))[3] + 1
        expected[gauge] = (seq, ts, vc, n)
    assert results[0] == sorted((g, *v) for g, v in expected.items())


@pytest.mark.parametrize(("size", "slide"), [(5, 1), (6, 4), (4, 6), (3, 3)])
def test_sliding_sums_equal_a_sum_for_each_window(spark, size, slide):
    times = [-7, -1, 0, 3, 3, 4, 11, 12, 30]
    df = spark.createDataFrame([("a", t, 2**i) for i, t in enumerate(times)], "id string, ts bigint, v bigint")
    got = windows.sliding_sums(df, ["id"], "ts", size, slide, {"v": F.col("v")})
    held = {s: sum(2**i for i, t in enumerate(times) if s <= t < s + size) for s in range(-24, 40, slide) if s % slide == 0}
    assert {r.window_start: r.v for r in got.collect()} == {s: v for s, v in held.items() if v}


def test_neighbouring_windows_with_the_same_rows_are_one_stretch(spark):
    df = spark.createDataFrame([("a", 100, 1), ("a", 102, 10), ("a", 2000, 5)], "id string, ts bigint, v bigint")
    got = windows.sliding_stretches(df, ["id"], "ts", 5, 1, {"v": F.col("v")})
    assert sorted((r.first_start, r.last_start, r.v) for r in got.collect()) == [(96, 97, 1), (98, 100, 11), (101, 102, 10), (1996, 2000, 5)]


def test_rows_are_dealt_to_tasks_before_panes_are_added_up(spark):
    df = spark.createDataFrame([("a", 100, 1)], "id string, ts bigint, v bigint")
    plan = windows.sliding_sums(df, ["id"], "ts", 5, 1, {"v": F.col("v")})._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" in plan[plan.rindex("Aggregate") :]


def test_running_rows_are_dealt_to_tasks_before_buckets_are_summed_up(spark):
    df = spark.createDataFrame([(i, "a", i, i % 7) for i in range(40)], "seq bigint, id string, ts bigint, vc int")
    plan = running.running_min_by(df, "id", "seq", "vc", ["ts"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" in plan[plan.rindex("Aggregate") :]
