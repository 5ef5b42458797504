"""Order-sensitive operators against short row-at-a-time models, on random inputs with hot keys,
ties and repeated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.alarms import rising_alarms
from eventlens.operators.matching import annotate_match_once, tag_sides
from eventlens.operators.ordered import ordered_scan

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=rows_strategy, n_buckets=st.integers(1, 9))
def test_ordered_scan_matches_model(spark, rows, n_buckets):
    data = [(k, i * 2 + 1, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq bigint, t bigint, v int")
    out = ordered_scan(
        df,
        ["k"],
        ["t", "seq"],
        running={"s": ("sum", F.col("v")), "c": ("count", F.lit(1)), "m": ("max", F.col("v")), "f": ("first", F.col("seq"))},
        previous={"p": F.col("seq")},
        following={"n": F.col("seq")},
        n_buckets=n_buckets,
    )
    got = {r.seq: (r.s, r.c, r.m, r.f, r.p, r.n) for r in out.collect()}
    expected = {}
    for k in {d[0] for d in data}:
        seq_rows = sorted((d for d in data if d[0] == k), key=lambda d: (d[2], d[1]))
        for i, d in enumerate(seq_rows):
            upto = [x[3] for x in seq_rows[: i + 1] if x[3] is not None]
            expected[d[1]] = (
                sum(upto) if upto else None,
                i + 1,
                max(upto) if upto else None,
                seq_rows[0][1],
                seq_rows[i - 1][1] if i else None,
                seq_rows[i + 1][1] if i + 1 < len(seq_rows) else None,
            )
    assert got == expected


def match_model(events):
    """events: (key, order, side, id) in any order -> set of matched id pairs (side 0 id, side 1 id)."""
    out, waiting = set(), {}
    for key, _, side, ident in sorted(events, key=lambda e: (e[0], e[1])):
        w = waiting.get(key)
        if w is not None and w[0] != side:
            out.add((w[1], ident) if w[0] == 0 else (ident, w[1]))
            waiting[key] = None
        else:
            waiting[key] = (side, ident)
    return out


@SETTINGS
@given(sides=st.lists(st.tuples(st.sampled_from(["x", "x", "y"]), st.integers(0, 1)), min_size=1, max_size=50))
def test_match_once_matches_model(spark, sides):
    events = [(k, i, s, i) for i, (k, s) in enumerate(sides)]
    df = spark.createDataFrame(events, "k string, seq bigint, side int, ident bigint")
    left = df.where("side = 0").select("k", "seq")
    right = df.where("side = 1").select("k", "seq")
    ann = annotate_match_once(tag_sides(left, right, ["k", "seq"]), ["k"], ["seq"], carry=["seq"])
    got = set()
    for r in ann.where("matched").collect():
        got.add((r.prev_seq, r.seq) if r._side == 1 else (r.seq, r.prev_seq))
    assert got == match_model(events)
    unmatched = {r.seq for r in ann.where(~F.col("consumed")).collect()}
    matched_ids = {x for pair in got for x in pair}
    assert unmatched == {e[3] for e in events} - matched_ids


def alarm_model(rows, hold=5):
    """rows: (key, ts, seq, vc) -> set of (key, run_start_seq)."""
    out = set()
    for key in {r[0] for r in rows}:
        seq_rows = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev_vc, was, armed = 0, False, None
        for _, ts, seq, vc in seq_rows:
            if armed is not None and ts > armed[1]:
                out.add((key, armed[0]))
                armed = None
            rising = vc > prev_vc
            if rising and not was:
                armed = (seq, ts + hold)
            elif not rising:
                armed = None
            prev_vc, was = vc, rising
        if armed is not None:
            out.add((key, armed[0]))
    return out


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g", "g", "h"]), st.integers(0, 40), st.integers(0, 6)), min_size=1, max_size=50))
def test_rising_alarm_matches_model(spark, rows):
    data = [(k, ts, i + 1, vc) for i, (k, ts, vc) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, ts bigint, seq bigint, vc int")
    got = {(r.id, r.run_start_seq) for r in rising_alarms(df, ["id"], "ts", "seq", "vc").collect()}
    assert got == alarm_model(data)


@SETTINGS
@given(rows=rows_strategy, n_buckets=st.integers(1, 9), exclusive=st.booleans())
def test_single_order_scan_matches_model(spark, rows, n_buckets, exclusive):
    data = [(k, i * 3 + 1, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq bigint, t bigint, v int")
    out = ordered_scan(
        df,
        ["k"],
        ["seq"],
        running={"s": ("sum", F.col("v")), "f": ("first", F.col("v")), "l": ("last", F.col("t")), "m": ("min", F.col("v"))},
        previous={"p": F.col("v")},
        following={"n": F.col("t")},
        exclusive=exclusive,
        n_buckets=n_buckets,
    )
    got = {r.seq: (r.s, r.f, r.l, r.m, r.p, r.n) for r in out.collect()}
    expected = {}
    for k in {d[0] for d in data}:
        seq_rows = sorted((d for d in data if d[0] == k), key=lambda d: d[1])
        for i, d in enumerate(seq_rows):
            frame = seq_rows[:i] if exclusive else seq_rows[: i + 1]
            vals = [x[3] for x in frame if x[3] is not None]
            expected[d[1]] = (
                sum(vals) if vals else None,
                frame[0][3] if frame else None,
                frame[-1][2] if frame else None,
                min(vals) if vals else None,
                seq_rows[i - 1][3] if i else None,
                seq_rows[i + 1][2] if i + 1 < len(seq_rows) else None,
            )
    assert got == expected


def test_scan_on_one_bucket_and_on_empty_input(spark):
    df = spark.createDataFrame([("k", 5, 1), ("k", 9, 2), ("j", 7, 3)], "k string, seq bigint, v int")
    out = ordered_scan(df, ["k"], ["seq"], running={"s": ("sum", F.col("v"))}, n_buckets=1)
    assert sorted((r.seq, r.s) for r in out.collect()) == [(5, 1), (7, 3), (9, 3)]
    empty = df.where("seq < 0")
    assert ordered_scan(empty, [], ["seq"], running={"s": ("sum", F.col("v"))}).count() == 0
