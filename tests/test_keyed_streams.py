"""Streams that keep a row for each key, cut into small batches and stopped in between."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.plans import payments, sensors, streams
from eventlens.streaming import jobs, keyed
from eventlens.tables import stream_table
from tests.conftest import rows_of
from tests.test_streams import run_in_two_sessions


def test_table_keeps_the_newest_row_of_each_key(spark, tmp_path):
    rng, expected = random.Random(8), {}
    for batch_id in range(11):
        if batch_id in (0, 2):  # after a restart, folders of the earlier run are left alone
            table = keyed.KeyedTable(spark, str(tmp_path), ["k"], "k string, n int", merge_every=3)
        changed = {rng.choice([None, "a", "b", "c", "d"]): rng.random() < 0.3 for _ in range(2)}
        rows = [(k, batch_id, gone) for k, gone in changed.items()]
        for _ in range(2 if batch_id in (3, 7) else 1):  # a batch that is replayed changes nothing more
            table.write(batch_id, spark.createDataFrame(rows, "k string, n int, gone boolean"))
        expected = {k: n for k, n in expected.items() if k not in changed} | {k: batch_id for k, gone in changed.items() if not gone}
        assert {r.k: r.n for r in table.read().collect()} == expected
    assert table.versions() == [0, 1, 6, 7, 8, 9, 10]
    whole = spark.read.parquet(f"{tmp_path}/v=9")
    assert whole.count() == whole.select("k").distinct().count()


def test_table_without_keys_has_one_row(spark, tmp_path):
    table = keyed.KeyedTable(spark, str(tmp_path), [], "n int", merge_every=2)
    assert table.read().collect() == []
    for i in range(5):
        table.write(i, spark.createDataFrame([(i,)], "n int"))
        assert [r.n for r in table.read().collect()] == [i]


@pytest.mark.parametrize(
    ("job", "columns", "batch"),
    [
        (keyed.running_sums, keyed.SUMS, sensors.sensor_running_sum),
        (keyed.count_windows, keyed.COUNT_WINDOWS, sensors.sensor_count_window_3),
    ],
)
def test_gauge_streams_equal_the_batch_form_after_a_restart(spark, small_tables, tmp_path, job, columns, batch):
    run_in_two_sessions(spark, small_tables, "water_sensor", job, str(tmp_path))
    assert rows_of(keyed.results(spark, str(tmp_path), columns)) == rows_of(batch(spark, small_tables))


@pytest.mark.parametrize("slices", [1, 4])
def test_replayed_logs_match_as_in_one_batch(spark, small_tables, slices):
    got = streams.order_reconciliation_stream_replay(spark, small_tables, slices)
    assert rows_of(got) == rows_of(payments.order_reconciliation(spark, small_tables).select(got.columns))


def test_a_waiting_payment_is_replaced_and_then_served(spark, tmp_path):
    """Order, order, receipt: the second order gets the receipt. Another receipt then waits for a third order."""
    orders = "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint"
    receipts = "seq bigint, tx_id string, pay_channel string, ts bigint"
    landed = [
        ("receipt_log", receipts, []),
        ("order_log", orders, [(1, 11, "pay", "t", 100), (2, 10, "create", "", 90)]),
        ("order_log", orders, [(3, 12, "pay", "t", 101)]),
        ("receipt_log", receipts, [(1, "t", "wallet", 95)]),
        ("receipt_log", receipts, [(2, "t", "points", 102)]),
        ("order_log", orders, [(4, 13, "pay", "t", 103), (5, 14, "pay", "T", 103)]),
    ]
    for i, (name, schema, rows) in enumerate(landed):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{name}-{i}.parquet")
        if i:
            logs = [stream_table(spark, f"{tmp_path}/in", n) for n in ("order_log", "receipt_log")]
            jobs.run(keyed.matched_payments(*logs, f"{tmp_path}/out"))
    got = keyed.results(spark, f"{tmp_path}/out", keyed.MATCHES).select("order_seq", "receipt_seq", F.col("pay_channel"))
    assert sorted(tuple(r) for r in got.collect()) == [(3, 1, "wallet"), (4, 2, "points")]


@pytest.mark.parametrize("cuts", [(3,), (1, 2, 5), (2, 4, 6)])
def test_late_rows_count_the_same_however_the_stream_is_cut(spark, tmp_path, cuts):
    """The window from 100 closes with two readings and gets a third; the last reading of it is too late."""
    times = [101, 106, 102, 107, 103, 109, 104]
    rows = [(i, "a", t, 1, 0) for i, t in enumerate(times)]
    for i, (a, b) in enumerate(zip((0, *cuts), (*cuts, len(rows)))):
        part = spark.createDataFrame(rows[a:b], "seq bigint, id string, ts bigint, vc int, arrival_ms bigint")
        part.coalesce(1).write.parquet(f"{tmp_path}/in/water_sensor-{i}.parquet")
        got = streams.tumbling_allowed_lateness_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        got = sorted((r.window_start, r.emission, r.readings, r.trigger_seq) for r in got.collect())
    assert got == [(100, 0, 2, None), (100, 1, 3, 4), (105, 0, 3, None)]


def test_late_windows_equal_the_batch_form_in_several_batches(spark, small_tables, tmp_path):
    readings = sensors.readings(spark, small_tables)
    cut = readings.approxQuantile("seq", [0.3, 0.7], 0.0)
    parts = [F.col("seq") < cut[0], F.col("seq").between(cut[0], cut[1] - 1), F.col("seq") >= cut[1]]
    for i, part in enumerate(parts):
        readings.where(part).coalesce(1).write.parquet(f"{tmp_path}/in/water_sensor-{i}.parquet")
        got = streams.tumbling_allowed_lateness_stream(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows_of(got) == rows_of(sensors.tumbling_allowed_lateness(spark, small_tables))


def live_results(rows, size=5, delay=2, lateness=2):
    """Walk the readings one by one."""
    newest, windows, out = None, {}, []

    def emit(key, stage, clock):
        w = windows[key]
        w["emitted"] += 1
        out.append((*key, w["emitted"], stage, clock, w["n"], w["total"]))

    for gauge, ts, level in rows:
        before, key = newest, (gauge, ts - ts % size)
        end = key[1] + size
        if before is not None and before - delay >= end + lateness:
            continue
        w = windows.setdefault(key, {"n": 0, "total": 0, "emitted": 0, "closed": False})
        w["n"], w["total"] = w["n"] + 1, w["total"] + level
        if before is not None and before - delay >= end:
            w["closed"] = True
            emit(key, "late", before - delay)
        if before is None or ts > before:
            newest = ts
            for k in [k for k, v in windows.items() if not v["closed"]]:
                windows[k]["closed"] = newest - delay >= k[1] + size
                emit(k, "final" if windows[k]["closed"] else "early", newest - delay)
    for k in [k for k, v in windows.items() if not v["closed"]]:
        emit(k, "final", None)
    return sorted(out, key=repr)


@pytest.mark.parametrize("cuts", [(), (1, 20), (7, 8, 33)])
def test_live_windows_equal_a_walk_over_single_readings(spark, tmp_path, cuts):
    """Times rise in steps, some readings are late or far too late, and one gap closes several windows at once."""
    rng, now, rows = random.Random(3), 100, []
    for i in range(60):
        now += rng.choice([0, 0, 1, 1, 2]) + (40 if i == 30 else 0)
        rows.append((rng.choice("ab"), now - rng.choice([0, 0, 0, 1, 3, 6, 9, 14]), rng.randint(0, 99)))
    for i, (a, b) in enumerate(zip((0, *cuts), (*cuts, len(rows)))):
        part = [(a + n, *row, 0) for n, row in enumerate(rows[a:b])]
        landed = spark.createDataFrame(part, "seq bigint, id string, ts bigint, vc int, arrival_ms bigint")
        landed.coalesce(1).write.parquet(f"{tmp_path}/in/water_sensor-{i}.parquet")
        got = streams.sensor_live_windows(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted((tuple(r) for r in got), key=repr) == live_results(rows)
    assert {r.stage for r in got} == {"early", "final", "late"}
