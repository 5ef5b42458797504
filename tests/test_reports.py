"""Business reports on rows worked out by hand. All names, ids and messages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ads, archive, clicks, marketing, messages, payments, streams
from eventlens.sources.topic_log import TopicLog
from eventlens.tables import SCHEMAS
from tests.conftest import rows_of


@pytest.fixture
def land(spark, tmp_path):
    """Store rows as a table, numbered in their order where the table has a ``seq``."""

    def store(name, rows, part="", folder=tmp_path):
        if SCHEMAS[name].startswith("seq"):
            rows = [(i, *row) for i, row in enumerate(rows)]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}{part}.parquet")
        return str(folder)

    return store


def shop(*events):
    return [(user, item, 1, behavior, ts) for user, item, behavior, ts in events]


def test_trending_items_break_ties_by_id_and_count_in_twelve_hours(spark, land):
    views = [(1, item, "pv", 7200) for item in (9, 9, 8, 7, 6, 6)] + [(1, 5, "PV", 7200), (1, 4, "pv", 7499)]
    got = clicks.trending_items(spark, land("user_behavior", shop(*views))).collect()
    assert {r.window_start for r in got} == set(range(3900, 7201, 300))
    assert all(r.window_end == r.window_start + 3600 for r in got)
    assert sorted((r.rank, r.item_id, r.views) for r in got if r.window_start == 3900) == [(1, 6, 2), (2, 9, 2), (3, 4, 1)]


def test_purchase_funnel_needs_the_steps_in_order(spark, land):
    day = 86_400
    events = [
        (1, 1, "cart", 10), (1, 1, "pv", 11), (1, 1, "buy", 12),  # a viewer only
        (2, 1, "pv", 10), (2, 2, "cart", 10), (2, 3, "buy", 10),  # equal times go by arrival
        (3, 1, "pv", 10), (3, 1, "buy", 11), (3, 1, "cart", 12),
        (4, 1, "pv", day - 1), (4, 1, "cart", day),  # the next day starts anew
        (5, 1, "pv", day), (5, 1, "cart", day + 1), (5, 1, "buy", day + 2), (5, 1, "cart", day + 3),
        (6, 1, "buy", 3 * day),
    ]
    got = clicks.daily_purchase_funnel(spark, land("user_behavior", shop(*events)))
    assert rows_of(got) == [(0, 4, 2, 1), (day, 1, 1, 1)]


def test_retention_counts_from_the_earliest_visit(spark, land):
    day = 86_400
    events = [(1, 1, "pv", 2 * day), (1, 1, "pv", 5), (1, 1, "pv", 6), (2, 1, "pv", 7), (3, 1, "pv", 2 * day), (3, 1, "buy", 3 * day)]
    got = clicks.visitor_retention(spark, land("user_behavior", shop(*events)))
    assert rows_of(got) == [(0, 0, 2), (0, 2, 1), (2 * day, 0, 1)]


def test_installs_are_credited_to_the_last_touch(spark, land):
    events = [
        (1, "INSTALL", "a", 5), (1, "CLICK", "b", 6), (1, "DOWNLOAD", None, 7), (1, "INSTALL", "a", 7), (1, "download", "c", 8),
        (1, "INSTALL", "a", 9), (2, "INSTALL", "a", 9), (2, "CLICK", "d", 9),
    ]
    got = marketing.install_attribution(spark, land("app_marketing", events))
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, None, None), (3, 1, 2, None), (5, 1, 2, None), (6, 2, None, None)]


def test_settlement_tells_unpaid_unconfirmed_and_settled_orders(spark, land):
    orders = [(1, "create", "", 10), (1, "pay", "x", 12), (2, "pay", "x", 13), (3, "create", "", 14), (4, "pay", "X", 15), (5, "pay", "", 16)]
    land("order_log", orders)
    tables = land("receipt_log", [("x", "wallet", 11), ("x", "wallet", 20), ("", "wallet", 1)])
    got = {r.order_id: tuple(r)[1:] for r in payments.order_settlement_status(spark, tables).collect()}
    assert got == {
        1: (10, 12, 11, "settled"), 2: (None, 13, 11, "settled"), 3: (14, None, None, "unpaid"),
        4: (None, 15, None, "unconfirmed"), 5: (None, 16, None, "unconfirmed"),
    }


def test_suspicious_clicks_leave_the_log(spark, land, tmp_path):
    log = [(1, 7, "p", str(i), i) for i in range(4)] + [(1, 7, "p", "c", 86_400), (1, 8, "p", "c", 1)] + [(2, 7, "p", "c", 1)] * 3
    tables, clean = land("ad_click_log", log), str(tmp_path / "clean")
    assert rows_of(ads.ad_click_fraud_filter(spark, tables, limit=3, clean_log=clean)) == [(1, 7, 0, 4)]
    kept = spark.read.parquet(clean)
    assert sorted(r.seq for r in kept.collect()) == [4, 5, 6, 7, 8] and len(kept.columns) == 6


RAW = [
    ("sensor", 0, 0, "ws-1, 3600 ,80\nws-1,3601,79,more\n"),
    ("sensor", 0, 1, "ws-1,3601,+7"),
    ("user_behavior", 0, 0, "1,2,3,pv,7200\n1,2,3,PV,7200\n1,2,3,pv,7201"),
    ("order", 1, 0, "5,pay,,7300\n5,create,t,soon"),
    ("weather", 0, 0, "sunny\nwarm"),
    ("a:b", 0, 0, ""),
]


def landed(rows):
    return [(topic, partition, offset, None, value, None) for topic, partition, offset, value in rows]


def test_hourly_report_counts_usable_records_and_keeps_the_rest(spark, land, tmp_path):
    tables = land("landing_messages", landed([*RAW, RAW[0]]))
    got = messages.landing_hourly_report(spark, tables, records=str(tmp_path / "records"))
    assert rows_of(got) == [(3600, 0, 0, 0, 0, 0, 1), (7200, 2, 1, 0, 1, 0, 0)]
    bad = spark.read.parquet(str(tmp_path / "records")).where("status = 'bad'").select("topic", "offset", "record_no", "record")
    assert rows_of(bad) == [("a:b", 0, 0, ""), ("order", 0, 1, "5,create,t,soon"), ("sensor", 0, 2, ""), ("weather", 0, 0, "sunny\nwarm")]


def test_relay_publishes_each_record_once_across_restarts(spark, land, tmp_path):
    for i, part in enumerate((RAW[:1], [*RAW[:4], RAW[1]], RAW)):
        tables = land("landing_messages", landed(part), f"-{i}", tmp_path / "in")
        got = streams.relay_clean_messages(spark, tables, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        ("sensor_clean", "sensor", 0, 0, 0, "ws-1, 3600 ,80".replace(" ", "")), ("sensor_clean", "sensor", 0, 0, 1, "ws-1,3601,79"),
        ("dead_letter", "sensor", 0, 0, 2, ""), ("sensor_clean", "sensor", 0, 1, 0, "ws-1,3601,7"),
        ("user_behavior_clean", "user_behavior", 0, 0, 0, "1,2,3,pv,7200"), ("user_behavior_clean", "user_behavior", 0, 0, 1, "1,2,3,PV,7200"),
        ("user_behavior_clean", "user_behavior", 0, 0, 2, "1,2,3,pv,7201"), ("order_clean", "order", 1, 0, 0, "5,pay,,7300"),
        ("dead_letter", "order", 1, 0, 1, "5,create,t,soon"), ("dead_letter", "weather", 0, 0, 0, "sunny\nwarm"),
        ("dead_letter", "a:b", 0, 0, 0, ""),
    ])
    log = TopicLog(spark, str(tmp_path / "out"), "sensor_clean").read()
    ends = log.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last"))
    assert ends.where("n <> last + 1").isEmpty()


def test_archive_is_the_same_however_it_is_loaded(spark, tmp_path):
    rows = [(5, 1, "pay"), (2, 1, "pay"), (9, 1, None), (7, 1, None), (3, 86_400, "pay"), (1, 86_399, "Pay"), (8, 86_400, "pay")]
    made = [spark.createDataFrame(part, "seq bigint, ts bigint, kind string") for part in (rows, rows[:3], rows[3:], rows[:5])]

    def load(name, parts):
        folder = str(tmp_path / name)
        reports = [rows_of(archive.archive_events(part, folder, "ts")) for part in parts]
        return reports, rows_of(spark.read.parquet(folder).select("seq", "ts", "kind", F.col("day_start").cast("bigint")))

    reports, whole = load("whole", made[:1])
    assert reports == [[(0, 5, 3), (86_400, 2, 1)]]
    assert whole == rows_of(spark.createDataFrame([(1, 86_399, "Pay", 0), (2, 1, "pay", 0), (3, 86_400, "pay", 86_400), (7, 1, None, 0)]))
    assert load("parts", [made[2], made[1], made[3]])[1] == whole
