"""Record parsing and quarantine rules on hand-made landing messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.text import tokens
from eventlens.plans.messages import parse_order_messages
from eventlens.sources import messages

LANDING = "topic string, partition int, offset bigint, msg_key string, value string, ingest_time timestamp"
T = dt.datetime(2025, 1, 1)


def landing(spark, rows):
    return spark.createDataFrame([(t, p, o, None, v, T) for t, p, o, v in rows], LANDING)


def test_sensor_records(spark):
    df = landing(
        spark,
        [
            ("sensor", 0, 0, "a,1,2,3"),
            ("sensor", 0, 1, "a,1"),
            ("sensor", 0, 2, "a,x,2"),
            ("sensor", 0, 3, "b, 5 ,7\nc,6,8"),
            ("sensor", 0, 3, "b, 5 ,7\nc,6,8"),
            ("sensor", 0, 4, ""),
            ("sensor", 0, 5, "d,1,2,,"),
            ("sensor", 0, 6, "e,1,99999999999"),
            ("sensor", 0, 7, "f,+4,-2"),
            ("sensor", 0, 8, "g,\t4,2"),
        ],
    )
    got = {(r.offset, r.record_no): (r.status, r.id, r.ts, r.vc) for r in messages.parse_topic(df, "sensor").collect()}
    assert got == {
        (0, 0): ("ok", "a", 1, 2),
        (1, 0): ("bad", None, None, None),
        (2, 0): ("bad", None, None, None),
        (3, 0): ("ok", "b", 5, 7),
        (3, 1): ("ok", "c", 6, 8),
        (4, 0): ("bad", None, None, None),
        (5, 0): ("ok", "d", 1, 2),
        (6, 0): ("bad", None, None, None),
        (7, 0): ("ok", "f", 4, -2),
        (8, 0): ("bad", None, None, None),
    }


def test_order_records_keep_inner_empty_fields(spark):
    df = landing(spark, [("order", 1, 0, "7,create,,100"), ("order", 1, 1, "8,pay,abc,101,,"), ("order", 1, 2, "9,pay,,")])
    got = {r.offset: (r.status, r.order_id, r.event_type, r.tx_id, r.ts) for r in messages.parse_topic(df, "order").collect()}
    assert got == {0: ("ok", 7, "create", "", 100), 1: ("ok", 8, "pay", "abc", 101), 2: ("bad", None, None, None, None)}


def test_flatten_keeps_empty_pieces(spark):
    df = landing(spark, [("receipt", 0, 0, "a\n\nb\n")])
    got = [(r.record_no, r.record) for r in messages.flatten_records(messages.distinct_messages(df)).orderBy("record_no").collect()]
    assert got == [(0, "a"), (1, ""), (2, "b"), (3, "")]


def test_line_terminator_is_part_of_a_field(spark):
    df = landing(spark, [("sensor", 0, 0, "a,1,5\r"), ("sensor", 0, 1, "a\r,1,5")])
    got = {r.offset: (r.status, r.id) for r in messages.parse_topic(df, "sensor").collect()}
    assert got == {0: ("bad", None), 1: ("ok", "a\r")}


def test_words_that_end_in_a_line_terminator(spark):
    df = spark.createDataFrame([("a \r",), (" \r",), ("a  ",)], "line string").select(tokens(F.col("line")).alias("words"))
    assert [r.words for r in df.collect()] == [["a", "\r"], ["", "\r"], ["a"]]


def test_parse_job_on_an_empty_topic(spark, tmp_path):
    landing(spark, []).write.parquet(f"{tmp_path}/landing_messages.parquet")
    assert parse_order_messages(spark, str(tmp_path)).collect() == []
