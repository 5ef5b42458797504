"""Streaming jobs give the batch result however the input is cut into files and micro-batches,
and across a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.plans import clicks, sensors, streams, text
from eventlens.sources import offset_source
from eventlens.streaming import jobs
from eventlens.tables import SCHEMAS, read_table, stream_table
from tests.conftest import rows_of


def split_table(src_dir: str, name: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by("seq")
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def land(folder: str, name: str, chunk: pa.Table, i: int) -> None:
    pq.write_table(chunk, f"{folder}/{name}-{i:03d}.parquet")


def run_in_two_sessions(spark, src_dir, name, build, out):
    """Land half of the files, drain, land the rest, restart from the checkpoint and drain."""
    landing = tempfile.mkdtemp(prefix="landing-")
    chunks = split_table(src_dir, name, 4)
    for i, c in enumerate(chunks[:2]):
        land(landing, name, c, i)
    jobs.run(build(stream_table(spark, landing, name, max_files_per_trigger=1), out))
    for i, c in enumerate(chunks[2:], start=2):
        land(landing, name, c, i)
    jobs.run(build(stream_table(spark, landing, name, max_files_per_trigger=1), out))


def test_word_count_stream_survives_restart(spark, small_tables):
    out = tempfile.mkdtemp(prefix="wc-")
    run_in_two_sessions(spark, small_tables, "text_lines", lambda s, o: jobs.publish_updates(jobs.word_counts(s), o), out)
    got = jobs.current_result(spark, out, ["word"], ["word", "count"])
    assert rows_of(got) == rows_of(text.word_count(spark, small_tables))


def test_unique_visitors_stream_survives_restart(spark, small_tables):
    out = tempfile.mkdtemp(prefix="uv-")
    run_in_two_sessions(spark, small_tables, "user_behavior", lambda s, o: jobs.publish_updates(jobs.unique_visitor_count(s), o), out)
    assert rows_of(jobs.current_result(spark, out, [], ["uv"])) == rows_of(clicks.unique_visitors(spark, small_tables))


def test_running_sum_stream_survives_restart(spark, small_tables):
    out = tempfile.mkdtemp(prefix="rs-")
    run_in_two_sessions(spark, small_tables, "water_sensor", lambda s, o: jobs.append_rows(jobs.running_level_sums(s), o), out)
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}").select("seq", "id", "ts", "vc_sum")
    assert rows_of(got) == rows_of(sensors.sensor_running_sum(spark, small_tables))


def test_count_window_stream_survives_restart(spark, small_tables):
    out = tempfile.mkdtemp(prefix="cw-")
    run_in_two_sessions(spark, small_tables, "water_sensor", lambda s, o: jobs.append_rows(jobs.count_windows_of_three(s), o), out)
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}").select("id", "window_no", "first_seq", "last_seq", "vc_sum")
    assert rows_of(got) == rows_of(sensors.sensor_count_window_3(spark, small_tables))


def test_offset_source_delivers_each_offset_once(spark, small_tables):
    landing = tempfile.mkdtemp(prefix="mk-")
    out = tempfile.mkdtemp(prefix="mk-out-")
    chunks = split_table(small_tables, "app_marketing", 3)
    land(landing, "app_marketing", chunks[0], 0)
    jobs.run(jobs.append_rows(offset_source.stream_offsets(spark, landing, "app_marketing"), out))
    land(landing, "app_marketing", chunks[1], 1)
    land(landing, "app_marketing", chunks[2], 2)
    jobs.run(jobs.append_rows(offset_source.stream_offsets(spark, landing, "app_marketing"), out))
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}")
    expected = read_table(spark, small_tables, "app_marketing").withColumnRenamed("seq", "offset")
    cols = ["offset", "user_id", "behavior", "channel", "ts_ms"]
    assert rows_of(got.select(cols)) == rows_of(expected.select(cols))
    cut = expected.approxQuantile("offset", [0.5], 0.1)[0]
    before = offset_source.read_offsets(spark, small_tables, "app_marketing", up_to=int(cut))
    after = offset_source.read_offsets(spark, small_tables, "app_marketing", after=int(cut))
    assert before.count() and after.count()
    assert rows_of(before.union(after).select(cols)) == rows_of(expected.select(cols))


def test_landing_ingest_counts_each_message_once(spark, small_tables):
    out = tempfile.mkdtemp(prefix="ingest-")
    landing = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(f"{small_tables}/landing_messages.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/landing_messages-000.parquet")
    jobs.run(jobs.ingest_landing(stream_table(spark, landing, "landing_messages"), out))
    # the second file repeats the first half: a redelivery that must not count again
    pq.write_table(table, f"{landing}/landing_messages-001.parquet")
    jobs.run(jobs.ingest_landing(stream_table(spark, landing, "landing_messages"), out))
    summary = {r.topic: r for r in jobs.ingest_summary(spark, out).collect()}
    msgs = read_table(spark, small_tables, "landing_messages").dropDuplicates(["topic", "partition", "offset"])
    expected = {r.topic: r.n for r in msgs.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    assert {t: r.messages for t, r in summary.items()} == expected
    for r in summary.values():
        assert r.ok + r.bad == r.records
    sensor_ok = jobs.typed_records(spark, out, "sensor").select("partition", "offset", "record_no", "id", "ts", "vc")
    assert jobs.quarantined_records(spark, out).where("topic = 'sensor'").count() == summary["sensor"].bad
    from eventlens.sources import messages

    parsed = messages.parse_topic(read_table(spark, small_tables, "landing_messages"), "sensor").where("status = 'ok'")
    assert rows_of(sensor_ok) == rows_of(parsed.select("partition", "offset", "record_no", "id", "ts", "vc"))


def test_stream_schema_is_declared():
    assert set(SCHEMAS) >= {"water_sensor", "text_lines", "landing_messages"}


def test_match_once_stream_survives_restart(spark, small_tables):
    from eventlens.plans import payments

    orders = pq.read_table(f"{small_tables}/order_log.parquet").sort_by("ts")
    receipts = pq.read_table(f"{small_tables}/receipt_log.parquet").sort_by("ts")
    cut = orders.column("ts").to_pylist()[orders.num_rows // 2]
    landing = tempfile.mkdtemp(prefix="pay-")
    out = tempfile.mkdtemp(prefix="pay-out-")

    def land_slice(i, lo, hi):
        for name, t in (("order_log", orders), ("receipt_log", receipts)):
            ts = t.column("ts").to_pylist()
            idx = [k for k, v in enumerate(ts) if lo <= v < hi]
            pq.write_table(t.take(idx), f"{landing}/{name}-{i:03d}.parquet")

    def run_once():
        matched = jobs.match_payments(stream_table(spark, landing, "order_log"), stream_table(spark, landing, "receipt_log"), state_buckets=7)
        jobs.run(jobs.append_rows(matched, out))

    # both logs arrive in event-time slices, so arrival order agrees with the batch walk
    land_slice(0, -(2**62), cut)
    run_once()
    land_slice(1, cut, 2**62)
    run_once()
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}")
    assert rows_of(got) == rows_of(payments.order_reconciliation(spark, small_tables).select(got.columns))


def test_rising_alarm_stream_fires_timers_across_restart(spark):
    base = 1549044100
    sample = [
        (1, "s1", 22, 10), (2, "s1", 23, 20), (3, "s2", 24, 30), (4, "s1", 25, 40), (5, "s2", 26, 50),
        (6, "s2", 27, 60), (7, "s1", 28, 70), (8, "s3", 29, 80), (9, "s1", 30, 90), (10, "s3", 30, 100),
    ]
    # a reading far in the future moves the watermark past every pending deadline
    closing = [(11, "zz", 100000, 0)]
    landing = tempfile.mkdtemp(prefix="alarm-")
    out = tempfile.mkdtemp(prefix="alarm-out-")

    def land_rows(i, rows):
        t = pa.table(
            {
                "seq": [r[0] for r in rows],
                "id": [r[1] for r in rows],
                "ts": [base + r[2] for r in rows],
                "vc": pa.array([r[3] for r in rows], pa.int32()),
                "arrival_ms": [(base + r[2]) * 1000 for r in rows],
            }
        )
        pq.write_table(t, f"{landing}/water_sensor-{i:03d}.parquet")

    def run_once():
        alarms = jobs.rising_level_alarms(stream_table(spark, landing, "water_sensor"), delay="1 second")
        jobs.run(jobs.append_rows(alarms, out))

    land_rows(0, sample[:6])
    run_once()
    land_rows(1, sample[6:] + closing)
    run_once()
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}")
    assert sorted((r.id, r.alarm_ts - base) for r in got.collect()) == [("s1", 27), ("s2", 29), ("s3", 34)]


def test_processing_time_windows_cover_every_reading(spark, small_tables):
    out = tempfile.mkdtemp(prefix="pt-")
    jobs.run(jobs.publish_updates(jobs.processing_time_window_counts(stream_table(spark, small_tables, "water_sensor")), out))
    got = jobs.current_result(spark, out, ["id", "window_start_ms"], ["id", "window_start_ms", "readings", "vc_sum"])
    totals = got.groupBy("id").agg(F.sum("readings").alias("n"), F.sum("vc_sum").alias("s"))
    assert rows_of(totals) == rows_of(sensors.sensor_vc_total(spark, small_tables).select("id", F.col("readings").alias("n"), F.col("vc_sum").alias("s")))


def test_late_tolerant_windows_match_batch_windows_when_nothing_is_too_late(spark, small_tables):
    out = tempfile.mkdtemp(prefix="late-")
    run_in_two_sessions(
        spark, small_tables, "water_sensor",
        lambda s, o: jobs.publish_updates(jobs.late_tolerant_window_counts(s, delay_s=100000, lateness_s=0), o), out,
    )
    got = jobs.current_result(spark, out, ["id", "window_start"], ["id", "window_start", "window_end", "readings", "vc_sum"])
    assert rows_of(got) == rows_of(sensors.sensor_tumbling_5s(spark, small_tables))


def test_word_sessions_stream_matches_batch_sessions(spark, small_tables):
    out = tempfile.mkdtemp(prefix="ws-")
    landing = tempfile.mkdtemp(prefix="ws-landing-")
    pq.write_table(pq.read_table(f"{small_tables}/text_lines.parquet"), f"{landing}/text_lines-000.parquet")
    # a line far in the future closes every earlier session
    closing = pa.table({"seq": [2**40], "line": ["zzclose"], "arrival_ms": [2**45]})
    pq.write_table(closing, f"{landing}/text_lines-001.parquet")
    jobs.run(jobs.append_rows(jobs.word_sessions(stream_table(spark, landing, "text_lines", max_files_per_trigger=1)), out))
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}").where("word <> 'zzclose'")
    assert rows_of(got) == rows_of(text.word_session_counts(spark, small_tables).select(got.columns))


def test_topic_stream_resumes_without_repeats(spark, small_tables):
    from eventlens.plans import messages as message_jobs

    landing = tempfile.mkdtemp(prefix="topic-")
    out = tempfile.mkdtemp(prefix="topic-out-")
    table = pq.read_table(f"{small_tables}/landing_messages.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/landing_messages-000.parquet")
    jobs.run(jobs.append_rows(jobs.topic_stream(stream_table(spark, landing, "landing_messages"), "sensor"), out))
    pq.write_table(table.slice(half), f"{landing}/landing_messages-001.parquet")
    # a redelivery of messages already read
    pq.write_table(table.slice(0, 50), f"{landing}/landing_messages-002.parquet")
    jobs.run(jobs.append_rows(jobs.topic_stream(stream_table(spark, landing, "landing_messages"), "sensor"), out))
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}")
    assert rows_of(got) == rows_of(message_jobs.topic_lines_source(spark, small_tables))


def test_running_levels_stream_matches_batch_forms(spark, small_tables):
    out = tempfile.mkdtemp(prefix="levels-")
    run_in_two_sessions(spark, small_tables, "water_sensor", lambda s, o: jobs.append_rows(jobs.running_levels(s), o), out)
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}")
    assert rows_of(got.select("seq", "id", F.col("first_ts").alias("ts"), "vc_min")) == rows_of(sensors.sensor_running_min(spark, small_tables))
    assert rows_of(got.select("seq", "id", F.col("first_ts").alias("ts"), "vc_max")) == rows_of(sensors.sensor_running_max(spark, small_tables))
    assert rows_of(got.select("seq", "id", "ts", "vc_sum")) == rows_of(sensors.sensor_running_reduce(spark, small_tables))
    assert rows_of(got.select("seq", "id", "min_seq", "min_ts", "min_vc")) == rows_of(sensors.sensor_running_min_by(spark, small_tables))


def test_sliding_count_stream_matches_batch(spark, small_tables):
    out = tempfile.mkdtemp(prefix="slide-")
    run_in_two_sessions(spark, small_tables, "water_sensor", lambda s, o: jobs.append_rows(jobs.sliding_count_windows(s), o), out)
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}").select("id", "n", "last_seq", "readings", "vc_sum")
    assert rows_of(got) == rows_of(sensors.sensor_sliding_count_3_2(spark, small_tables))


def _land_with_closing_row(src_dir, name, closing: dict, parts: int = 3) -> str:
    landing = tempfile.mkdtemp(prefix=f"{name}-closing-")
    chunks = split_table(src_dir, name, parts)
    for i, c in enumerate(chunks):
        land(landing, name, c, i)
    schema = chunks[0].schema
    row = pa.table({f.name: pa.array([closing.get(f.name)], f.type) for f in schema})
    land(landing, name, row, parts)
    return landing


def test_closed_windows_equal_batch_windows_once_all_are_closed(spark, small_tables):
    # a reading far in the future closes every window; the delay exceeds any lateness in the table
    landing = _land_with_closing_row(small_tables, "water_sensor", {"seq": 2**60, "id": "zz-closing", "ts": 2**33, "vc": 0, "arrival_ms": 2**43})
    out = tempfile.mkdtemp(prefix="closed-")
    rows = stream_table(spark, landing, "water_sensor", max_files_per_trigger=1)
    jobs.run(jobs.append_rows(jobs.closed_windows(rows, delay="2 hours"), out))
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}").where("id <> 'zz-closing'")
    assert rows_of(got) == rows_of(sensors.sensor_tumbling_5s(spark, small_tables).select(got.columns))


def test_closed_hourly_page_views_equal_batch_once_all_are_closed(spark, small_tables):
    # a page view far in the future closes every hour; the delay exceeds any lateness in the table
    landing = _land_with_closing_row(
        small_tables, "user_behavior", {"seq": 2**60, "user_id": 1, "item_id": 1, "category_id": 1, "behavior": "pv", "ts": 2**33}
    )
    out = tempfile.mkdtemp(prefix="hourly-")
    rows = stream_table(spark, landing, "user_behavior", max_files_per_trigger=1)
    jobs.run(jobs.append_rows(jobs.closed_hourly_page_views(rows, delay="2 days"), out))
    got = spark.read.parquet(f"{out}/{jobs.OUTPUT}").where(F.col("window_start") < 2**33 - 3600)
    assert rows_of(got) == rows_of(clicks.hourly_page_views(spark, small_tables).select(got.columns))


def test_landing_ingest_with_bounded_dedupe_state(spark, small_tables):
    out = tempfile.mkdtemp(prefix="ingest-bounded-")
    landing = tempfile.mkdtemp(prefix="landing-bounded-")
    table = pq.read_table(f"{small_tables}/landing_messages.parquet").sort_by("ingest_time")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{landing}/landing_messages-000.parquet")
    jobs.run(jobs.ingest_landing(stream_table(spark, landing, "landing_messages"), out, dedupe_delay="1 hour"))
    # the rest, plus a redelivery of the first messages within the de-duplication delay
    pq.write_table(table.slice(half), f"{landing}/landing_messages-001.parquet")
    pq.write_table(table.slice(0, 40), f"{landing}/landing_messages-002.parquet")
    jobs.run(jobs.ingest_landing(stream_table(spark, landing, "landing_messages"), out, dedupe_delay="1 hour"))
    got = {r.topic: (r.messages, r.records) for r in jobs.ingest_summary(spark, out).collect()}
    msgs = read_table(spark, small_tables, "landing_messages").dropDuplicates(["topic", "partition", "offset"])
    expected = {r.topic: r.n for r in msgs.groupBy("topic").agg(F.count("*").alias("n")).collect()}
    assert {t: m for t, (m, _) in got.items()} == expected
    records = jobs.ingest_summary(spark, out).agg(F.sum("records")).first()[0]
    from eventlens.sources import messages

    assert records == messages.flatten_records(msgs).count()


def test_latest_state_upserts_survive_restart(spark, small_tables):
    out = tempfile.mkdtemp(prefix="upsert-")
    run_in_two_sessions(spark, small_tables, "water_sensor", lambda s, o: jobs.latest_state_upserts(s, o), out)
    got = jobs.current_latest_state(spark, out)
    assert got.groupBy("id").count().where("count > 1").count() == 0
    assert rows_of(got) == rows_of(sensors.sensor_latest_state_upsert(spark, small_tables).select(got.columns))


def test_text_files_batch_and_stream_word_counts(spark):
    from collections import Counter

    from eventlens.plans import streams

    # made-up lines with the awkward cases: blanks, spaces only, tabs, case and two accent forms
    lines = ["a  b ", "", "   ", " a", "x\ty A", "caf\u00e9 cafe\u0301", "a a a"]
    folder = tempfile.mkdtemp(prefix="text-")
    for i in range(0, len(lines), 3):
        with open(f"{folder}/part-{i:03d}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines[i : i + 3]) + "\n")

    def split_like_jvm(line):
        if line and set(line) == {" "}:
            return []
        return line.rstrip(" ").split(" ")

    expected = Counter(w for line in lines for w in split_like_jvm(line))
    batch = {r.word: r["count"] for r in text.count_words_in_files(spark, folder).collect()}
    assert batch == dict(expected)
    out = tempfile.mkdtemp(prefix="text-out-")
    jobs.run(streams.word_count_from_text_folder(spark, folder, out))
    stream = {r.word: r["count"] for r in jobs.current_result(spark, out, ["word"], ["word", "count"]).collect()}
    assert stream == dict(expected)


def test_stream_reads_one_file_part_files_and_loose_files(spark, small_tables, tmp_path):
    table = read_table(spark, small_tables, "water_sensor")
    table.repartition(3).write.parquet(f"{tmp_path}/parts/water_sensor.parquet")
    for i, part in enumerate(table.randomSplit([0.5, 0.5], seed=1)):
        pq.write_table(part.toArrow(), _made(tmp_path / "loose") / f"water_sensor-{i:03d}.parquet")
    for folder in (small_tables, f"{tmp_path}/parts", f"{tmp_path}/loose"):
        out = tempfile.mkdtemp(prefix="read-")
        jobs.run(jobs.append_rows(stream_table(spark, folder, "water_sensor"), out))
        assert spark.read.parquet(f"{out}/{jobs.OUTPUT}").count() == table.count()


def _made(folder):
    folder.mkdir(exist_ok=True)
    return folder


def test_ingest_keeps_unlisted_topics_and_late_messages(spark, tmp_path):
    schema = SCHEMAS["landing_messages"]
    noon = dt.datetime(2025, 1, 1, 12)
    first = [("refund", 0, 0, None, "x,1", noon), ("sensor", 0, 5, "a", "a,1,2", noon)]
    late = [("sensor", 0, 1, "a", "a,0,2", noon - dt.timedelta(hours=9)), ("sensor", 0, 5, "a", "a,1,2", noon)]
    for i, rows in enumerate((first, late)):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), tmp_path / f"landing_messages-{i}.parquet")
        stream = stream_table(spark, str(tmp_path), "landing_messages")
        jobs.run(jobs.ingest_landing(stream, f"{tmp_path}/out", dedupe_delay="1 hour"))
    typed = jobs.typed_records(spark, f"{tmp_path}/out", "sensor").select("offset").collect()
    assert sorted(r.offset for r in typed) == [1, 5]
    assert [r.topic for r in jobs.quarantined_records(spark, f"{tmp_path}/out").collect()] == ["refund"]


@pytest.mark.parametrize(
    "job",
    [
        streams.word_count_stream,
        streams.page_views_stream,
        streams.unique_visitors_stream,
        streams.ad_clicks_by_province_stream,
        streams.downloads_by_channel_stream,
        streams.sensor_running_sum_stream,
        streams.sensor_count_window_stream,
        streams.order_reconciliation_stream,
        streams.rising_level_alarm_stream,
        streams.sensor_window_stream_watermark,
        streams.hourly_page_views_stream,
        streams.landing_stream_ingest,
        streams.marketing_offset_stream,
        streams.sensor_latest_state_stream,
    ],
)
def test_stream_over_tables_without_rows_gives_no_rows(spark, tmp_path, job):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    got = job(spark, str(tmp_path)).collect()
    assert all(set(r) == {0} for r in got)  # grand totals may be one row of zero


@pytest.mark.parametrize(
    ("job", "table", "batch"),
    [
        (streams.page_views_stream, "user_behavior", clicks.page_views),
        (streams.sensor_running_sum_stream, "water_sensor", sensors.sensor_running_sum),
    ],
)
def test_second_call_with_the_same_folder_continues_the_job(spark, small_tables, tmp_path, job, table, batch):
    landing, out = tmp_path / "tables", str(tmp_path / "job")
    landing.mkdir()
    for i, chunk in enumerate(split_table(small_tables, table, 2)):
        land(str(landing), table, chunk, i)
        got = job(spark, str(landing), out)
    assert rows_of(got) == rows_of(batch(spark, small_tables).select(*got.columns))
