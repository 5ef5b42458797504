"""Streaming analyses. Each runs its stream over the tables folder until the available input is
drained (``availableNow``), then returns the job's current result. The same jobs run
continuously when started with ``available_now=False`` through ``eventlens.streaming.jobs``.

Tables folders may receive new Parquet files named ``<table>*.parquet``. ``out`` is the job's own
folder: a later call with the same one resumes the job and takes in only what is new. Without it each
call is a run of its own. An input without rows gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordered import bucketing
from eventlens.plans.messages import PARSE_SQL
from eventlens.session import run_folder
from eventlens.sources import messages, offset_source
from eventlens.streaming import jobs, keyed, late_windows, live_windows, relay
from eventlens.tables import read_table, stream_table


def word_count_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Word totals over lines landing in the tables folder, kept across restarts."""
    out = out or run_folder(spark, "word_count_stream")
    counts = jobs.word_counts(stream_table(spark, tables_dir, "text_lines"))
    jobs.run(keyed.publish(counts, ["word"], out))
    return keyed.published(spark, out, ["word"], counts.schema)


def word_count_from_text_folder(spark: SparkSession, landing_dir: str, out: str, available_now: bool = True):
    """Word totals over plain text files landing in ``landing_dir``."""
    lines = spark.readStream.text(landing_dir)
    return jobs.publish_updates(jobs.word_counts(lines, "value"), out, available_now)


def page_views_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running page-view total over the click stream."""
    out = out or run_folder(spark, "page_views_stream")
    counts = jobs.page_view_count(stream_table(spark, tables_dir, "user_behavior"))
    jobs.run(keyed.publish(counts, [], out))
    return keyed.published(spark, out, [], counts.schema)


def unique_visitors_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running exact distinct visitors; seen users live in checkpointed state."""
    out = out or run_folder(spark, "unique_visitors_stream")
    counts = jobs.unique_visitor_count(stream_table(spark, tables_dir, "user_behavior"))
    jobs.run(keyed.publish(counts, [], out))
    return keyed.published(spark, out, [], counts.schema)


def ad_clicks_by_province_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running clicks per province and ad."""
    out = out or run_folder(spark, "ad_clicks_by_province_stream")
    counts = jobs.ad_click_counts(stream_table(spark, tables_dir, "ad_click_log"))
    jobs.run(keyed.publish(counts, ["province", "ad_id"], out))
    return keyed.published(spark, out, ["province", "ad_id"], counts.schema)


def downloads_by_channel_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running downloads per channel read through the offset-addressed marketing source; every
    raw event is also appended to a second output."""
    out = out or run_folder(spark, "downloads_by_channel_stream")
    events = offset_source.stream_offsets(spark, tables_dir, "app_marketing")
    counts = jobs.download_counts(events)
    jobs.run_all(
        [
            lambda: jobs.append_rows(events.withColumn("tag", F.lit("raw_events")), out, "raw_events"),
            lambda: keyed.publish(counts, ["channel"], out),
        ]
    )
    return keyed.published(spark, out, ["channel"], counts.schema)


def _append(rows: DataFrame, out: str) -> DataFrame:
    """Run a row-producing job and return all rows in its folder."""
    jobs.run(jobs.append_rows(rows, out))
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{jobs.OUTPUT}")


def sensor_running_sum_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-reading running level sums per gauge, computed incrementally."""
    out = out or run_folder(spark, "sensor_running_sum_stream")
    jobs.run(keyed.running_sums(stream_table(spark, tables_dir, "water_sensor"), out))
    return keyed.results(spark, out, keyed.SUMS)


def sensor_count_window_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each complete group of three readings per gauge, emitted as the stream delivers it."""
    out = out or run_folder(spark, "sensor_count_window_stream")
    jobs.run(keyed.count_windows(stream_table(spark, tables_dir, "water_sensor"), out))
    return keyed.results(spark, out, keyed.COUNT_WINDOWS)


def order_reconciliation_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Payments and receipts matched once as two live streams."""
    out = out or run_folder(spark, "order_reconciliation_stream")
    jobs.run(keyed.matched_payments(stream_table(spark, tables_dir, "order_log"), stream_table(spark, tables_dir, "receipt_log"), out))
    return keyed.results(spark, out, keyed.MATCHES)


def order_reconciliation_stream_replay(spark: SparkSession, tables_dir: str, slices: int = 3) -> DataFrame:
    """Payments and receipts matched once while both logs are replayed as streams in event-time order.

    Both logs land slice by slice of their time, cut at the same moments. The job is started again for each
    slice and goes on from its checkpoint; rows without a partner wait in its state.
    """
    out = run_folder(spark, "order_reconciliation_replay")
    logs = {name: read_table(spark, tables_dir, name) for name in ("order_log", "receipt_log")}
    times = logs["order_log"].select("ts").unionByName(logs["receipt_log"].select("ts"))
    cuts = [None, *bucketing(times, "ts", slices).splits, None]
    for i, (since, until) in enumerate(zip(cuts, cuts[1:])):
        for name, log in logs.items():
            log = log if since is None else log.where(F.col("ts") >= since)
            log = log if until is None else log.where(F.col("ts") < until)
            log.write.parquet(f"{out}/landing/{name}-{i:03d}.parquet")
        streams = [stream_table(spark, f"{out}/landing", name) for name in logs]
        jobs.run(keyed.matched_payments(*streams, f"{out}/job"))
    return keyed.results(spark, f"{out}/job", keyed.MATCHES)


def rising_level_alarm_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rising-level alarms from live readings using per-gauge event-time timers."""
    out = out or run_folder(spark, "rising_level_alarm_stream")
    rows = jobs.rising_level_alarms(stream_table(spark, tables_dir, "water_sensor"))
    return _append(rows, out).select("id", "run_start_seq", "run_start_ts", "alarm_ts")


def sensor_window_stream_watermark(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """5-second gauge windows emitted once the 5-second-delay watermark closes them."""
    out = out or run_folder(spark, "sensor_window_stream_watermark")
    rows = jobs.closed_windows(stream_table(spark, tables_dir, "water_sensor"))
    return _append(rows, out).select("id", "window_start", "window_end", "readings", "vc_sum")


def sensor_tumbling_5s_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """5-second gauge windows of a stream that has ended: those that the watermark closed and the last ones, which
    no later reading will close."""
    out = out or run_folder(spark, "sensor_tumbling_5s_stream")
    closed = _append(jobs.closed_windows(stream_table(spark, tables_dir, "water_sensor")), out)
    return closed.unionByName(jobs.open_windows(spark, out, ["id"], ["readings", "vc_sum"]))


def tumbling_allowed_lateness_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """5-second gauge windows of a stream, with one more result for each reading up to two seconds late."""
    out = out or run_folder(spark, "tumbling_allowed_lateness_stream")
    jobs.run(late_windows.late_windows(stream_table(spark, tables_dir, "water_sensor"), out))
    return late_windows.late_window_results(spark, out)


def sensor_live_windows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """A live view of each gauge's 5-second windows: early results at every rise of the clock, a final one when the
    window closes, and a correction for each reading up to two seconds late."""
    out = out or run_folder(spark, "sensor_live_windows")
    jobs.run(live_windows.live_windows(stream_table(spark, tables_dir, "water_sensor"), out))
    return live_windows.live_window_results(spark, out)


SENSOR_LIVE_WINDOWS_SQL = """
WITH r AS (SELECT seq, id, ts, vc, CAST(floor(ts / 5) * 5 AS BIGINT) AS s,
                  max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM water_sensor WHERE vc IS NOT NULL),
rise AS (SELECT seq AS place, ts AS newest FROM r WHERE seen IS NULL OR ts > seen),
o AS (SELECT * FROM r WHERE seen IS NULL OR seen - 2 < s + 5),
w AS (SELECT id, s, count(*) AS n, sum(vc) AS total FROM o GROUP BY id, s),
e AS (
  SELECT o.id, o.s, 0 AS stage, newest - 2 AS clock, 0 AS seq, count(*) AS readings, sum(o.vc) AS vc_sum
  FROM o JOIN rise ON newest BETWEEN o.s AND o.s + 6 AND o.seq <= rise.place GROUP BY o.id, o.s, newest
  UNION ALL
  SELECT id, s, 1, newest - 2, 0, n, total FROM w ASOF LEFT JOIN rise ON rise.newest >= w.s + 7
  UNION ALL
  SELECT l.id, l.s, 2, l.seen - 2, l.seq, coalesce(w.n, 0) + row_number() OVER (PARTITION BY l.id, l.s ORDER BY l.seq),
         coalesce(w.total, 0) + sum(l.vc) OVER (PARTITION BY l.id, l.s ORDER BY l.seq)
  FROM r l LEFT JOIN w USING (id, s) WHERE l.seen - 2 >= l.s + 5 AND l.seen - 2 < l.s + 7)
SELECT id, s AS window_start, CAST(row_number() OVER (PARTITION BY id, s ORDER BY stage, clock, seq) AS INTEGER) AS emission,
       ['early', 'final', 'late'][stage + 1] AS stage, clock, readings, CAST(vc_sum AS BIGINT) AS vc_sum
FROM e
"""


def hourly_page_views_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hourly page views appended once the one-hour-delay watermark closes each hour."""
    out = out or run_folder(spark, "hourly_page_views_stream")
    rows = jobs.closed_hourly_page_views(stream_table(spark, tables_dir, "user_behavior"))
    return _append(rows, out).select("window_start", "window_end", "pv")


def landing_stream_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the landing zone into typed per-topic tables and a quarantine; per-topic totals."""
    out = out or run_folder(spark, "landing_stream_ingest")
    jobs.run(jobs.ingest_landing(stream_table(spark, tables_dir, "landing_messages"), out))
    return jobs.ingest_summary(spark, out).select("topic", "messages", "records", "ok", "bad")


def relay_clean_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Pass landed messages on: usable records to a cleaned topic each, the rest to a dead-letter topic."""
    out = out or run_folder(spark, "relay_clean_messages")
    jobs.run(relay.relay(stream_table(spark, tables_dir, "landing_messages"), out))
    return relay.relayed(spark, out)


def _relayed_sql(topic: str) -> str:
    values = " || ',' || ".join(field.name for field in messages.TOPIC_FIELDS[topic])
    return f"""SELECT CASE status WHEN 'ok' THEN '{topic}_clean' ELSE 'dead_letter' END AS out_topic, '{topic}' AS topic, partition, "offset",
       record_no, CASE status WHEN 'ok' THEN {values} ELSE record END AS value
FROM ({PARSE_SQL[topic]})"""


RELAY_CLEAN_MESSAGES_SQL = " UNION ALL ".join(map(_relayed_sql, messages.TOPIC_FIELDS)) + f"""
UNION ALL SELECT DISTINCT 'dead_letter', topic, partition, "offset", 0, value FROM landing_messages
WHERE topic NOT IN ({", ".join(f"'{topic}'" for topic in messages.TOPIC_FIELDS)})
"""


def marketing_offset_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every marketing event delivered once through a stream read of the offset source."""
    out = out or run_folder(spark, "marketing_offset_stream")
    events = offset_source.stream_offsets(spark, tables_dir, "app_marketing")
    return _append(events, out).select("offset", "user_id", "behavior", "channel", "ts_ms")


def sensor_latest_state_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Latest reading and reading count per gauge, upserted into a keyed table per micro-batch."""
    out = out or run_folder(spark, "sensor_latest_state_stream")
    jobs.run(jobs.latest_state_upserts(stream_table(spark, tables_dir, "water_sensor"), out))
    return jobs.current_latest_state(spark, out).select("id", "seq", "ts", "vc", "readings")
