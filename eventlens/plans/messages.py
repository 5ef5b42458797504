"""Jobs over the message landing zone (``landing_messages``) and across the event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timefns import tumbling_start
from eventlens.operators import transforms
from eventlens.session import run_folder
from eventlens.sources import messages, sinks
from eventlens.streaming import jobs
from eventlens.tables import read_table, stream_table

# Output columns of each topic's parse job.
PARSED_COLUMNS = {
    topic: ["partition", "offset", "record_no", "record", "status", *[f.name for f in fields]]
    for topic, fields in messages.TOPIC_FIELDS.items()
}


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_messages")


def flatten_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per newline-separated record of every distinct message."""
    msgs = messages.distinct_messages(landing(spark, tables_dir))
    return messages.flatten_records(msgs)


FLATTEN_LANDING_RECORDS_SQL = """
SELECT topic, partition, "offset", CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS record_no, unnest(parts) AS record
FROM (SELECT DISTINCT topic, partition, "offset", string_split(value, chr(10)) AS parts FROM landing_messages)
"""


def parse_and_quarantine(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Parse one topic, write ok rows and quarantined bad rows in one pass, read them back."""
    parsed = messages.parse_topic(landing(spark, tables_dir), topic)
    out = run_folder(spark, f"parsed-{topic}")
    sinks.write_with_quarantine(parsed, out)
    return sinks.read_routed(spark, out, parsed, PARSED_COLUMNS[topic])


def parse_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages to typed readings; bad records quarantined with their position."""
    return parse_and_quarantine(spark, tables_dir, "sensor")


def parse_behavior_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-stream messages to typed behaviour rows; bad records quarantined."""
    return parse_and_quarantine(spark, tables_dir, "user_behavior")


def parse_ad_click_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-click messages to typed click rows; bad records quarantined."""
    return parse_and_quarantine(spark, tables_dir, "ad_click")


def parse_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages to typed order events; bad records quarantined."""
    return parse_and_quarantine(spark, tables_dir, "order")


def parse_receipt_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt messages to typed receipts; bad records quarantined."""
    return parse_and_quarantine(spark, tables_dir, "receipt")


def page_view_lines_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views counted straight from raw click-stream records, reading only the 4th field."""
    msgs = messages.topic_messages(landing(spark, tables_dir), "user_behavior")
    recs = messages.flatten_records(msgs, keep=["partition", "offset"])
    fourth = F.get(F.split(F.col("record"), ",", -1), 3)
    return recs.where(fourth == "pv").agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEW_LINES_COUNT_SQL = """
SELECT count(*) AS pv FROM (
  SELECT unnest(string_split(value, chr(10))) AS record
  FROM (SELECT DISTINCT topic, partition, "offset", value FROM landing_messages WHERE topic = 'user_behavior'))
WHERE string_split(record, ',')[4] = 'pv'
"""


def topic_lines_source(spark: SparkSession, tables_dir: str, topic: str = "sensor", out: str | None = None) -> DataFrame:
    """A topic read as a stream from its earliest offsets: each message once, values unchanged.

    ``out`` keeps the position that the reader has committed and the messages read so far: a later call with the
    same folder goes on from there. Without it each call reads the whole topic.
    """
    out = out or run_folder(spark, "topic_lines_source")
    rows = jobs.topic_stream(stream_table(spark, tables_dir, "landing_messages"), topic)
    jobs.run(jobs.append_rows(rows, out))
    return spark.read.schema(rows.schema).parquet(f"{out}/{jobs.OUTPUT}")


TOPIC_LINES_SOURCE_SQL = """
SELECT DISTINCT partition, "offset", msg_key, value, ingest_time FROM landing_messages WHERE topic = 'sensor'
"""


def union_sensor_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge readings from the stored table and from parsed sensor messages, duplicates kept."""
    table = read_table(spark, tables_dir, "water_sensor").select(F.lit("table").alias("source"), "id", "ts", "vc")
    parsed = messages.parse_topic(landing(spark, tables_dir), "sensor").where(F.col("status") == "ok")
    topic = parsed.select(F.lit("topic").alias("source"), "id", "ts", "vc")
    return transforms.union_all(table, topic)


def merge_event_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five typed feeds on one timeline schema: source, seq, entity, kind, event_ts."""

    def feed(name, entity, kind, event_ts):
        df = read_table(spark, tables_dir, name)
        return df.select(
            F.lit(name).alias("source"), "seq", entity.cast("string").alias("entity"), kind.cast("string").alias("kind"), event_ts.cast("bigint").alias("event_ts")
        )

    return transforms.union_all(
        feed("water_sensor", F.col("id"), F.lit(None), F.col("ts")),
        feed("user_behavior", F.col("user_id"), F.col("behavior"), F.col("ts")),
        feed("app_marketing", F.col("user_id"), F.col("behavior"), F.floor(F.col("ts_ms") / 1000)),
        feed("ad_click_log", F.col("user_id"), F.col("ad_id"), F.col("ts")),
        feed("order_log", F.col("order_id"), F.col("event_type"), F.col("ts")),
    )


MERGE_EVENT_FEEDS_SQL = """
SELECT 'water_sensor' AS source, seq, id AS entity, CAST(NULL AS VARCHAR) AS kind, ts AS event_ts FROM water_sensor
UNION ALL SELECT 'user_behavior', seq, CAST(user_id AS VARCHAR), behavior, ts FROM user_behavior
UNION ALL SELECT 'app_marketing', seq, CAST(user_id AS VARCHAR), behavior, CAST(floor(ts_ms / 1000) AS BIGINT) FROM app_marketing
UNION ALL SELECT 'ad_click_log', seq, CAST(user_id AS VARCHAR), CAST(ad_id AS VARCHAR), ts FROM ad_click_log
UNION ALL SELECT 'order_log', seq, CAST(order_id AS VARCHAR), event_type, ts FROM order_log
"""


def _parse_sql(topic: str) -> str:
    """Equivalent DuckDB statement for one topic's parse job."""
    fields = messages.TOPIC_FIELDS[topic]
    types = {"long": "BIGINT", "int": "INTEGER"}
    checks = [
        f"coalesce(regexp_matches(trim(f[{i + 1}]), '^[+-]?[0-9]+$') AND TRY_CAST(trim(f[{i + 1}]) AS {types[fl.kind]}) IS NOT NULL, false)"
        for i, fl in enumerate(fields)
        if fl.kind != "string"
    ]
    valid = " AND ".join([f"len(f) >= {len(fields)}", *checks])
    typed = []
    for i, fl in enumerate(fields):
        value = f"f[{i + 1}]" if fl.kind == "string" else f"CAST(trim(f[{i + 1}]) AS {types[fl.kind]})"
        typed.append(f"CASE WHEN valid THEN {value} END AS {fl.name}")
    return f"""
WITH m AS (SELECT DISTINCT partition, "offset", value FROM landing_messages WHERE topic = '{topic}'),
r AS (SELECT partition, "offset", CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS record_no, unnest(parts) AS record
      FROM (SELECT partition, "offset", string_split(value, chr(10)) AS parts FROM m)),
s AS (SELECT *, CASE WHEN regexp_matches(record, '^,+$') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(record, ',+$', ''), ',') END AS f FROM r),
v AS (SELECT *, {valid} AS valid FROM s)
SELECT partition, "offset", record_no, record, CASE WHEN valid THEN 'ok' ELSE 'bad' END AS status, {", ".join(typed)}
FROM v
"""


PARSE_SQL = {topic: _parse_sql(topic) for topic in messages.TOPIC_FIELDS}
PARSE_SENSOR_MESSAGES_SQL = PARSE_SQL["sensor"]
PARSE_BEHAVIOR_MESSAGES_SQL = PARSE_SQL["user_behavior"]
PARSE_AD_CLICK_MESSAGES_SQL = PARSE_SQL["ad_click"]
PARSE_ORDER_MESSAGES_SQL = PARSE_SQL["order"]
PARSE_RECEIPT_MESSAGES_SQL = PARSE_SQL["receipt"]

UNION_SENSOR_SOURCES_SQL = f"""
SELECT 'table' AS source, id, ts, vc FROM water_sensor
UNION ALL
SELECT 'topic', id, ts, vc FROM ({PARSE_SENSOR_MESSAGES_SQL}) WHERE status = 'ok'
"""

LANDING_STREAM_INGEST_SQL = " UNION ALL ".join(
    f"""SELECT '{topic}' AS topic, count(DISTINCT ("partition", "offset")) AS messages, count(*) AS records,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'bad') AS bad
FROM ({_parse_sql(topic)}) HAVING count(*) > 0"""
    for topic in messages.TOPIC_FIELDS
)


def landing_hourly_report(spark: SparkSession, tables_dir: str, records: str | None = None) -> DataFrame:
    """Page views, visitors, ad clicks, payments, receipts and alarm-level readings per hour, from raw messages.

    All records are written to the folder ``records`` in one pass, by default a new one for this run: usable
    ones under ``status=ok`` for the report, the others and messages of unknown topics under ``status=bad`` with
    their source position. Records count in the hour of their own time.
    """
    judged = messages.judge_records(messages.distinct_messages(landing(spark, tables_dir)))
    fields = F.col("fields")
    stored = judged.select(
        *messages.POSITION, "record_no", F.when(F.col("status") == "bad", F.col("record")).alias("record"), "status",
        fields["ts"].alias("ts"), F.coalesce(fields["behavior"], fields["event_type"]).alias("kind"), fields["user_id"].alias("user_id"),
        fields["vc"].alias("vc"),
    )
    records = records or run_folder(spark, "landing_report")
    sinks.write_with_quarantine(stored, records)
    ok = sinks.read_routed(spark, records, stored, stored.columns).where("status = 'ok'")
    topic, view = F.col("topic"), (F.col("topic") == "user_behavior") & (F.col("kind") == "pv")
    return ok.groupBy(tumbling_start(F.col("ts"), 3600).alias("window_start")).agg(
        F.count_if(view).alias("page_views"),
        F.count_distinct(F.when(view, F.col("user_id"))).alias("unique_visitors"),
        F.count_if(topic == "ad_click").alias("ad_clicks"),
        F.count_if((topic == "order") & (F.col("kind") == "pay")).alias("payments"),
        F.count_if(topic == "receipt").alias("receipts"),
        F.count_if((topic == "sensor") & (F.col("vc") >= 80)).alias("alarm_readings"),
    )


LANDING_HOURLY_REPORT_SQL = "WITH r AS (" + " UNION ALL BY NAME ".join(
    f"SELECT '{topic}' AS topic, * FROM ({_parse_sql(topic)}) WHERE status = 'ok'" for topic in messages.TOPIC_FIELDS
) + """)
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS unique_visitors, count(*) FILTER (WHERE topic = 'ad_click') AS ad_clicks,
       count(*) FILTER (WHERE event_type = 'pay') AS payments, count(*) FILTER (WHERE topic = 'receipt') AS receipts,
       count(*) FILTER (WHERE vc >= 80) AS alarm_readings
FROM r GROUP BY 1
"""
