"""Water-gauge analyses over ``water_sensor`` (seq, id, ts, vc, arrival_ms).

Ids compare exactly as written. Unless a job says otherwise, readings with a null level (a
failed gauge) are skipped. Running outputs follow arrival order (``seq``) per gauge and run as
bucketed ordered scans, so the hot gauge is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.labels import ALARM_LEVEL, level_label
from eventlens.operators import folds, lateness, running, transforms, windows
from eventlens.operators.alarms import rising_alarms, runs_above
from eventlens.operators.ordered import bucketing
from eventlens.session import run_folder
from eventlens.sources import sinks
from eventlens.tables import read_table


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge readings with a level (null levels skipped)."""
    return read_table(spark, tables_dir, "water_sensor").where(F.col("vc").isNotNull())


def text_of(id_col: str = "id", ts: str = "ts", vc: str = "vc"):
    """A reading rendered as ``WaterSensor(id,ts,vc)``."""
    return F.concat(F.lit("WaterSensor("), F.col(id_col), F.lit(","), F.col(ts).cast("string"), F.lit(","), F.col(vc).cast("string"), F.lit(")"))


# --- labels, selection and routing -------------------------------------------------------


def sensor_level_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its level label (normal, warn or alarm) as a one-element array."""
    df = transforms.with_level_labels(readings(spark, tables_dir))
    return df.select("seq", "id", "ts", "vc", "labels")


SENSOR_LEVEL_LABELS_SQL = """
SELECT seq, id, ts, vc,
       [CASE WHEN vc < 50 THEN 'normal' WHEN vc < 80 THEN 'warn' ELSE 'alarm' END] AS labels
FROM water_sensor WHERE vc IS NOT NULL
"""


def sensor_select_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings carrying the alarm label."""
    labelled = transforms.with_level_labels(readings(spark, tables_dir))
    return transforms.select_label(labelled, "alarm").select("seq", "id", "ts", "vc")


SENSOR_SELECT_ALARM_SQL = "SELECT seq, id, ts, vc FROM water_sensor WHERE vc IS NOT NULL AND vc >= 80"


def high_side_output(df: DataFrame, threshold: int = 5) -> DataFrame:
    """Route readings above ``threshold`` to ``high``; the rest go to ``main`` rendered as text."""
    routed = transforms.route(df, {"high": F.col("vc") > threshold}, "main")
    return routed.select(
        "seq", "route", "id", "ts", "vc", F.when(F.col("route") == "main", text_of()).alias("text")
    )


def sensor_high_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings on a side output, the rest as text on the main output; each route is
    written to its own folder in one pass and read back."""
    out = run_folder(spark, "sensor_high_side_output")
    routed = high_side_output(readings(spark, tables_dir))
    sinks.write_routed(routed, out, "route")
    return sinks.read_routed(spark, out, routed, ["seq", "route", "id", "ts", "vc", "text"])


SENSOR_HIGH_SIDE_OUTPUT_SQL = """
SELECT seq, CASE WHEN vc > 5 THEN 'high' ELSE 'main' END AS route, id, ts, vc,
       CASE WHEN vc > 5 THEN NULL ELSE 'WaterSensor(' || id || ',' || ts || ',' || vc || ')' END AS text
FROM water_sensor WHERE vc IS NOT NULL
"""


def sensor_keyed_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading, keyed by gauge, rendered as a line naming the key and the value."""
    df = readings(spark, tables_dir)
    line = F.concat(F.lit("分组key = "), F.col("id"), F.lit(",value = "), text_of())
    return df.select("seq", line.alias("line"))


SENSOR_KEYED_FORMAT_SQL = """
SELECT seq, '分组key = ' || id || ',value = WaterSensor(' || id || ',' || ts || ',' || vc || ')' AS line
FROM water_sensor WHERE vc IS NOT NULL
"""


def sensor_lines(df: DataFrame, *more: str) -> DataFrame:
    """``id,ts,vc`` text per reading, with the columns ``more``; a null level leaves the third field empty."""
    value = F.concat(F.col("id"), F.lit(","), F.col("ts").cast("string"), F.lit(","), F.coalesce(F.col("vc").cast("string"), F.lit("")))
    return df.select("seq", value.alias("value"), *more)


def sensor_lines_to_topic(spark: SparkSession, tables_dir: str, root: str | None = None, topic: str = "sensor") -> DataFrame:
    """Publish every reading as one text message to ``topic`` and return the values that were sent.

    The topic is stored below ``root`` (a fresh run folder by default) with the gauge as the message key; for a
    Kafka topic see ``publish_sensor_lines``.
    """
    from eventlens.sources.topic_log import TopicLog

    readings = read_table(spark, tables_dir, "water_sensor")
    log = TopicLog(spark, root or run_folder(spark, "sensor_lines_to_topic"), topic)
    log.publish(sensor_lines(readings, "id"), F.col("value"), "seq", F.col("id"))
    return sensor_lines(readings)


def publish_sensor_lines(df: DataFrame, servers: str, topic: str) -> None:
    """Send each reading as one text message to ``topic`` (at least once)."""
    from eventlens.sources import kafka

    kafka.write_values(sensor_lines(df), servers, topic)


SENSOR_LINES_TO_TOPIC_SQL = """
SELECT seq, id || ',' || ts || ',' || coalesce(CAST(vc AS VARCHAR), '') AS value FROM water_sensor
"""


def sensor_rows_to_database(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "WATER_SENSOR") -> DataFrame:
    """Append every reading to a relational table with plain inserts, then read the table.

    Without ``url`` an embedded Derby database in a fresh run folder is used; it lives inside
    this Spark process and is visible to nothing else.
    """
    from eventlens.session import local_path
    from eventlens.sources import jdbc

    props = {}
    if url is None:
        db = local_path(run_folder(spark, "sensor_rows_to_database")) + "/db"
        url = f"jdbc:derby:{db};create=true"
        props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = read_table(spark, tables_dir, "water_sensor").select("id", "ts", "vc")
    jdbc.append_rows(rows, url, table, props)
    return jdbc.read_table(spark, url, table, props).select("id", "ts", "vc")


SENSOR_ROWS_TO_DATABASE_SQL = "SELECT id, ts, vc FROM water_sensor"


# --- partitioning -------------------------------------------------------------------------


def sensor_key_colocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of a gauge in one partition, rows unchanged."""
    df = read_table(spark, tables_dir, "water_sensor")
    return transforms.key_by(df, ["id"])


SENSOR_KEY_COLOCATION_SQL = "SELECT seq, id, ts, vc, arrival_ms FROM water_sensor"


def sensor_random_rebalance(spark: SparkSession, tables_dir: str, num_partitions: int | None = None, seed: int = 7) -> DataFrame:
    """Readings spread evenly and repeatably over partitions by a seeded hash of ``seq``."""
    df = read_table(spark, tables_dir, "water_sensor")
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return transforms.rebalance(df, n, seed)


RANDOM_REBALANCE_SQL = SENSOR_KEY_COLOCATION_SQL


def sensor_tag_with_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a row function with per-task set-up and clean-up and record the task of each row."""
    df = read_table(spark, tables_dir, "water_sensor").select("seq", "id", "ts", "vc")

    def setup(ctx: dict) -> None:
        ctx["rows"] = 0

    def tag(batch, ctx):
        ctx["rows"] += len(batch)
        return batch.assign(task=ctx["task"])

    def cleanup(ctx: dict) -> None:
        ctx.clear()

    return transforms.map_with_setup(df, tag, "seq bigint, id string, ts bigint, vc int, task string", setup, cleanup)


# --- totals and time windows ---------------------------------------------------------------


def sensor_vc_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total level and reading count per gauge."""
    return readings(spark, tables_dir).groupBy("id").agg(
        F.sum("vc").cast("bigint").alias("vc_sum"), F.count(F.lit(1)).alias("readings")
    )


SENSOR_VC_TOTAL_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings FROM water_sensor WHERE vc IS NOT NULL GROUP BY id
"""


def sensor_count_total_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count per gauge and level label."""
    return readings(spark, tables_dir).groupBy("id", level_label(F.col("vc")).alias("label")).agg(
        F.count(F.lit(1)).alias("readings")
    )


SENSOR_COUNT_TOTAL_BY_LEVEL_SQL = """
SELECT id, CASE WHEN vc < 50 THEN 'normal' WHEN vc < 80 THEN 'warn' ELSE 'alarm' END AS label, count(*) AS readings
FROM water_sensor WHERE vc IS NOT NULL GROUP BY ALL
"""


def sensor_tumbling_5s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and level sum per gauge per 5-second event-time window."""
    df = windows.tumbling(readings(spark, tables_dir), "ts", 5)
    return df.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("bigint").alias("vc_sum")
    )


SENSOR_TUMBLING_5S_SQL = """
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
       count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM water_sensor WHERE vc IS NOT NULL GROUP BY ALL
"""


def sensor_processing_time_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading count and level sum per gauge per 10-second window of the recorded arrival clock."""
    df = windows.tumbling(readings(spark, tables_dir), "arrival_ms", 10_000, "window_start_ms", "window_end_ms")
    return df.groupBy("id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("bigint").alias("vc_sum")
    )


SENSOR_PROCESSING_TIME_10S_SQL = """
SELECT id, CAST(floor(arrival_ms / 10000) * 10000 AS BIGINT) AS window_start_ms,
       CAST(floor(arrival_ms / 10000) * 10000 + 10000 AS BIGINT) AS window_end_ms,
       count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM water_sensor WHERE vc IS NOT NULL GROUP BY ALL
"""


def sensor_sliding_5s_1s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level sum per gauge over 5-second windows sliding every second."""
    return windows.sliding_sums(readings(spark, tables_dir), ["id"], "ts", 5, 1, {"readings": F.lit(1), "vc_sum": F.col("vc")})


SENSOR_SLIDING_5S_1S_SQL = """
SELECT id, s AS window_start, s + 5 AS window_end, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM (SELECT id, vc, unnest(range(ts - 4, ts + 1)) AS s FROM water_sensor WHERE vc IS NOT NULL) GROUP BY id, s
"""


LEVEL_VARIANCE = folds.Aggregate(
    create=lambda: (0, 0, 0),
    add=lambda total, vc: (total[0] + 1, total[1] + vc, total[2] + vc * vc),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]),
    # whole numbers up to the division, so equal levels give exactly 0
    result=lambda total: (total[0], total[1], (total[0] * total[2] - total[1] ** 2) / total[0] ** 2),
    state="n bigint, total bigint, squares bigint",
    output="readings bigint, vc_sum bigint, vc_variance double",
)


def sensor_window_user_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum and population variance of the levels of each gauge and three-second window.

    An example of ``operators.folds.aggregate_by`` with an aggregate of its own.
    """
    rows = windows.tumbling(readings(spark, tables_dir), "ts", 3)
    return folds.aggregate_by(rows, ["id", "window_start", "window_end"], ["vc"], LEVEL_VARIANCE)


SENSOR_WINDOW_USER_AGGREGATE_SQL = """
SELECT id, (ts // 3) * 3 AS window_start, (ts // 3) * 3 + 3 AS window_end, count(*) AS readings,
       CAST(sum(vc) AS BIGINT) AS vc_sum, var_pop(vc) AS vc_variance
FROM water_sensor WHERE vc IS NOT NULL GROUP BY ALL
"""


def sensor_hourly_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge and hour: reading count, level range and sum, and alarm-level readings."""
    df = windows.tumbling(readings(spark, tables_dir), "ts", 3600)
    return df.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("vc").alias("vc_min"),
        F.max("vc").alias("vc_max"),
        F.sum("vc").cast("bigint").alias("vc_sum"),
        F.count(F.when(F.col("vc") >= ALARM_LEVEL, 1)).alias("alarm_readings"),
    )


SENSOR_HOURLY_LEVEL_SUMMARY_SQL = """
SELECT id, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end,
       count(*) AS readings, min(vc) AS vc_min, max(vc) AS vc_max, CAST(sum(vc) AS BIGINT) AS vc_sum,
       count(*) FILTER (WHERE vc >= 80) AS alarm_readings
FROM water_sensor WHERE vc IS NOT NULL GROUP BY ALL
"""


def sensor_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge and 5-second window: bounds, count and every reading (sorted by seq).

    The rows themselves are the output, so they are gathered; ``collect_list`` is a partial
    aggregate and the sort happens once per window.
    """
    df = windows.tumbling(read_table(spark, tables_dir, "water_sensor"), "ts", 5)
    return df.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_list(F.struct("seq", "ts", "vc"))).alias("rows"),
    )


SENSOR_WINDOW_ROWS_SQL = """
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
       count(*) AS readings, list({'seq': seq, 'ts': ts, 'vc': vc} ORDER BY seq) AS rows
FROM water_sensor GROUP BY ALL
"""


def sensor_early_firing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative count and sum per gauge and 3-second window at every whole second."""
    return windows.early_firing_counts(readings(spark, tables_dir), ["id"], "ts", "vc", 3)


SENSOR_EARLY_FIRING_SQL = """
WITH w AS (
  SELECT id, CAST(floor(ts / 3) * 3 AS BIGINT) AS window_start, ts, vc FROM water_sensor WHERE vc IS NOT NULL
), g AS (
  SELECT id, window_start, window_start + 3 AS window_end, min(ts) AS e FROM w GROUP BY ALL
), t AS (
  SELECT id, window_start, window_end, unnest(range(e + 1, window_end + 1)) AS tick FROM g
)
SELECT t.id, t.window_start, t.window_end, t.tick, count(*) AS readings, CAST(sum(w.vc) AS BIGINT) AS vc_sum,
       t.tick = t.window_end AS is_final
FROM t JOIN w ON t.id = w.id AND t.window_start = w.window_start AND w.ts < t.tick
GROUP BY ALL
"""


# --- running aggregates in arrival order ---------------------------------------------------


def sensor_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running level sum per gauge; other fields keep the gauge's first reading."""
    df = running.running_sum(readings(spark, tables_dir), "id", "seq", "vc", "vc_sum", keep_first=["ts"])
    return df.select("seq", "id", "ts", F.col("vc_sum").cast("bigint"))


SENSOR_RUNNING_SUM_SQL = """
SELECT seq, id, first(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM water_sensor WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running minimum level per gauge; ``ts`` stays the gauge's first reading time."""
    df = running.running_min(readings(spark, tables_dir), "id", "seq", "vc", "vc_min", keep_first=["ts"])
    return df.select("seq", "id", "ts", "vc_min")


SENSOR_RUNNING_MIN_SQL = """
SELECT seq, id, first(ts) OVER w AS ts, min(vc) OVER w AS vc_min
FROM water_sensor WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running maximum level per gauge; ``ts`` stays the gauge's first reading time."""
    df = running.running_max(readings(spark, tables_dir), "id", "seq", "vc", "vc_max", keep_first=["ts"])
    return df.select("seq", "id", "ts", "vc_max")


SENSOR_RUNNING_MAX_SQL = """
SELECT seq, id, first(ts) OVER w AS ts, max(vc) OVER w AS vc_max
FROM water_sensor WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_running_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading, the whole earlier-or-current reading of the gauge with the lowest level."""
    df = running.running_min_by(readings(spark, tables_dir), "id", "seq", "vc", ["ts"])
    return df.select("seq", "id", "min_seq", "min_ts", F.col("min_vc"))


SENSOR_RUNNING_MIN_BY_SQL = """
SELECT seq, id, m.seq AS min_seq, m.ts AS min_ts, m.vc AS min_vc FROM (
  SELECT seq, id, min({'vc': vc, 'seq': seq, 'ts': ts}) OVER w AS m
  FROM water_sensor WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def sensor_running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each gauge into a running level sum stamped with the current reading's time."""
    df = running.running_reduce_sum(readings(spark, tables_dir), "id", "seq", "vc", "vc_sum")
    return df.select("seq", "id", "ts", F.col("vc_sum").cast("bigint"))


SENSOR_RUNNING_REDUCE_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM water_sensor WHERE vc IS NOT NULL
"""


def _risen(earlier: tuple, later: tuple) -> tuple:
    """Join two stretches of readings: first level, last level and how far the level rose in between."""
    return earlier[0], later[1], earlier[2] + later[2] + max(later[0] - earlier[1], 0)


def sensor_running_user_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every reading, how far the gauge's level has risen in all so far; falls don't count.

    An example of ``operators.folds.running_fold`` with a merge function for which order matters.
    """
    level = F.col("vc").cast("bigint")
    rows = readings(spark, tables_dir).select("seq", "id", "ts", "vc")
    risen = folds.running_fold(
        rows, ["id"], ["seq"], [level, level, F.lit(0)], "first_vc bigint, last_vc bigint, rise bigint", _risen
    )
    return risen.select("seq", "id", "ts", "rise")


SENSOR_RUNNING_USER_FOLD_SQL = """
WITH r AS (SELECT seq, id, ts, greatest(vc - lag(vc, 1, vc) OVER (PARTITION BY id ORDER BY seq), 0) AS up
           FROM water_sensor WHERE vc IS NOT NULL)
SELECT seq, id, ts, CAST(sum(up) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS rise FROM r
"""


# --- count windows -------------------------------------------------------------------------


def sensor_count_window_3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level sum of each complete group of three consecutive readings per gauge."""
    numbered = windows.count_window_numbers(readings(spark, tables_dir), ["id"], ["seq"])
    return windows.tumbling_count_window(
        numbered,
        ["id"],
        "n",
        3,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.sum("vc").cast("bigint").alias("vc_sum")],
    ).select("id", "window_no", "first_seq", "last_seq", "vc_sum")


SENSOR_COUNT_WINDOW_3_SQL = """
WITH n AS (
  SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM water_sensor WHERE vc IS NOT NULL
)
SELECT id, CAST((n - 1) // 3 AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM n GROUP BY id, (n - 1) // 3 HAVING count(*) = 3
"""


def sensor_sliding_count_3_2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On every second reading of a gauge, the level sum of its last three readings."""
    numbered = windows.count_window_numbers(readings(spark, tables_dir), ["id"], ["seq"])
    out = windows.sliding_count_window(numbered, ["id"], "n", 3, 2, "vc", "seq")
    return out.select("id", F.col("n").cast("bigint"), "last_seq", "readings", F.col("vc_sum").cast("bigint"))


SENSOR_SLIDING_COUNT_3_2_SQL = """
WITH n AS (
  SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM water_sensor WHERE vc IS NOT NULL
)
SELECT id, n, seq AS last_seq,
       count(*) OVER w AS readings, CAST(sum(vc) OVER w AS BIGINT) AS vc_sum
FROM n
WINDOW w AS (PARTITION BY id ORDER BY n ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
QUALIFY n % 2 = 0
"""


# --- keyed state ---------------------------------------------------------------------------


def merge_latest(state: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Merge an increment of readings into the latest-reading-per-gauge table.

    The increment is reduced per id first (latest seq wins, readings counted), then unioned with
    the current table and reduced again, so the merge is one shuffle and never leaves two rows
    for an id.
    """
    latest = F.struct("seq", "ts", "vc")
    inc = increment.groupBy("id").agg(
        F.max_by(latest, F.col("seq")).alias("_l"), F.count(F.lit(1)).alias("readings")
    )
    if state is not None:
        inc = state.select("id", F.struct("seq", "ts", "vc").alias("_l"), "readings").unionByName(inc)
    merged = inc.groupBy("id").agg(F.max_by("_l", F.col("_l.seq")).alias("_l"), F.sum("readings").alias("readings"))
    return merged.select("id", "_l.seq", "_l.ts", "_l.vc", F.col("readings").cast("bigint"))


def maintain_latest_state(spark: SparkSession, increments: list[DataFrame], table_path: str) -> DataFrame:
    """Apply increments in turn; each merge writes a new version of the keyed table."""
    state = None
    for version, inc in enumerate(increments):
        merged = merge_latest(state, inc)
        path = f"{table_path.rstrip('/')}/version={version}"
        merged.write.mode("overwrite").parquet(path)
        state = spark.read.parquet(path)
    return state


def sensor_latest_state_upsert(spark: SparkSession, tables_dir: str, increments: int = 4) -> DataFrame:
    """Latest reading and reading count per gauge, maintained by merging arrival-order slices."""
    df = readings(spark, tables_dir)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, width = bounds[0] or 0, max(1, -(-((bounds[1] or 0) - (bounds[0] or 0) + 1) // increments))
    parts = [
        df.where((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width)) for i in range(increments)
    ]
    return maintain_latest_state(spark, parts, run_folder(spark, "sensor_latest_state"))


SENSOR_LATEST_STATE_UPSERT_SQL = """
SELECT id, arg_max(seq, seq) AS seq, arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc, count(*) AS readings
FROM water_sensor WHERE vc IS NOT NULL GROUP BY id
"""


# --- alarms and lateness -------------------------------------------------------------------


def rising_level_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm when a gauge's level keeps rising for five seconds."""
    return rising_alarms(readings(spark, tables_dir), ["id"], "ts", "seq", "vc", 5)


RISING_LEVEL_ALARM_SQL = """
WITH r AS (
  SELECT id, seq, ts, vc, vc > coalesce(lag(vc) OVER (PARTITION BY id ORDER BY ts, seq), 0) AS rising
  FROM water_sensor WHERE vc IS NOT NULL
), c AS (
  SELECT *, coalesce(lag(rising) OVER (PARTITION BY id ORDER BY ts, seq), false) AS was FROM r
), t AS (
  SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS end_ts FROM c WHERE rising <> was
)
SELECT id, seq AS run_start_seq, ts AS run_start_ts, ts + 5 AS alarm_ts FROM t
WHERE rising AND (end_ts IS NULL OR end_ts > ts + 5)
"""


def _audit(spark: SparkSession, tables_dir: str, delay_ms: int) -> DataFrame:
    audited = lateness.watermark_audit(readings(spark, tables_dir), delay_ms, 5)
    return audited.select("seq", "id", "window_start", "watermark_ms", "class")


def lateness_audit_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class readings under an ascending-time watermark (highest time seen minus 1 ms)."""
    return _audit(spark, tables_dir, 1)


def lateness_audit_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class readings under a 5-second bounded-disorder watermark."""
    return _audit(spark, tables_dir, 5000)


def lateness_audit_zero_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class readings under a watermark equal to the highest time seen so far."""
    return _audit(spark, tables_dir, 0)


def _audit_sql(delay_ms: int, lateness_ms: int = 0) -> str:
    return f"""
WITH a AS (
  SELECT seq, id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} AS watermark_ms
  FROM water_sensor WHERE vc IS NOT NULL
)
SELECT seq, id, window_start, CAST(watermark_ms AS BIGINT) AS watermark_ms,
  CASE WHEN watermark_ms IS NULL OR watermark_ms < (window_start + 5) * 1000 - 1 THEN 'on_time'
       WHEN watermark_ms < (window_start + 5) * 1000 - 1 + {lateness_ms} THEN 'late' ELSE 'dropped' END AS class
FROM a
"""


LATENESS_AUDIT_ASCENDING_SQL = _audit_sql(1)
LATENESS_AUDIT_BOUNDED_SQL = _audit_sql(5000)
LATENESS_AUDIT_ZERO_DELAY_SQL = _audit_sql(0)


def tumbling_allowed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second windows, 2-second watermark delay and 2 seconds of allowed lateness; each late
    reading re-emits its window."""
    df = readings(spark, tables_dir)
    cut = bucketing(df, "seq")
    audited = lateness.watermark_audit(df, 2000, 5, lateness_ms=2000, bucket=cut)
    out = lateness.allowed_lateness_emissions(audited, ["id"], 5, bucket=cut)
    return out.select("id", "window_start", "window_end", "emission", "trigger_seq", "readings", "vc_sum")


TUMBLING_ALLOWED_LATENESS_SQL = """
WITH a AS (
  SELECT seq, id, vc, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM water_sensor WHERE vc IS NOT NULL
), c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < (window_start + 5) * 1000 - 1 THEN 'on_time'
                 WHEN wm < (window_start + 5) * 1000 - 1 + 2000 THEN 'late' ELSE 'dropped' END AS class FROM a
), o AS (
  SELECT id, window_start, count(*) AS n, sum(vc) AS s FROM c WHERE class = 'on_time' GROUP BY ALL
), l AS (
  SELECT id, window_start, seq,
         row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS k,
         sum(vc) OVER (PARTITION BY id, window_start ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls
  FROM c WHERE class = 'late'
)
SELECT id, window_start, window_start + 5 AS window_end, 0 AS emission, CAST(NULL AS BIGINT) AS trigger_seq,
       n AS readings, CAST(s AS BIGINT) AS vc_sum FROM o
UNION ALL
SELECT l.id, l.window_start, l.window_start + 5, CAST(l.k AS INTEGER), l.seq, coalesce(o.n, 0) + l.k,
       CAST(coalesce(o.s, 0) + l.ls AS BIGINT)
FROM l LEFT JOIN o ON l.id = o.id AND l.window_start = o.window_start
"""


def sensor_window_watermark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gauge and 5-second window: on-time readings and the watermark that closed it."""
    return lateness.window_fire_report(readings(spark, tables_dir), 5000, 5, ["id"])


SENSOR_WINDOW_WATERMARK_REPORT_SQL = """
WITH a AS (
  SELECT seq, id, ts, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000 AS w
  FROM water_sensor WHERE vc IS NOT NULL
), win AS (
  SELECT id, window_start, count(*) AS readings FROM a
  WHERE wm IS NULL OR wm < (window_start + 5) * 1000 - 1 GROUP BY ALL
), steps AS (SELECT DISTINCT w FROM a)
SELECT id, window_start, window_start + 5 AS window_end, readings,
       (SELECT min(w) FROM steps WHERE w >= (win.window_start + 5) * 1000 - 1) AS fire_watermark_ms
FROM win
"""


def sensor_alarm_level_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of alarm-level readings of a gauge in event-time order, with its end and peak level."""
    found = runs_above(readings(spark, tables_dir), ["id"], "ts", "seq", "vc", ALARM_LEVEL)
    return found.withColumnRenamed("peak", "peak_vc")


SENSOR_ALARM_LEVEL_RUNS_SQL = """
WITH r AS (
  SELECT id, seq, ts, vc, row_number() OVER (PARTITION BY id ORDER BY ts, seq)
    - row_number() OVER (PARTITION BY id, vc >= 80 ORDER BY ts, seq) AS run
  FROM water_sensor WHERE vc IS NOT NULL
)
SELECT id, arg_min(seq, (ts, seq)) AS run_start_seq, min(ts) AS run_start_ts, max(ts) AS run_end_ts, max(vc) AS peak_vc
FROM r WHERE vc >= 80 GROUP BY id, run
"""
