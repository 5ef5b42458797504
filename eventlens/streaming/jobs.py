"""Structured Streaming jobs.

Every job takes a streaming DataFrame and an output folder, writes with a checkpoint in that
folder and can be stopped and restarted: the checkpoint holds source offsets and operator
state, so a restarted job neither loses nor repeats input.

Aggregates publish their updated rows per micro-batch (``update`` mode) into a changelog keyed by
batch id; replaying a batch overwrites its own entry, and the current result is the newest row
per key. Row-producing jobs append to a Parquet file sink, which commits each batch once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlens.functions.text import tokens
from eventlens.session import ensure_stream_state_store
from eventlens.sources import messages, sinks
from eventlens.streaming import processors

CHANGELOG = "changelog"
CHECKPOINT = "_checkpoint"
OUTPUT = "output"

LATEST_STATE = "id string, seq bigint, ts bigint, vc int, readings bigint"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input (raises the query's error, if any)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- aggregates published as changelogs --------------------------------------------------


def publish_updates(counts: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Write an aggregate's updated rows per micro-batch to ``<out>/changelog``."""
    log = f"{out.rstrip('/')}/{CHANGELOG}"

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_changelog(batch, batch_id, log)

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, f"{out.rstrip('/')}/{CHECKPOINT}/updates", available_now)


def current_result(
    spark: SparkSession, out: str, keys: Sequence[str], columns: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """The newest published row per key."""
    return sinks.latest_from_changelog(spark, f"{out.rstrip('/')}/{CHANGELOG}", keys, columns, schema)


def word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Running word counts over a stream of text lines (single-space split, exact words)."""
    return lines.select(F.explode(tokens(F.col(column))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def page_view_count(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("behavior") == "pv").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitor_count(clicks: DataFrame) -> DataFrame:
    """Distinct visitors: the set of seen users is the de-duplication state, so a user seen in an
    earlier micro-batch never counts again."""
    seen = clicks.where(F.col("behavior") == "pv").select("user_id").dropDuplicates(["user_id"])
    return seen.agg(F.count(F.lit(1)).alias("uv"))


def ad_click_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def download_counts(events: DataFrame) -> DataFrame:
    return events.where(F.col("behavior") == "DOWNLOAD").groupBy("channel").agg(F.count(F.lit(1)).alias("downloads"))


def append_rows(rows: DataFrame, out: str, name: str = OUTPUT, available_now: bool = True, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append rows to ``<out>/<name>`` (Parquet, exactly once per batch)."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{out.rstrip('/')}/{name}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, f"{out.rstrip('/')}/{CHECKPOINT}/{name}", available_now)


# --- stateful row jobs -------------------------------------------------------------------


def _tws(df: DataFrame, keys: Sequence[str], processor, output: str, time_mode: str = "None", event_time: str = "") -> DataFrame:
    ensure_stream_state_store(df.sparkSession)
    grouped = df.groupBy(*keys)
    return grouped.transformWithStateInPandas(
        statefulProcessor=processor,
        outputStructType=output,
        outputMode="Append",
        timeMode=time_mode,
        **({"eventTimeColumnName": event_time} if event_time else {}),
    )


def _gauge_rows(readings: DataFrame, state_buckets: int) -> DataFrame:
    """Readings with a level, grouped by a fixed hash bucket of the gauge id (keep
    ``state_buckets`` unchanged for the life of a checkpoint)."""
    rows = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    return rows.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(state_buckets)))


def running_level_sums(readings: DataFrame, state_buckets: int = 64) -> DataFrame:
    """One running level sum per reading and gauge, kept incrementally in state."""
    return _tws(_gauge_rows(readings, state_buckets), ["_bucket"], processors.RunningSum(), processors.RunningSum.OUTPUT)


def running_levels(readings: DataFrame, state_buckets: int = 64) -> DataFrame:
    """Running sum, minimum, maximum and arg-minimum per gauge, one row per reading.

    Select the columns of the form needed: running sum/min/max carry ``first_ts`` as ``ts``; the
    reduce form carries the reading's own ``ts``; the min-by form carries ``min_*``.
    """
    return _tws(_gauge_rows(readings, state_buckets), ["_bucket"], processors.RunningLevels(), processors.RunningLevels.OUTPUT)


def sliding_count_windows(readings: DataFrame, state_buckets: int = 64) -> DataFrame:
    """On every second reading of a gauge, the level sum of its last three readings."""
    return _tws(
        _gauge_rows(readings, state_buckets), ["_bucket"], processors.SlidingCountWindow(), processors.SlidingCountWindow.OUTPUT
    )


def count_windows_of_three(readings: DataFrame, state_buckets: int = 64) -> DataFrame:
    """Each complete group of three readings per gauge as it completes."""
    return _tws(_gauge_rows(readings, state_buckets), ["_bucket"], processors.CountWindow(), processors.CountWindow.OUTPUT)


def match_payments(orders: DataFrame, receipts: DataFrame, state_buckets: int = 64) -> DataFrame:
    """Match-once reconciliation of two live streams keyed by transaction id.

    Ids are grouped into ``state_buckets`` fixed hash buckets (keep it unchanged across restarts
    of one checkpoint); each id's waiting row is its own map-state entry.
    """
    o = orders.where(F.col("tx_id") != "").select(
        "tx_id", F.lit(0).alias("side"), "seq", "ts", "order_id", F.lit(None).cast("string").alias("pay_channel")
    )
    r = receipts.where(F.col("tx_id") != "").select(
        "tx_id", F.lit(1).alias("side"), "seq", "ts", F.lit(0).cast("bigint").alias("order_id"), "pay_channel"
    )
    both = o.unionByName(r).withColumn("_bucket", F.pmod(F.xxhash64("tx_id"), F.lit(state_buckets)))
    return _tws(both, ["_bucket"], processors.BucketedMatchOnce(), processors.BucketedMatchOnce.OUTPUT)


def rising_level_alarms(readings: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Rising-level alarms from live readings with per-gauge event-time timers.

    Readings more than ``delay`` behind the highest time seen are late and are not applied.
    """
    rows = (
        readings.where(F.col("vc").isNotNull())
        .select("seq", "id", "ts", "vc", F.timestamp_seconds("ts").alias("event_time"))
        .withWatermark("event_time", delay)
    )
    return _tws(rows, ["id"], processors.RisingAlarm(), processors.RisingAlarm.OUTPUT, time_mode="EventTime")


def closed_windows(readings: DataFrame, size: str = "5 seconds", delay: str = "5 seconds") -> DataFrame:
    """Per gauge and tumbling window: readings and level sum, emitted once the watermark
    (highest time seen minus ``delay``) passes the window end."""
    rows = readings.where(F.col("vc").isNotNull()).withColumn("event_time", F.timestamp_seconds("ts"))
    counts = (
        rows.withWatermark("event_time", delay)
        .groupBy("id", F.window("event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("bigint").alias("vc_sum"))
    )
    return counts.select(
        "id", F.unix_seconds("w.start").alias("window_start"), F.unix_seconds("w.end").alias("window_end"), "readings", "vc_sum"
    )


def open_windows(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str], name: str = OUTPUT) -> DataFrame:
    """The windows that a stopped ``append_rows`` job of windowed counts and sums still holds open.

    They are read from the job's checkpoint, which stays as it is: a job that goes on later closes them itself.
    ``values`` names the aggregates in their order. With the closed windows they cover a stream that has ended.
    """
    state = spark.read.format("statestore").load(f"{out.rstrip('/')}/{CHECKPOINT}/{name}")
    held = [f.name for f in state.schema["value"].dataType.fields]
    window = next(f.name for f in state.schema["key"].dataType.fields if isinstance(f.dataType, StructType))
    return state.select(
        *[F.col(f"key.{k}").alias(k) for k in keys],
        F.unix_seconds(f"key.{window}.start").alias("window_start"),
        F.unix_seconds(f"key.{window}.end").alias("window_end"),
        *[F.col("value")[field].alias(v) for field, v in zip(held, values, strict=True)],
    )


def closed_hourly_page_views(clicks: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly page views appended once the watermark passes each hour."""
    pv = clicks.where(F.col("behavior") == "pv").withColumn("event_time", F.timestamp_seconds("ts"))
    counts = pv.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("pv")
    )
    return counts.select(F.unix_seconds("w.start").alias("window_start"), F.unix_seconds("w.end").alias("window_end"), "pv")


def processing_time_window_counts(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Readings and level sum per gauge per processing-time window (the micro-batch clock).

    Publish with ``publish_updates``; a window on the clock has no watermark, so it is updated
    while rows keep arriving in it.
    """
    rows = readings.where(F.col("vc").isNotNull()).withColumn("_now", F.current_timestamp())
    counts = rows.groupBy("id", F.window("_now", size).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("bigint").alias("vc_sum")
    )
    return counts.select(
        "id", F.unix_millis("w.start").alias("window_start_ms"), F.unix_millis("w.end").alias("window_end_ms"), "readings", "vc_sum"
    )


def late_tolerant_window_counts(readings: DataFrame, size: str = "5 seconds", delay_s: int = 2, lateness_s: int = 2) -> DataFrame:
    """Window counts that keep accepting late readings for ``lateness_s`` after the watermark
    (``delay_s`` behind the highest time) passes the window end.

    Publish with ``publish_updates``: every micro-batch re-emits the windows that changed, so a
    late reading updates its window, and state is dropped once the watermark is ``delay_s +
    lateness_s`` past the end.
    """
    rows = readings.where(F.col("vc").isNotNull()).withColumn("event_time", F.timestamp_seconds("ts"))
    counts = (
        rows.withWatermark("event_time", f"{delay_s + lateness_s} seconds")
        .groupBy("id", F.window("event_time", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("bigint").alias("vc_sum"))
    )
    return counts.select(
        "id", F.unix_seconds("w.start").alias("window_start"), F.unix_seconds("w.end").alias("window_end"), "readings", "vc_sum"
    )


def word_sessions(lines: DataFrame, gap: str = "3 seconds", delay: str = "10 seconds") -> DataFrame:
    """Per word sessions on the line arrival clock, appended once the watermark closes them."""
    toks = lines.select(F.timestamp_millis("arrival_ms").alias("t"), F.explode(tokens(F.col("line"))).alias("word"))
    sessions = toks.withWatermark("t", delay).groupBy("word", F.session_window("t", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return sessions.select(
        "word", F.unix_millis("s.start").alias("session_start_ms"), F.unix_millis("s.end").alias("session_end_ms"), "count"
    )


def topic_stream(landing: DataFrame, topic: str) -> DataFrame:
    """One topic of a streaming landing zone: each (partition, offset) once, values unchanged.

    The source's checkpointed progress is the committed position: a restarted query resumes
    after the last committed input and re-delivered positions are dropped by the
    de-duplication state.
    """
    msgs = landing.where(F.col("topic") == topic).dropDuplicates(messages.POSITION)
    return msgs.select("partition", "offset", "msg_key", "value", "ingest_time")


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions stored under ``root`` (folders named ``v=<batch id>``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [status.getPath() for status in fs.listStatus(path)]
    names = [f.getName() for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
    return sorted(int(n[2:]) for n in names if n.startswith("v="))


def latest_state_upserts(readings: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of the latest reading (greatest seq) and reading count of every gauge.

    Each micro-batch stores only the gauges that it has readings of (``streaming.keyed.KeyedTable``). A replayed
    batch starts from the same earlier state and overwrites its own rows, so nothing is counted twice.
    """
    from eventlens.plans.sensors import merge_latest
    from eventlens.streaming.keyed import KeyedTable

    rows = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    table = KeyedTable(readings.sparkSession, f"{out.rstrip('/')}/state", ["id"], LATEST_STATE)

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = table.read(before=batch_id).join(batch.select("id").distinct(), "id", "left_semi")
        table.write(batch_id, merge_latest(known, batch))

    writer = rows.writeStream.foreachBatch(merge)
    return _start(writer, f"{out.rstrip('/')}/{CHECKPOINT}/upserts", available_now)


def current_latest_state(spark: SparkSession, out: str) -> DataFrame:
    """The table kept by ``latest_state_upserts``."""
    from eventlens.streaming.keyed import KeyedTable

    return KeyedTable(spark, f"{out.rstrip('/')}/state", ["id"], LATEST_STATE).read()


# --- landing-zone ingest -------------------------------------------------------------------


def _unseen(batch: DataFrame, batch_id: int, root: str, delay: str) -> DataFrame:
    """The messages of a micro-batch whose position no earlier one had within ``delay`` of ingest time.

    Late messages stay: positions are remembered in a table, not in state that a watermark closes.
    """
    spark, log = batch.sparkSession, f"{root}/positions"
    fresh = batch.dropDuplicates(messages.POSITION)
    paths = [f"{log}/v={v}" for v in _versions(spark, log) if v < batch_id]
    if paths:
        oldest = batch.agg(F.min("ingest_time").alias("oldest"))
        seen = spark.read.schema(batch.select(*messages.POSITION, "ingest_time").schema).parquet(*paths)
        seen = seen.join(F.broadcast(oldest), F.expr(f"ingest_time >= oldest - INTERVAL {delay}"))
        fresh = fresh.join(seen.select(*messages.POSITION).distinct(), messages.POSITION, "left_anti")
    fresh.select(*messages.POSITION, "ingest_time").write.mode("overwrite").parquet(f"{log}/v={batch_id}")
    return fresh


def ingest_landing(landing: DataFrame, out: str, available_now: bool = True, dedupe_delay: str | None = None) -> StreamingQuery:
    """Parse every topic of the landing zone into one typed table per topic and a quarantine.

    A position (topic, partition, offset) is kept once across the whole run: the streaming
    de-duplication state remembers seen positions. With ``dedupe_delay`` only positions that recent
    in ingest time are looked up, and late messages are kept too. Each micro-batch writes under its batch
    id, so a replayed batch overwrites its own files instead of adding rows twice.

    Output: ``<out>/typed/<topic>/batch_id=N`` with the topic's typed columns and
    ``<out>/quarantine/batch_id=N`` with topic, position and record text of bad records and of all
    records of topics that have no typed table.
    """
    fresh = landing if dedupe_delay else landing.dropDuplicates(messages.POSITION)
    root = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        if dedupe_delay:
            batch = _unseen(batch, batch_id, root, dedupe_delay)
        records = messages.flatten_records(batch, keep=["topic", "partition", "offset"]).persist()
        typed_topic = F.coalesce(F.col("topic").isin(*messages.TOPIC_FIELDS), F.lit(False))
        bad_parts = [records.where(~typed_topic).select("topic", "partition", "offset", "record_no", "record")]
        cached = [records]
        for topic, fields in messages.TOPIC_FIELDS.items():
            parsed = messages.parse_records(records.where(F.col("topic") == topic), topic).persist()
            cached.append(parsed)
            typed = parsed.where(F.col("status") == "ok").select(
                "partition", "offset", "record_no", "record", *[f.name for f in fields]
            )
            typed.write.mode("overwrite").parquet(f"{root}/typed/{topic}/batch_id={batch_id}")
            bad_parts.append(parsed.where(F.col("status") == "bad").select("topic", "partition", "offset", "record_no", "record"))
        bad = bad_parts[0]
        for part in bad_parts[1:]:
            bad = bad.unionByName(part)
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        for df in cached:
            df.unpersist()

    writer = fresh.writeStream.foreachBatch(write)
    return _start(writer, f"{root}/{CHECKPOINT}/ingest", available_now)


def typed_records(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """The typed table of one topic written by ``ingest_landing``."""
    fields = ", ".join(f"{f.name} {f.kind}" for f in messages.TOPIC_FIELDS[topic])
    schema = f"partition int, offset bigint, record_no int, record string, {fields}"
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/typed/{topic}").drop("batch_id")


def quarantined_records(spark: SparkSession, out: str) -> DataFrame:
    """Bad records of every topic written by ``ingest_landing``."""
    schema = "topic string, partition int, offset bigint, record_no int, record string"
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/quarantine").drop("batch_id")


def ingest_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per topic: distinct messages, records, valid and invalid records written by the ingest."""
    parts = [
        typed_records(spark, out, topic).select(F.lit(topic).alias("topic"), "partition", "offset", F.lit(1).alias("_ok"))
        for topic in messages.TOPIC_FIELDS
    ]
    parts.append(quarantined_records(spark, out).select("topic", "partition", "offset", F.lit(0).alias("_ok")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("topic").agg(
        F.count_distinct("partition", "offset").alias("messages"),
        F.count(F.lit(1)).alias("records"),
        F.sum("_ok").cast("bigint").alias("ok"),
        (F.count(F.lit(1)) - F.sum("_ok")).cast("bigint").alias("bad"),
    )


def run_all(queries: Sequence[Callable[[], StreamingQuery]]) -> None:
    """Start several queries and wait for each to drain."""
    started = [q() for q in queries]
    for q in started:
        run(q)
