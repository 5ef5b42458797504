"""A live view of tumbling windows: early results while a window is open, a final one, and one for each late row.

The clock is the highest event time read so far, over all keys, less a delay. Whenever it rises, every open
window that holds rows reports what it has. Each row counts from the first rise at or after it, so a window only
needs its sums for each second of the clock, not its rows: at most ``size + delay + 1`` numbers.

The clock goes on from one micro-batch to the next, so results do not depend on where the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.lateness import first_at_or_above, watermark_audit
from eventlens.operators.ordered import bucketing, ordered_scan
from eventlens.streaming.keyed import GONE, KeyedTable, results

LIVE = "id string, window_start bigint, emission int, stage string, clock bigint, readings bigint, vc_sum bigint"
_WINDOW = ["id", "window_start"]
_COUNTS = ["on_time", "on_time_sum", "late", "late_sum", "emitted"]
_STATE = "id string, window_start bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", closed boolean"
_STEP = "array<struct<since: bigint, n: bigint, total: bigint>>"


def _tables(spark: SparkSession, out: str) -> tuple[KeyedTable, KeyedTable]:
    root = out.rstrip("/")
    return KeyedTable(spark, f"{root}/windows", _WINDOW, _STATE), KeyedTable(spark, f"{root}/clock", [], "newest bigint")


def _with_batch(known: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored windows and those of new rows, with the new rows' sums in ``steps``.

    ``since`` is the highest time before a row came: the row counts at every rise above it. Rises below the
    window's start cannot happen once it holds a row, so all earlier times are one step.
    """
    since = F.greatest(F.coalesce("before", F.col("window_start") - 1), F.col("window_start") - 1)
    steps = rows.where("class = 'on_time'").groupBy(*_WINDOW, since.alias("since")).agg(
        F.count("*").alias("n"), F.sum("vc").alias("total")
    )
    on_time = steps.groupBy(*_WINDOW).agg(F.collect_list(F.struct("since", "n", "total")).alias("steps"))
    late = rows.where("class = 'late'").groupBy(*_WINDOW).agg(F.count("*").alias("late_new"), F.sum("vc").alias("late_new_sum"))
    none, zero = F.array().cast(_STEP), F.lit(0).cast("bigint")
    parts = [
        known.select("*", none.alias("steps"), zero.alias("late_new"), zero.alias("late_new_sum")),
        *[
            part.select(
                *_WINDOW, *[zero.alias(c) for c in _COUNTS], F.lit(False).alias("closed"),
                *[F.col(c) if c in part.columns else empty.alias(c) for c, empty in (("steps", none), ("late_new", zero), ("late_new_sum", zero))],
            )
            for part in (on_time, late)
        ],
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy(*_WINDOW).agg(
        *[F.sum(c).alias(c) for c in [*_COUNTS, "late_new", "late_new_sum"]],
        F.max("closed").alias("closed"), F.flatten(F.collect_list("steps")).alias("steps"),
    )


def _schedule(windows: DataFrame, rises: DataFrame, size: int, delay: int) -> DataFrame:
    """For each start of an open window, the rises that find it open and the one that closes it, if any."""
    first = F.floor((F.col("newest") - delay - size) / size) * size + size  # the earliest window still open then
    last = F.floor(F.col("newest") / size) * size
    found = rises.select("newest", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(size).cast("bigint")))).alias("window_start"))
    found = found.groupBy("window_start").agg(F.sort_array(F.collect_list("newest")).alias("rises"))
    starts = windows.where(~F.col("closed")).select("window_start").distinct()
    closing = first_at_or_above(
        starts.withColumn("bound", F.col("window_start") + size + delay), "bound", rises, "newest", "closed_at"
    )
    return closing.select("window_start", "closed_at").join(found, "window_start", "left")


def live_windows(
    readings: DataFrame, out: str, size: int = 5, delay: int = 2, lateness: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Report each gauge's windows of ``size`` seconds while they fill; see ``live_window_results``.

    A window closes when the clock, ``delay`` seconds behind the newest reading, reaches its end. Readings that
    come up to ``lateness`` seconds of the clock later still count. ``seq`` must be the order of arrival: no
    micro-batch may hold an earlier one than those before it. Readings without a level are skipped.
    """
    spark = readings.sparkSession
    windows, clock = _tables(spark, out)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        seen = clock.read(before=batch_id).first()
        newest = batch.agg(F.max("ts").alias("ts")).first().ts
        if newest is None:
            batch.unpersist()
            return
        newest, cut = max(newest, seen.newest if seen else newest), bucketing(batch, "seq")
        rows = watermark_audit(batch, delay * 1000, size, lateness * 1000, bucket=cut, seen_ms=seen and seen.newest * 1000)
        rows = rows.withColumn("before", F.expr(f"watermark_ms div 1000 + {delay}")).persist()
        rises = rows.where("before is null or ts > before").select(F.col("ts").alias("newest"))

        both = _with_batch(windows.read(before=batch_id), rows).persist()
        planned = both.join(_schedule(both, rises, size, delay), "window_start", "left")
        counted = F.transform(
            F.coalesce("rises", F.array().cast("array<bigint>")),
            lambda m: F.struct(
                m.alias("newest"),
                F.aggregate("steps", F.col("on_time"), lambda n, s: n + F.when(s["since"] < m, s["n"]).otherwise(0)).alias("n"),
                F.aggregate("steps", F.col("on_time_sum"), lambda n, s: n + F.when(s["since"] < m, s["total"]).otherwise(0)).alias("total"),
            ),
        )
        early = F.when(F.col("closed"), F.array().cast("array<struct<newest: bigint, n: bigint, total: bigint>>")).otherwise(
            F.filter(counted, lambda r: r["n"] > 0)
        )
        planned = planned.select(
            *_WINDOW, "closed", "emitted", "late", "late_sum", "late_new", "late_new_sum", "closed_at", early.alias("early"),
            F.aggregate("steps", F.col("on_time"), lambda n, s: n + s["n"]).alias("on_time"),
            F.aggregate("steps", F.col("on_time_sum"), lambda n, s: n + s["total"]).alias("on_time_sum"),
        )
        closes = ~F.col("closed") & F.col("closed_at").isNotNull()
        final = closes & (F.col("on_time") > 0)
        planned = planned.withColumn("closes", closes).withColumn("final", final).persist()

        at_rises = planned.select(*_WINDOW, "emitted", F.posexplode("early").alias("place", "r")).select(
            *_WINDOW, (F.col("emitted") + F.col("place") + 1).cast("int").alias("emission"), F.lit("early").alias("stage"),
            (F.col("r.newest") - delay).alias("clock"), F.col("r.n").alias("readings"), F.col("r.total").alias("vc_sum"),
        )
        shown = F.col("emitted") + F.size("early") + F.col("final").cast("int")
        at_close = planned.where("final").select(
            *_WINDOW, shown.cast("int").alias("emission"), F.lit("final").alias("stage"), (F.col("closed_at") - delay).alias("clock"),
            F.col("on_time").alias("readings"), F.col("on_time_sum").alias("vc_sum"),
        )
        late = ordered_scan(
            rows.where("class = 'late'").select("seq", "vc", "before", *_WINDOW), _WINDOW, ["seq"],
            running={"n": ("count", F.lit(1)), "added": ("sum", F.col("vc"))}, bucket=cut,
        )
        held = planned.select(*_WINDOW, shown.alias("shown"), "on_time", "on_time_sum", "late", "late_sum")
        corrections = late.join(held, _WINDOW).select(
            *_WINDOW, (F.col("shown") + F.col("n")).cast("int").alias("emission"), F.lit("late").alias("stage"),
            (F.col("before") - delay).alias("clock"), (F.col("on_time") + F.col("late") + F.col("n")).alias("readings"),
            (F.col("on_time_sum") + F.col("late_sum") + F.col("added")).alias("vc_sum"),
        )
        found = at_rises.unionByName(at_close).unionByName(corrections)
        found.write.mode("overwrite").parquet(f"{out.rstrip('/')}/output/batch_id={batch_id}")
        windows.write(
            batch_id,
            planned.select(
                *_WINDOW, "on_time", "on_time_sum", (F.col("late") + F.col("late_new")).alias("late"),
                (F.col("late_sum") + F.col("late_new_sum")).alias("late_sum"), (shown + F.col("late_new")).alias("emitted"),
                (F.col("window_start") + size + delay <= newest).alias("closed"),
                (F.col("window_start") + size + delay + lateness <= newest).alias(GONE),
            ),
        )
        clock.write(batch_id, spark.createDataFrame([(newest,)], "newest bigint"))
        for stored in (planned, both, rows, batch):
            stored.unpersist()

    rows = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint/live_windows")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def live_window_results(spark: SparkSession, out: str) -> DataFrame:
    """All results so far, and a final one without a clock for every window still open, as if the stream had ended.

    ``emission`` numbers a window's results from 1. ``stage`` is ``early``, ``final`` or ``late``.
    """
    ended = _tables(spark, out)[0].read().where("not closed and on_time > 0").select(
        *_WINDOW, (F.col("emitted") + 1).cast("int").alias("emission"), F.lit("final").alias("stage"),
        F.lit(None).cast("bigint").alias("clock"), F.col("on_time").alias("readings"), F.col("on_time_sum").alias("vc_sum"),
    )
    return results(spark, out, LIVE).unionByName(ended)
