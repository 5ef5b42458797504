"""Tumbling windows of a stream that give one result when they close and one more for each late row.

The watermark follows the rows in their order of arrival, also from one micro-batch to the next, so the results
do not depend on where the stream is cut. A window stays in the state only as long as late rows may still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.lateness import watermark_audit
from eventlens.operators.ordered import bucketing, ordered_scan
from eventlens.streaming.keyed import GONE, KeyedTable, results

EMISSIONS = (
    "id string, window_start bigint, window_end bigint, emission int, trigger_seq bigint, readings bigint, vc_sum bigint"
)
_WINDOW = ["id", "window_start"]
_STATE = "id string, window_start bigint, on_time bigint, on_time_sum bigint, late bigint, late_sum bigint, closed boolean"


def _tables(spark: SparkSession, out: str) -> tuple[KeyedTable, KeyedTable]:
    root = out.rstrip("/")
    return KeyedTable(spark, f"{root}/windows", _WINDOW, _STATE), KeyedTable(spark, f"{root}/clock", [], "max_ms bigint")


def _first_results(windows: DataFrame, size: int) -> DataFrame:
    """Emission 0 of windows that have rows in time."""
    return windows.where("on_time > 0").select(
        *_WINDOW, (F.col("window_start") + size).alias("window_end"), F.lit(0).alias("emission"),
        F.lit(None).cast("bigint").alias("trigger_seq"), F.col("on_time").alias("readings"), F.col("on_time_sum").alias("vc_sum"),
    )


def late_windows(
    readings: DataFrame, out: str, size: int = 5, delay_ms: int = 2000, lateness_ms: int = 2000, available_now: bool = True
) -> StreamingQuery:
    """Count readings and add up levels for each gauge and window of ``size`` seconds; see ``late_window_results``.

    Rows are classed as in ``operators.lateness``. ``seq`` must be the order of arrival: no micro-batch may hold
    an earlier one than those before it.
    """
    spark = readings.sparkSession
    windows, clock = _tables(spark, out)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        seen = clock.read(before=batch_id).first()
        newest = batch.agg((F.max("ts") * 1000).alias("ms")).first().ms
        times = [t for t in (newest, seen and seen.max_ms) if t is not None]
        if not times:
            batch.unpersist()
            return
        cut = bucketing(batch, "seq")
        rows = watermark_audit(batch, delay_ms, size, lateness_ms, bucket=cut, seen_ms=seen and seen.max_ms).persist()
        counted = rows.where("class <> 'dropped'").groupBy(*_WINDOW).agg(
            *[
                total.alias(name)
                for kind, name in (("on_time", "on_time"), ("late", "late"))
                for total, name in (
                    (F.count_if(F.col("class") == kind), name),
                    (F.coalesce(F.sum(F.when(F.col("class") == kind, F.col("vc"))), F.lit(0)), f"{name}_sum"),
                )
            ]
        )
        known = windows.read(before=batch_id).persist()
        counts = ["on_time", "on_time_sum", "late", "late_sum"]
        both = known.unionByName(counted.withColumn("closed", F.lit(False)))
        both = both.groupBy(*_WINDOW).agg(*[F.sum(c).alias(c) for c in counts], F.max("closed").alias("closed")).persist()

        watermark, last = max(times) - delay_ms, (F.col("window_start") + size) * 1000 - 1
        passed = last <= watermark
        late = ordered_scan(
            rows.where("class = 'late'").select("seq", "vc", *_WINDOW), _WINDOW, ["seq"],
            running={"n": ("count", F.lit(1)), "added": ("sum", F.col("vc"))}, bucket=cut,
        )
        earlier = known.select(*_WINDOW, F.col("late").alias("late_before"), F.col("late_sum").alias("sum_before"))
        late = late.join(both.select(*_WINDOW, "on_time", "on_time_sum"), _WINDOW).join(earlier, _WINDOW, "left")
        number = F.col("n") + F.coalesce("late_before", F.lit(0))
        again = late.select(
            *_WINDOW, (F.col("window_start") + size).alias("window_end"), number.cast("int").alias("emission"),
            F.col("seq").alias("trigger_seq"), (F.col("on_time") + number).alias("readings"),
            (F.col("on_time_sum") + F.coalesce("sum_before", F.lit(0)) + F.col("added")).alias("vc_sum"),
        )
        found = _first_results(both.where(passed & ~F.col("closed")), size).unionByName(again)
        found.write.mode("overwrite").parquet(f"{out.rstrip('/')}/output/batch_id={batch_id}")
        windows.write(batch_id, both.withColumn("closed", passed).withColumn(GONE, last + lateness_ms <= watermark))
        clock.write(batch_id, spark.createDataFrame([(max(times),)], "max_ms bigint"))
        for held in (both, known, rows, batch):
            held.unpersist()

    rows = readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")
    writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint/late_windows")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def late_window_results(spark: SparkSession, out: str, size: int = 5) -> DataFrame:
    """All results so far, and the first result of every window that is still open, as if the stream had ended."""
    still_open = _tables(spark, out)[0].read().where(~F.col("closed"))
    return results(spark, out, EMISSIONS).unionByName(_first_results(still_open, size))
