"""Watermarks and late data over a recorded stream.

A recorded stream is audited in batch: every row gets the watermark that was in force when it
arrived -- the highest event time among all earlier rows (of every key) minus a delay -- and is
classed against the end of its window:

* ``on_time``: no earlier row, or the watermark is before the window's last millisecond;
* ``late``: the watermark passed the window's end by less than the allowed lateness;
* ``dropped``: otherwise.

The watermark is a global running maximum in arrival order, computed with the bucketed scan so
the whole stream never passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.timefns import tumbling_start
from eventlens.operators.ordered import Cut, ordered_scan
from eventlens.session import materialize


def watermark_audit(
    df: DataFrame,
    delay_ms: int,
    window_s: int = 5,
    lateness_ms: int = 0,
    ts: str = "ts",
    seq: str = "seq",
    bucket: Cut | None = None,
    seen_ms: int | None = None,
) -> DataFrame:
    """Add ``window_start`` (s), ``watermark_ms``, ``max_seen_ms`` (inclusive) and ``class``.

    ``bucket`` is the cut of ``seq`` when the caller already has it, ``seen_ms`` the highest event time of rows
    that arrived before all of these.
    """
    t = F.col(ts) * F.lit(1000)
    scanned = ordered_scan(
        df.withColumn("_t", t), [], [seq], running={"_prev_max": ("max", F.col("_t"))}, exclusive=True, bucket=bucket
    )
    if seen_ms is not None:
        scanned = scanned.withColumn("_prev_max", F.greatest("_prev_max", F.lit(seen_ms)))
    wm = F.col("_prev_max") - F.lit(delay_ms)
    start = tumbling_start(F.col(ts), window_s)
    last = (start + F.lit(window_s)) * F.lit(1000) - F.lit(1)
    cls = (
        F.when(wm.isNull() | (wm < last), "on_time")
        .when(wm < last + F.lit(lateness_ms), "late")
        .otherwise("dropped")
    )
    return scanned.select(
        *df.columns,
        start.alias("window_start"),
        wm.cast("bigint").alias("watermark_ms"),
        F.greatest(F.col("_prev_max"), F.col("_t")).cast("bigint").alias("max_seen_ms"),
        cls.alias("class"),
    )


def allowed_lateness_emissions(
    audited: DataFrame,
    keys: list[str],
    window_s: int,
    value: str = "vc",
    seq: str = "seq",
    bucket: Cut | None = None,
) -> DataFrame:
    """Window results with re-emission for late rows.

    Emission 0 covers a window's on-time rows; each late row, in arrival order, adds an
    emission over the on-time rows and the late rows up to it. Dropped rows never count.
    """
    wkeys = [*keys, "window_start"]
    audited = materialize(audited)
    on_time = (
        audited.where(F.col("class") == "on_time")
        .groupBy(*wkeys)
        .agg(F.count(F.lit(1)).alias("_on_n"), F.sum(value).alias("_on_s"))
    )
    late = audited.where(F.col("class") == "late")
    late = ordered_scan(
        late, wkeys, [seq], running={"_late_n": ("count", F.lit(1)), "_late_s": ("sum", F.col(value))}, bucket=bucket
    )
    late = late.join(on_time, on=wkeys, how="left")
    first = on_time.select(
        *wkeys,
        F.lit(0).alias("emission"),
        F.lit(None).cast("bigint").alias("trigger_seq"),
        F.col("_on_n").cast("bigint").alias("readings"),
        F.col("_on_s").cast("bigint").alias("vc_sum"),
    )
    again = late.select(
        *wkeys,
        F.col("_late_n").cast("int").alias("emission"),
        F.col(seq).alias("trigger_seq"),
        (F.coalesce(F.col("_on_n"), F.lit(0)) + F.col("_late_n")).cast("bigint").alias("readings"),
        (F.coalesce(F.col("_on_s"), F.lit(0)) + F.coalesce(F.col("_late_s"), F.lit(0))).cast("bigint").alias("vc_sum"),
    )
    out = first.unionByName(again)
    return out.withColumn("window_end", F.col("window_start") + F.lit(window_s))


def first_at_or_above(targets: DataFrame, target: str, values: DataFrame, value: str, out: str) -> DataFrame:
    """For each target row, the least ``value`` that is at least ``target`` (null if none).

    Both sides are merged into one descending sequence and a running minimum over the values
    seen so far answers every target -- a bucketed global scan, so neither side needs to fit
    in one task or be broadcast.
    """
    t = targets.select("*", F.col(target).alias("_v"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_val"))
    v = values.select(F.col(value).alias("_v"), F.lit(0).alias("_kind"), F.col(value).cast("bigint").alias("_val"))
    for c in targets.columns:
        v = v.withColumn(c, F.lit(None).cast(targets.schema[c].dataType))
    merged = t.unionByName(v).withColumn("_neg", -F.col("_v"))
    scanned = ordered_scan(merged, [], ["_neg", "_kind"], running={out: ("min", F.col("_val"))})
    return scanned.where(F.col("_kind") == 1).select(*targets.columns, out)


def window_fire_report(df: DataFrame, delay_ms: int, window_s: int, keys: list[str], ts: str = "ts") -> DataFrame:
    """Per key and window with on-time rows: on-time count and the watermark that closed it.

    The watermark after the k-th row is the running maximum event time minus the delay; it only
    rises, so the first one at or past the window's last millisecond is the least such value.
    """
    audited = materialize(watermark_audit(df, delay_ms, window_s, ts=ts))
    wins = (
        audited.where(F.col("class") == "on_time")
        .groupBy(*keys, "window_start")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("window_end", F.col("window_start") + F.lit(window_s))
        .withColumn("_target", F.col("window_end") * F.lit(1000) - F.lit(1))
    )
    # the watermark steps up only at rows that raise the running maximum
    steps = audited.where(
        F.col("watermark_ms").isNull() | (F.col("max_seen_ms") - F.lit(delay_ms) > F.col("watermark_ms"))
    ).select((F.col("max_seen_ms") - F.lit(delay_ms)).alias("_step"))
    fired = first_at_or_above(wins, "_target", steps, "_step", "fire_watermark_ms")
    return fired.select(*keys, "window_start", "window_end", "readings", "fire_watermark_ms")
