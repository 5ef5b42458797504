"""Grouping windows: tumbling and sliding time windows, gap sessions, count windows and
early-firing windows. All are keyed; time windows are epoch-aligned and half-open."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.timefns import tumbling_start
from eventlens.operators.ordered import BUCKET, bucketing, ordered_scan

WINDOWS_PER_SPAN = 64


def tumbling(df: DataFrame, t: str, size: int, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the bounds of the ``size``-wide tumbling window holding ``t`` (same unit as ``t``)."""
    s = tumbling_start(F.col(t), size)
    return df.withColumn(start, s).withColumn(end, s + F.lit(size))


def sliding_seconds(df: DataFrame, ts: str, size: int, slide: int) -> DataFrame:
    """Every ``[s, s + size)`` window, ``s`` a multiple of ``slide``, holding the epoch second ``ts``.

    Spark's sliding ``window`` expands each row into ``size / slide`` windows; bounds come back
    as epoch seconds.
    """
    w = F.window(F.timestamp_seconds(F.col(ts)), f"{size} seconds", f"{slide} seconds")
    return df.withColumn("_w", w).withColumn("window_start", F.unix_seconds("_w.start")).withColumn(
        "window_end", F.unix_seconds("_w.end")
    ).drop("_w")


def sliding_stretches(
    df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Sums over every ``[s, s + size)`` window that holds a row of the key, one row for neighbouring windows that hold
    the same rows: ``first_start`` and ``last_start`` are the first and the last ``s``, multiples of ``slide``.

    Rows are added up in panes first, the longest stretches that no window bound cuts. As ``s`` grows, the sums
    change only where a pane enters or leaves the window. Keys are cut into spans of ``s``, so that the size of a
    sorted group has a bound however many rows a key has.
    """
    width = gcd(size, slide)
    span = WINDOWS_PER_SPAN * size
    rows = df.select(*keys, F.col(ts).alias("_ts"), *[c.alias(n) for n, c in sums.items()])
    rows = rows.repartition(*keys, "_ts")  # else the panes of a whole input split are added up in one task's memory
    panes = rows.groupBy(*keys, tumbling_start(F.col("_ts"), width).alias("_pane")).agg(*[F.sum(n).alias(n) for n in sums])
    enters = F.col("_pane") + width - size
    spans = F.sequence(tumbling_start(enters, span), tumbling_start(F.col("_pane"), span), F.lit(span).cast("bigint"))
    panes = panes.where("_pane is not null").select(*keys, "_pane", *sums, F.explode(spans).alias("_span"))
    changes = panes.repartition(*keys, "_span").withColumn("_enters", F.explode(F.array(F.lit(True), F.lit(False))))
    changes = changes.withColumn("_at", F.when(F.col("_enters"), enters).otherwise(F.col("_pane") + width))
    along = Window.partitionBy(*keys, "_span").orderBy("_at")
    held = along.rangeBetween(width - size, 0)
    entering = {n: F.sum(F.when(F.col("_enters"), F.col(n))).over(held).alias(n) for n in sums}
    stretches = changes.select(
        *keys, "_span", "_at", F.lead("_at").over(along).alias("_next"), F.count_if("_enters").over(held).alias("_panes"), *entering.values()
    ).where("_panes > 0 and _at < _next")
    first = -tumbling_start(-F.greatest("_at", "_span"), slide)
    last = tumbling_start(F.least("_next", F.col("_span") + span) - 1, slide)
    return stretches.select(*keys, first.alias("first_start"), last.alias("last_start"), *sums).where("first_start <= last_start")


def each_window(stretches: DataFrame, size: int, slide: int) -> DataFrame:
    """A row with its bounds for every window of ``sliding_stretches``."""
    starts = F.explode(F.sequence("first_start", "last_start", F.lit(slide).cast("bigint")))
    windows = stretches.withColumn("window_start", starts).withColumn("window_end", F.col("window_start") + size)
    return windows.drop("first_start", "last_start")


def sliding_sums(
    df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Sums over every ``[s, s + size)`` window, ``s`` a multiple of ``slide``, that holds a row of the key."""
    held = each_window(sliding_stretches(df, keys, ts, size, slide, sums), size, slide)
    return held.select(*keys, "window_start", "window_end", *sums)


def gap_sessions(df: DataFrame, keys: Sequence[str], t: str, gap: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Tag each row with ``session_start``: rows of a key at most ``gap`` apart share a session.

    Keys are cut into ranges of ``t``, so hot keys are spread over tasks. A range's first rows may belong to a
    session that began earlier; one row for each range tells where. So the rows are shuffled once, and without
    their other columns once more for these summaries.
    """
    rows = bucketing(df, t).apply(df, t, BUCKET)
    within = Window.partitionBy(*keys, BUCKET).orderBy(t, *tiebreak)
    rows = rows.withColumn("_before", F.lag(t).over(within))
    rows = rows.withColumn("_start", F.max(F.when(F.col(t) - F.col("_before") > gap, F.col(t))).over(within))
    ranges = rows.groupBy(*keys, BUCKET).agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.max("_start").alias("_begun"))
    along = Window.partitionBy(*keys).orderBy(BUCKET)
    apart = F.coalesce(F.col("_first") - F.lag("_last").over(along) > gap, F.lit(True))
    ranges = ranges.withColumn("_known", F.when(apart, F.col("_first")).otherwise(F.lag("_begun").over(along)))
    ranges = ranges.select(*keys, BUCKET, F.last("_known", ignorenulls=True).over(along).alias("_opening"))
    joined = rows.join(ranges, [*keys, BUCKET])
    return joined.select(*df.columns, F.coalesce("_start", "_opening").alias("session_start"))


def count_window_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "n") -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order``."""
    return ordered_scan(df, keys, order, running={out: ("count", F.lit(1))})


def tumbling_count_window(
    numbered: DataFrame, keys: Sequence[str], n: str, size: int, aggs: Sequence[Column], group: str = "window_no"
) -> DataFrame:
    """Complete groups of ``size`` consecutive rows per key; an incomplete last group emits nothing."""
    grouped = numbered.withColumn(group, F.floor((F.col(n) - 1) / size).cast("bigint"))
    return (
        grouped.groupBy(*keys, group)
        .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        .where(F.col("_rows") == size)
        .drop("_rows")
    )


def sliding_count_window(
    numbered: DataFrame, keys: Sequence[str], n: str, size: int, slide: int, value: str, seq: str
) -> DataFrame:
    """At every ``slide``-th row of a key, aggregate its last ``size`` rows (fewer at the start).

    Each row is sent to the emissions it belongs to (an explode of at most ``size`` targets),
    then a plain grouped aggregate sums them, so no frame ever spans a hot key.
    """
    targets = F.filter(
        F.sequence(F.col(n), F.col(n) + F.lit(size - 1)), lambda m: (m % F.lit(slide)) == 0
    )
    spread = numbered.select(*keys, F.col(n), F.col(value), F.col(seq), F.explode(targets).alias("_m"))
    return (
        spread.groupBy(*keys, "_m")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(value).alias("vc_sum"),
            F.max(F.when(F.col(n) == F.col("_m"), F.col(seq))).alias("last_seq"),
        )
        .where(F.col("last_seq").isNotNull())
        .withColumnRenamed("_m", "n")
    )


def early_firing_counts(df: DataFrame, keys: Sequence[str], ts: str, value: str, size: int) -> DataFrame:
    """Cumulative count and sum at every whole second of a window, final at window end.

    For a key and window with rows, ticks run from one second after the earliest row up to the
    window end; each tick reports the rows with ``ts < tick``. Counts per second offset are
    gathered with one grouped aggregate and the ticks are generated from them, so no row list
    is held.
    """
    start = tumbling_start(F.col(ts), size)
    offsets = list(range(size))
    per = df.withColumn("window_start", start).groupBy(*keys, "window_start").agg(
        F.min(ts).alias("_e"),
        *[F.count(F.when(F.col(ts) - F.col("window_start") == k, 1)).alias(f"_c{k}") for k in offsets],
        *[F.sum(F.when(F.col(ts) - F.col("window_start") == k, F.col(value))).alias(f"_s{k}") for k in offsets],
    )
    per = per.withColumn("window_end", F.col("window_start") + F.lit(size))
    ticks = per.withColumn("tick", F.explode(F.sequence(F.col("_e") + 1, F.col("window_end"))))
    # rows at offset k have ts = start + k, so they count for ticks > start + k
    readings = sum(F.when(F.col("tick") > F.col("window_start") + k, F.col(f"_c{k}")).otherwise(0) for k in offsets)
    vc_sum = sum(
        F.when(F.col("tick") > F.col("window_start") + k, F.coalesce(F.col(f"_s{k}"), F.lit(0))).otherwise(0)
        for k in offsets
    )
    return ticks.select(
        *keys,
        "window_start",
        "window_end",
        "tick",
        readings.cast("bigint").alias("readings"),
        vc_sum.cast("bigint").alias("vc_sum"),
        (F.col("tick") == F.col("window_end")).alias("is_final"),
    )
