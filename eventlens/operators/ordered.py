"""Skew-safe ordered scans: running aggregates and previous/next row per key.

A running value per key ("sum of vc over this and all earlier readings of the gauge") is
naturally a window function partitioned by the key. With a hot key -- one gauge or user holding a
large share of all rows -- that puts the whole key into one task. ``ordered_scan`` instead cuts
every key into ranges of an ordering column (buckets), so a hot key is spread over many tasks:

1. each row gets the bucket of its ordering value: ranges cut at approximate quantiles of that
   column (so outlying values and dense stretches do not crowd rows into one bucket), or
   equal-width ranges when the caller passes explicit bounds;
2. a partial aggregate per (key, bucket) summarises each bucket (map-side combined, so hot keys
   collapse before the shuffle);
3. a window over that summary table gives, per bucket, the aggregate of all *earlier* buckets of
   the key and the last/first row of the neighbouring buckets;
4. a window partitioned by (key, bucket) runs the aggregate inside the bucket, and the rows are then
   joined to their bucket summary. The window leaves them partitioned and sorted as the join needs
   them, so the rows are shuffled once and sorted once.

Supported running aggregates are associative: ``sum``, ``count``, ``min``, ``max``, ``first``
(value at the earliest row) and ``last`` (value at the latest row). ``min``/``max`` also work on
structs, which gives arg-min style results (``min(struct(vc, seq, ts))``).

Without keys the scan is global (one running value over the whole table, e.g. a watermark);
the summary then has at most ``n_buckets`` rows and is broadcast.

Key columns must be non-null; the order columns must be non-null and, together with the keys,
should identify a row when ties matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

BUCKET = "_scan_bucket"
_KINDS = ("sum", "count", "min", "max", "first", "last")


def default_bucket_count(spark: SparkSession) -> int:
    """Four buckets per shuffle partition, at least 16."""
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        parts = 200
    return max(16, 4 * parts)


@dataclass(frozen=True)
class Cut:
    """How an ordering column is cut into buckets: sorted split points (a value goes to the
    bucket of the last split at or below it), equal ranges of ``width`` starting at ``lo``, or,
    with neither, a single bucket."""

    splits: tuple[float, ...] = ()
    lo: int = 0
    width: int | None = None

    def apply(self, df: DataFrame, column: str, out: str) -> DataFrame:
        if not self.splits and self.width is None:
            return df.withColumn(out, F.lit(0).cast("bigint"))
        if not self.splits:
            return df.withColumn(out, F.floor((F.col(column) - F.lit(self.lo)) / F.lit(self.width)).cast("bigint"))
        from pyspark.ml.feature import Bucketizer

        bucketizer = Bucketizer(
            splits=[float("-inf"), *self.splits, float("inf")], inputCol="_cut_in", outputCol="_cut_out"
        )
        staged = bucketizer.transform(df.withColumn("_cut_in", F.col(column).cast("double")))
        return staged.withColumn(out, F.col("_cut_out").cast("bigint")).drop("_cut_in", "_cut_out")


def cut_range(lo: int, hi: int, n_buckets: int) -> Cut:
    """Equal ranges cutting ``[lo, hi]`` into at most ``n_buckets`` buckets."""
    return Cut(lo=int(lo), width=max(1, -(-(int(hi) - int(lo) + 1) // n_buckets)))


def bucketing(df: DataFrame, column: str, n_buckets: int | None = None) -> Cut:
    """Cut ``column`` at approximate quantiles into about ``n_buckets`` buckets of similar size.

    One small job (a quantile sketch of one column); the result is at most ``n_buckets - 1``
    numbers. Equal values always share a bucket.
    """
    n = n_buckets or default_bucket_count(df.sparkSession)
    if n <= 1:
        return Cut()
    probabilities = [i / n for i in range(1, n)]
    points = df.approxQuantile(column, probabilities, 1.0 / (4 * n))
    splits = tuple(sorted({float(p) for p in points if p is not None}))
    return Cut(splits=splits) if splits else Cut()


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: Mapping[str, tuple[str, Column]] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    exclusive: bool = False,
    bucket_on: str | None = None,
    bucket: Cut | tuple[int, int] | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Add running aggregates and neighbour values per key, in ``order``.

    ``running`` maps an output name to ``(kind, expression)``; the value covers this row and all
    earlier rows of its key (only earlier rows when ``exclusive``). ``previous``/``following``
    map an output name to an expression evaluated on the row before/after (null at the edges).
    ``bucket_on`` is the numeric column the buckets are cut on; it defaults to the first order
    column and must not decrease along ``order``. ``bucket`` reuses a cut computed earlier
    (a ``Cut`` or ``(lo, width)``); by default the column is cut at approximate quantiles.
    """
    running = dict(running or {})
    previous = dict(previous or {})
    following = dict(following or {})
    keys = list(keys)
    order = list(order)
    for kind, _ in running.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {kind!r}")
    bucket_on = bucket_on or order[0]
    if bucket is None:
        cut = bucketing(df, bucket_on, n_buckets)
    elif isinstance(bucket, Cut):
        cut = bucket
    else:
        cut = Cut(lo=int(bucket[0]), width=int(bucket[1]))

    out_cols = df.columns
    base = cut.apply(df, bucket_on, BUCKET)
    if len(order) == 1:
        return _scan_single_order(base, out_cols, keys, order[0], running, previous, following, exclusive)
    ostruct = _order_struct(order)
    value_cols = []
    for i, (kind, expr) in enumerate(running.values()):
        if kind in ("first", "last"):
            expr = F.struct(ostruct.alias("o"), expr.alias("v"))
        value_cols.append(expr.alias(f"_rv{i}"))
    if previous:
        value_cols.append(F.struct(*[e.alias(n) for n, e in previous.items()]).alias("_pp"))
    if following:
        value_cols.append(F.struct(*[e.alias(n) for n, e in following.items()]).alias("_np"))
    if previous or following:
        value_cols.append(ostruct.alias("_os"))
    base = base.select("*", *value_cols)

    # 2. one summary row per (key, bucket)
    partial = []
    for i, (kind, _) in enumerate(running.values()):
        c = F.col(f"_rv{i}")
        fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "first": F.min, "last": F.max}[kind]
        partial.append(fn(c).alias(f"_rp{i}"))
    if previous:
        partial.append(F.max(F.struct(F.col("_os").alias("o"), F.col("_pp").alias("p"))).alias("_blast"))
    if following:
        partial.append(F.min(F.struct(F.col("_os").alias("o"), F.col("_np").alias("p"))).alias("_bfirst"))
    if not partial:
        raise ValueError("nothing to compute")
    summary = _summed_up(base, keys, partial)

    # 3. what all earlier buckets of the key contribute, and the neighbouring buckets' edge rows
    wk = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for i, (kind, _) in enumerate(running.values()):
        fn = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max, "first": F.min, "last": F.max}[kind]
        carried.append(fn(f"_rp{i}").over(before).alias(f"_rx{i}"))
    if previous:
        carried.append(F.lag("_blast").over(wk)["p"].alias("_bprev"))
    if following:
        carried.append(F.lead("_bfirst").over(wk)["p"].alias("_bnext"))
    summary = summary.select(*keys, BUCKET, *carried)

    # 4. run inside the bucket, then add what the bucket summary carries
    wb = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c) for c in order])
    frame = wb.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    inside = []
    for i, (kind, _) in enumerate(running.values()):
        fn = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "first": F.min, "last": F.max}[kind]
        inside.append(fn(f"_rv{i}").over(frame).alias(f"_ri{i}"))
    if previous:
        inside.append(F.lag("_pp").over(wb).alias("_iprev"))
    if following:
        inside.append(F.lead("_np").over(wb).alias("_inext"))
    joined = _with_summary(base.select(*_once(out_cols, keys), BUCKET, *inside), summary, keys)

    results = []
    for i, (name, (kind, _)) in enumerate(running.items()):
        value = _combine({"first": "min", "last": "max"}.get(kind, kind), F.col(f"_rx{i}"), F.col(f"_ri{i}"))
        results.append((value["v"] if kind in ("first", "last") else value).alias(name))
    if previous:
        results.extend(F.coalesce("_iprev", "_bprev")[n].alias(n) for n in previous)
    if following:
        results.extend(F.coalesce("_inext", "_bnext")[n].alias(n) for n in following)
    return joined.select(*[F.col(c) for c in out_cols], *results)


def _summed_up(base: DataFrame, keys: list[str], partial: list[Column]) -> DataFrame:
    """One row for each key and bucket.

    Spark sorts the rows to aggregate structs or strings. They are dealt to tasks by bucket before that, else each
    task sorts a whole input split.
    """
    summary = base.groupBy(*keys, BUCKET).agg(*partial)
    fixed_width = all(isinstance(f.dataType, NumericType | BooleanType) for f in summary.schema if f.name not in keys)
    return summary if fixed_width else base.repartition(*keys, BUCKET).groupBy(*keys, BUCKET).agg(*partial)


def _once(*names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(n for some in names for n in some))


def _with_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    if keys:
        return rows.join(summary, on=[*keys, BUCKET], how="inner")
    # at most n_buckets rows: a bounded broadcast
    return rows.join(F.broadcast(summary), on=[BUCKET], how="inner")


_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_CARRY = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, prior: Column, inside: Column) -> Column:
    if kind in ("sum", "count"):
        value = F.when(prior.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(prior, F.lit(0)) + F.coalesce(inside, F.lit(0))
        )
        return F.coalesce(value, F.lit(0)).cast("bigint") if kind == "count" else value
    return F.least(prior, inside) if kind == "min" else F.greatest(prior, inside)


def _scan_single_order(
    base: DataFrame,
    out_cols: list[str],
    keys: list[str],
    order: str,
    running: dict,
    previous: dict,
    following: dict,
    exclusive: bool,
) -> DataFrame:
    """``ordered_scan`` for a single order column.

    Edge rows and first/last values are carried with ``min_by``/``max_by`` per field instead of
    structs, so the bucket summary stays a hash aggregate whenever the fields are fixed-width.
    """
    o = F.col("_o")
    staged = [F.col(order).alias("_o")]
    staged += [expr.alias(f"_rv{i}") for i, (_, expr) in enumerate(running.values())]
    staged += [e.alias(f"_pp{j}") for j, e in enumerate(previous.values())]
    staged += [e.alias(f"_np{j}") for j, e in enumerate(following.values())]
    base = base.select("*", *staged)

    partial = []
    for i, (kind, _) in enumerate(running.values()):
        v = F.col(f"_rv{i}")
        if kind == "first":
            partial += [F.min_by(v, o).alias(f"_rp{i}"), F.min(o).alias(f"_rq{i}")]
        elif kind == "last":
            partial += [F.max_by(v, o).alias(f"_rp{i}"), F.max(o).alias(f"_rq{i}")]
        else:
            partial.append(_AGG[kind](v).alias(f"_rp{i}"))
    partial += [F.max_by(F.col(f"_pp{j}"), o).alias(f"_bl{j}") for j in range(len(previous))]
    partial += [F.min_by(F.col(f"_np{j}"), o).alias(f"_bf{j}") for j in range(len(following))]
    if not partial:
        raise ValueError("nothing to compute")
    summary = _summed_up(base, keys, partial)

    wk = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for i, (kind, _) in enumerate(running.values()):
        rp, rq = F.col(f"_rp{i}"), F.col(f"_rq{i}")
        if kind == "first":
            carried += [F.min_by(rp, rq).over(before).alias(f"_rx{i}"), F.min(rq).over(before).alias(f"_rxq{i}")]
        elif kind == "last":
            carried += [F.max_by(rp, rq).over(before).alias(f"_rx{i}"), F.max(rq).over(before).alias(f"_rxq{i}")]
        else:
            carried.append(_CARRY[kind](rp).over(before).alias(f"_rx{i}"))
    carried += [F.lag(f"_bl{j}").over(wk).alias(f"_bprev{j}") for j in range(len(previous))]
    carried += [F.lead(f"_bf{j}").over(wk).alias(f"_bnext{j}") for j in range(len(following))]
    summary = summary.select(*keys, BUCKET, *carried)

    wb = Window.partitionBy(*keys, BUCKET).orderBy(o)
    frame = wb.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    inside = []
    for i, (kind, _) in enumerate(running.values()):
        v = F.col(f"_rv{i}")
        if kind == "first":
            inside.append(F.min_by(v, o).over(frame).alias(f"_ri{i}"))
        elif kind == "last":
            inside += [F.max_by(v, o).over(frame).alias(f"_ri{i}"), F.count(o).over(frame).alias(f"_rn{i}")]
        else:
            inside.append(_AGG[kind](v).over(frame).alias(f"_ri{i}"))
    if previous:
        inside.append(F.lag(o).over(wb).isNull().alias("_opens"))
        inside += [F.lag(f"_pp{j}").over(wb).alias(f"_iprev{j}") for j in range(len(previous))]
    if following:
        inside.append(F.lead(o).over(wb).isNull().alias("_closes"))
        inside += [F.lead(f"_np{j}").over(wb).alias(f"_inext{j}") for j in range(len(following))]
    joined = _with_summary(base.select(*_once(out_cols, keys), BUCKET, *inside), summary, keys)

    results = []
    for i, (name, (kind, _)) in enumerate(running.items()):
        prior, within = F.col(f"_rx{i}"), F.col(f"_ri{i}")
        if kind == "first":
            value = F.when(F.col(f"_rxq{i}").isNotNull(), prior).otherwise(within)
        elif kind == "last":
            value = F.when(F.col(f"_rn{i}") > 0, within).otherwise(prior)
        else:
            value = _combine(kind, prior, within)
        results.append(value.alias(name))
    for j, name in enumerate(previous):
        results.append(F.when(F.col("_opens"), F.col(f"_bprev{j}")).otherwise(F.col(f"_iprev{j}")).alias(name))
    for j, name in enumerate(following):
        results.append(F.when(F.col("_closes"), F.col(f"_bnext{j}")).otherwise(F.col(f"_inext{j}")).alias(name))
    return joined.select(*[F.col(c) for c in out_cols], *results)
