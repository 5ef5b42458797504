"""Running aggregates: one output row per input row, in arrival order.

Keyed running aggregates keep every field of the key's first row and change only the
aggregated field (``running_sum``, ``running_min``, ``running_max``); ``running_min_by`` returns
the whole winning row; ``running_reduce`` folds with the current row's time. Global running
values (page views so far, distinct visitors so far) use the same bucketed scan without a key,
so no single task ever holds the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import ordered_scan


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str] | str,
    order: Sequence[str] | str,
    value: str,
    kind: str,
    out: str,
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """``kind`` (sum, min, max, count) of ``value`` over this and earlier rows of the key.

    Columns in ``keep_first`` are replaced by their value on the key's first row.
    """
    running: dict[str, tuple[str, Column]] = {out: (kind, F.col(value))}
    for c in keep_first:
        running[f"_first_{c}"] = ("first", F.col(c))
    scanned = ordered_scan(df, _names(keys), _names(order), running=running)
    for c in keep_first:
        scanned = scanned.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return scanned


def running_sum(df, keys, order, value, out, keep_first=()):
    return running_aggregate(df, keys, order, value, "sum", out, keep_first)


def running_min(df, keys, order, value, out, keep_first=()):
    return running_aggregate(df, keys, order, value, "min", out, keep_first)


def running_max(df, keys, order, value, out, keep_first=()):
    return running_aggregate(df, keys, order, value, "max", out, keep_first)


def running_count(df: DataFrame, keys, order, out: str = "count") -> DataFrame:
    """Number of rows of the key so far, this row included."""
    return ordered_scan(df, _names(keys), _names(order), running={out: ("count", F.lit(1))})


def running_min_by(df: DataFrame, keys, order, value: str, carry: Sequence[str], prefix: str = "min_") -> DataFrame:
    """The earlier-or-current row with the least ``value``; on ties the earliest row wins.

    Adds ``prefix + c`` for ``value``, the order columns and every column in ``carry``.
    """
    order = _names(order)
    fields = [value, *order, *[c for c in carry if c not in order and c != value]]
    winner = F.struct(*[F.col(c).alias(c) for c in fields])
    scanned = ordered_scan(df, _names(keys), order, running={"_winner": ("min", winner)})
    return scanned.select(
        *df.columns, *[F.col("_winner")[c].alias(prefix + c) for c in fields]
    )


def running_reduce_sum(df: DataFrame, keys, order, value: str, out: str) -> DataFrame:
    """Left fold summing ``value``; every other field is the current row's (the first row passes through)."""
    return running_sum(df, keys, order, value, out)


def global_running_count(df: DataFrame, order, out: str) -> DataFrame:
    """Rows so far over the whole input, in ``order`` (1, 2, 3, ...)."""
    return ordered_scan(df, [], _names(order), running={out: ("count", F.lit(1))})


def running_distinct_count(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Distinct ``value``s among this and all earlier rows, one output per row.

    A value counts from its first occurrence: the first ``order`` of each value is found with a
    partial aggregate (hot values collapse map-side), and the running count of first
    occurrences is a global ordered scan over both row sets, so no key or join is skewed.
    """
    firsts = df.groupBy(value).agg(F.min(order).alias(order)).select(
        F.col(order), F.lit(1).alias("_first"), F.lit(None).cast(df.schema[value].dataType).alias(value), F.lit(False).alias("_row")
    )
    rows = df.select(F.col(order), F.lit(0).alias("_first"), F.col(value), F.lit(True).alias("_row"))
    both = rows.unionByName(firsts)
    # first occurrences sort before the row itself at an equal position
    scanned = ordered_scan(
        both.withColumn("_kind", F.when(F.col("_row"), 1).otherwise(0)),
        [],
        [order, "_kind"],
        running={out: ("sum", F.col("_first"))},
    )
    return scanned.where("_row").select(order, value, F.col(out).cast("bigint").alias(out))
