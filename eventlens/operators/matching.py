"""Two-input matching.

``match_once`` is a symmetric hash join in which a match consumes both rows: per key, rows of
both sides are walked in order; a row matches the other side's waiting row if there is one,
otherwise it becomes its side's waiting row, replacing any earlier one. Nothing expires.

In a key's ordered sequence a new group starts wherever a row has the same side as the row
before it; inside a group sides alternate and every even-numbered row matches its predecessor.
Keys are cut into ranges of their order. Inside a range only the rows before its first group start
depend on what came earlier, and only on whether the range's first row has a match. So a range is
summed up in one row, these rows are chained per key, and the rows themselves are shuffled once: no
key, however hot, is collected into one task and no pairs are enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ordered import BUCKET, bucketing

SIDE = "_side"


def annotate_match_once(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], bucket_on: str | None = None
) -> DataFrame:
    """Annotate a tagged union of both sides (``_side`` 0 or 1).

    Adds ``matched`` (this row matches the previous one, whose ``carry`` columns come back as
    ``prev_<c>``), ``consumed`` (matched now or by the next row) and ``reason`` for rows never
    consumed: ``replaced`` when a later row of the same side replaced it, else ``waiting``.
    """
    keys, bucket_on = list(keys), bucket_on or order[0]
    rows = bucketing(events, bucket_on).apply(events, bucket_on, BUCKET)
    # never null, so that Spark adds no null filter before one of the two shuffles below and makes only one of them
    rows = rows.withColumn(BUCKET, F.coalesce(BUCKET, F.lit(0)))
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    row = F.struct(F.col(SIDE).alias("side"), *[F.col(c).alias(f"prev_{c}") for c in carry])
    rows = rows.select(
        "*", F.row_number().over(within).alias("_i"), F.lag(row).over(within).alias("_before"),
        F.lead(SIDE).over(within).alias("_next"),
    )
    rows = rows.withColumn("_start", F.max(F.when(F.col("_before.side") == F.col(SIDE), F.col("_i"))).over(within))

    ranges = rows.groupBy(*keys, BUCKET).agg(
        F.min_by(SIDE, "_i").alias("first"), F.max_by(row, "_i").alias("last"), F.max("_i").alias("n"), F.max("_start").alias("start")
    )
    along = Window.partitionBy(*keys).orderBy(BUCKET)
    ranges = ranges.select(
        *keys, BUCKET, "first", F.lag("last").over(along).alias("_earlier"), F.lead("first").over(along).alias("_later"),
        F.lag(F.col("n") - F.col("start")).over(along).alias("since_start"),
        F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("rows_before"),
    )
    # 1 if the first row has a match: known after a range with a group start, else it follows from the rows since then
    known = F.when(F.col("_earlier").isNull() | (F.col("_earlier.side") == F.col("first")), 0).otherwise((F.col("since_start") + 1) % 2)
    base = F.last((known + F.col("rows_before")) % 2, ignorenulls=True).over(along)
    ranges = ranges.select(*keys, BUCKET, "_earlier", "_later", ((base + F.col("rows_before")) % 2).alias("_served"))

    joined = rows.join(ranges, [*keys, BUCKET])
    matched = F.coalesce(F.col("_i") - F.col("_start"), F.col("_i") - 1 + F.col("_served")) % 2 == 1
    before, following = F.coalesce("_before", "_earlier"), F.coalesce("_next", "_later")
    consumed = matched | F.coalesce(following != F.col(SIDE), F.lit(False))
    reason = F.when(consumed, F.lit(None)).when(following.isNull(), "waiting").otherwise("replaced")
    return joined.select(
        *events.columns,
        *[before[f"prev_{c}"].alias(f"prev_{c}") for c in carry],
        matched.alias("matched"),
        consumed.alias("consumed"),
        reason.alias("reason"),
    )


def tag_sides(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union two inputs projected on the same columns, side 0 for ``left`` and 1 for ``right``."""
    return left.select(*columns, F.lit(0).alias(SIDE)).unionByName(right.select(*columns, F.lit(1).alias(SIDE)))


def inner_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every left row with every right row of the same key (an ordinary equi-join)."""
    return left.join(right, on=list(keys), how="inner")
