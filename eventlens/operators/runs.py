"""Runs of neighbouring rows, found with one shuffle of the rows.

Keys are cut into ranges of their order, as in ``operators.ordered``, so that a hot key is spread over many
tasks. Each range is cut into pieces of runs where its rows are. Only a range's first and last piece can go on in
another range; those, at most two for each range, are joined in order, and all others are whole runs already.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.ordered import BUCKET, bucketing
from eventlens.session import materialize


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    joins: Callable[[Column, Column], Column],
    peak: Column,
    inner: Callable[[Column, Column], Column] | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """One row for each maximal run of a key's rows in which every row ``joins`` the one before it.

    ``joins(before, row)`` compares two neighbouring rows by their ``values``. The result has the keys and the
    values of the run's ``first``, ``second`` and ``last`` row and of the row ``after`` it as structs (null if
    there is none), its greatest ``peak``, and ``opening``: whether it is the key's first run. ``order`` must be
    without nulls and tell the rows of a key apart; its first column must be numeric.

    ``inner(first, second)`` may rule out runs early. It spares storing them, but runs at the edge of a range are
    returned all the same.
    """
    keys, place = list(keys), F.struct(*order)
    rows = bucketing(df, order[0], n_buckets).apply(df, order[0], BUCKET)
    rows = rows.select(*keys, BUCKET, place.alias("o"), F.struct(*[v.alias(n) for n, v in values.items()]).alias("v"), peak.alias("peak"))
    within = Window.partitionBy(*keys, BUCKET).orderBy("o")
    rows = rows.select("*", F.lag("v").over(within).alias("before"), F.lead("v").over(within).alias("after"))
    rows = rows.withColumn("goes_on", F.col("before").isNotNull() & F.coalesce(joins(F.col("before"), F.col("v")), F.lit(False)))
    rows = rows.withColumn("piece", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(within))
    pieces = rows.groupBy(*keys, BUCKET, "piece").agg(
        F.min_by("v", "o").alias("first"),
        F.min_by("v", F.when(F.col("goes_on"), F.col("o"))).alias("second"),
        F.max_by("v", "o").alias("last"),
        F.max_by("after", "o").alias("after"),
        F.max("peak").alias("peak"),
    )
    edge = (F.col("piece") == 1) | F.col("after").isNull()
    if inner is not None:
        pieces = pieces.where(edge | inner(F.col("first"), F.col("second")))
    pieces = materialize(pieces, "runs")

    along = Window.partitionBy(*keys).orderBy(BUCKET, "piece")  # at most two rows for each range
    edges = pieces.where(edge).select("*", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("next"))
    joined = (F.col("piece") == 1) & F.col("before").isNotNull() & F.coalesce(joins(F.col("before"), F.col("first")), F.lit(False))
    edges = edges.withColumn("joined", joined).withColumn("at", F.struct(BUCKET, "piece"))
    edges = edges.withColumn("run", F.sum(F.when(F.col("joined"), 0).otherwise(1)).over(along))
    second = F.when(F.col("joined"), F.col("first")).otherwise(F.col("second"))
    merged = edges.groupBy(*keys, "run").agg(
        F.min_by("first", "at").alias("first"),
        F.min_by(second, F.when(second.isNotNull(), F.col("at"))).alias("second"),
        F.max_by("last", "at").alias("last"),
        F.max_by(F.coalesce("after", "next"), "at").alias("after"),
        F.max("peak").alias("peak"),
    )
    found = ["first", "second", "last", "after", "peak"]
    whole = pieces.where(~edge).select(*keys, *found, F.lit(False).alias("opening"))
    return merged.select(*keys, *found, (F.col("run") == 1).alias("opening")).unionByName(whole)
