"""Mergeable distinct-count sketches (HyperLogLog).

Sketches are built per group with ``hll_sketch_agg`` (a partial aggregate, so hot keys collapse
map-side) and can be merged with ``hll_union_agg``: the estimate over a union of inputs is
formed from the sketches kept per input, and no user id list is ever held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: relative standard error about 0.8%
LG_CONFIG_K = 14


def sketch(value: Column, lg_k: int = LG_CONFIG_K) -> Column:
    return F.hll_sketch_agg(value, lg_k)


def merge(sketches: Column) -> Column:
    return F.hll_union_agg(sketches, True)


def estimate(sketch_col: Column) -> Column:
    return F.hll_sketch_estimate(sketch_col).cast("double")


def sketches_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "sketch") -> DataFrame:
    return df.groupBy(*keys).agg(sketch(F.col(value)).alias(out))


def merged_estimate(sketch_df: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", out: str = "estimate") -> DataFrame:
    """Merge per-input sketches (grouped by ``keys``, or all of them) and estimate."""
    merged = sketch_df.groupBy(*keys).agg(merge(F.col(sketch_col)).alias("_merged"))
    return merged.select(*keys, estimate(F.col("_merged")).alias(out))
