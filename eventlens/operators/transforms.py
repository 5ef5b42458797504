"""Stateless row operators: projection, filtering, flattening, labels, routing and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.labels import level_labels
from eventlens.functions.text import tokens


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str] = ("seq",), word: str = "word", pos: str = "pos") -> DataFrame:
    """One row per token of ``text_col`` with its 0-based position."""
    return df.select(*keep, F.posexplode(tokens(F.col(text_col))).alias(pos, word))


def flatten(df: DataFrame, array_col: str, keep: Sequence[str], out: str, pos: str | None = None) -> DataFrame:
    """One row per array element, optionally with its 0-based index."""
    if pos:
        return df.select(*keep, F.posexplode(F.col(array_col)).alias(pos, out))
    return df.select(*keep, F.explode(F.col(array_col)).alias(out))


def with_level_labels(df: DataFrame, vc: str = "vc", out: str = "labels") -> DataFrame:
    return df.withColumn(out, level_labels(F.col(vc)))


def select_label(df: DataFrame, label: str, labels: str = "labels") -> DataFrame:
    """Rows carrying ``label``."""
    return df.where(F.array_contains(F.col(labels), label))


def route(df: DataFrame, routes: Mapping[str, Column], default: str, out: str = "route") -> DataFrame:
    """Tag every row with the first route whose condition holds, else ``default``."""
    expr = None
    for name, cond in routes.items():
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = F.lit(default) if expr is None else expr.otherwise(default)
    return df.withColumn(out, expr)


def key_by(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """All rows of a key in one partition (a hash exchange on the key)."""
    cols = [F.col(k) for k in keys]
    return df.repartition(num_partitions, *cols) if num_partitions else df.repartition(*cols)


def rebalance(df: DataFrame, num_partitions: int, seed: int, by: str = "seq") -> DataFrame:
    """Spread rows evenly over ``num_partitions`` by a seeded hash of a unique column.

    Placement depends only on the row's ``by`` value, the seed and the partition count, so it
    repeats exactly and ignores key skew.
    """
    return df.repartition(num_partitions, F.xxhash64(F.col(by), F.lit(seed)))


def connect_map(a: DataFrame, fa: Sequence[Column], b: DataFrame, fb: Sequence[Column]) -> DataFrame:
    """Map two differently shaped inputs onto one shape and union them; nothing is matched."""
    return a.select(*fa).unionByName(b.select(*fb))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union keeping duplicates; columns are matched by name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def map_udf(fn: Callable[[pd.DataFrame], pd.DataFrame], return_schema: str) -> Callable[..., Column]:
    """Wrap a reusable one-to-one function as an Arrow-batched pandas UDF returning a struct.

    ``fn`` receives the argument columns as one pandas DataFrame (columns ``c0``, ``c1``, ...) and
    returns a DataFrame with the fields of ``return_schema``, one row per input row. Prefer column
    expressions; use this only for logic no expression covers.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(return_schema)
    def apply(*cols: pd.Series) -> pd.DataFrame:
        frame = pd.concat([c.rename(f"c{i}") for i, c in enumerate(cols)], axis=1)
        return fn(frame)

    return apply


def map_with_setup(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, dict], pd.DataFrame],
    schema: str,
    setup: Callable[[dict], None] | None = None,
    cleanup: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Apply ``fn`` to Arrow batches with per-task set-up and clean-up.

    ``setup(ctx)`` runs once per task before its first batch and ``cleanup(ctx)`` after its last
    one, also when the task fails. ``ctx`` holds ``task`` (the partition and attempt of the task)
    and whatever ``setup`` stores in it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        tc = TaskContext.get()
        ctx = {"task": f"partition-{tc.partitionId()}-attempt-{tc.attemptNumber()}" if tc else "driver"}
        if setup:
            setup(ctx)
        try:
            for batch in batches:
                yield fn(batch, ctx)
        finally:
            if cleanup:
                cleanup(ctx)

    return df.mapInPandas(run, schema)
