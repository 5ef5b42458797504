"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace

FEWEST_TASKS = 6
EDGES_PER_TASK = 250_000


def connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach: ``(node, root)``.

    Nodes that are their own smallest are left out. Large-star and small-star steps alternate until
    the edges stay as they are: every node is tied to smaller and smaller neighbours, so the rounds
    grow with the logarithm of the graph's size. Each step is a grouped minimum and an equi-join, so a
    node with very many neighbours is combined before the shuffle and split by skew handling after it.
    """
    big, small = F.greatest("a", "b"), F.least("a", "b")
    now = work.store(edges.where(F.col("a") != F.col("b")).select(big.alias("a"), small.alias("b")).distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, tasks = state, FEWEST_TASKS + state[0] // EDGES_PER_TASK
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = work.store(large.where("a <> b").coalesce(tasks), "large-star")
        joined = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        tied = F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        small_star = joined.select(tied.alias("edge")).select("edge.a", "edge.b").where("a <> b")
        after = work.store(small_star.distinct().coalesce(tasks), "small-star")
        work.drop(large)
        work.drop(now)
        now = after
