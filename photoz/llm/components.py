"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photoz.llm.storage import Tables


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least")).where("high <> low").distinct())


def connected_components(edges: DataFrame, tables: Tables, name: str) -> DataFrame:
    """Label every node of ``edges`` with the smallest node that it can reach.

    ``edges`` has two id columns in any order; self links and repeats are
    harmless and nulls are ignored.  Returns ``node, component``.  Hot nodes are
    safe: minima are combined before the shuffle, and adaptive execution splits
    the join of a node's many links with its one minimum.
    """
    a, b = edges.columns
    state = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    state, before, step = tables.save(state, f"{name}_0"), None, 0
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, step = now, step + 1
        state = tables.save(_small_star(_large_star(state)), f"{name}_{step}")
        tables.drop(f"{name}_{step - 1}")
    return state.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        state.select("low", "low").distinct())
