"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def _downward(df: DataFrame) -> DataFrame:
    return df.where("hi > lo").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return _downward(both.where("other > node").join(least, "node")
                     .select(F.col("other").alias("hi"), F.col("least").alias("lo")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return _downward(moved.union(least.select("hi", F.col("least").alias("lo"))))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``edges`` has two long columns, in either direction; repeated edges and
    loops are ignored, and so are rows with a NULL end.  A component's own
    smallest node is not listed.  Alternating large and small stars pull each
    component into one star around its smallest node in a number of passes
    that grows with the logarithm of its width.
    """
    first, second = edges.columns
    current = stored(spark, _downward(edges.select(
        F.greatest(first, second).alias("hi"), F.least(first, second).alias("lo"))), "edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = state
        current = stored(spark, _small_star(_large_star(current)), "edges")
