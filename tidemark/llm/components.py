"""Connected components of a graph of links, by alternating large-star and small-star
steps: every step re-links neighbours to the smallest one known, and the number of steps
grows with the logarithm of the longest chain. No group is ever gathered in one task: each
step is a minimum per node (combined before the shuffle) and a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a
    link and isn't itself the smallest. ``links``: columns ``a`` and ``b`` in any order;
    rows with a null and links of a node to itself are ignored."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges, before = scratch.keep(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = state
        both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        up = edges.join(least, edges.lo == least.node).select("hi", F.least("lo", "least").alias("lo")).distinct()
        floor = up.groupBy("hi").agg(F.min("lo").alias("floor"))
        down = up.join(floor.withColumnRenamed("hi", "top"), F.col("hi") == F.col("top")).where("lo <> floor")
        edges = scratch.keep(
            floor.union(down.select("lo", "floor")).toDF("hi", "lo").distinct(), "stars"
        )
