"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    across = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return across.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(links: DataFrame, store: Workspace, name: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``) that is not
    itself the smallest of its component; ``component`` is that smallest node.

    Every step is a join and an aggregation over the remaining links and is
    stored; their number grows with the logarithm of the longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, step = store.store(links, f"{name}_0"), None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        links = store.store(_small_star(_large_star(links)), f"{name}_{step}")
        store.discard(f"{name}_{step - 1}")
