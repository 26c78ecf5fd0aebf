"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import shared_root


def _starred(links: DataFrame) -> DataFrame:
    """For links ``(node, other)``, each ``other`` linked with the node's least neighbour instead."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of the links ``(a, b)``; the component is its least node.

    Nodes may have any type that can be ordered. Each round hangs the larger neighbours of a
    node below its least one, then does the same with the smaller neighbours. This keeps
    components whole, never adds links, and needs few rounds even for long chains. Rounds are
    checkpointed, so a lost executor repeats one of them at most.
    """
    shared_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _starred(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _starred(large)
        small = small.select("node", F.col("least").alias("other")).unionByName(
            small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        )
        new = small.distinct().checkpoint()
        # Done once every link leads from a node to the least one of its component.
        roots = new.select(F.col("other").alias("node")).distinct()
        done = new.join(roots, "node", "left_semi").isEmpty() and new.groupBy("node").count().where("count > 1").isEmpty()
        links = new
        if done:
            return links.select("node", F.col("other").alias("component")).unionByName(
                roots.select("node", F.col("node").alias("component"))
            )
