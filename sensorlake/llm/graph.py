"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored


def _rank(order: int, node: str) -> Column:
    return F.struct(F.xxhash64(F.lit(order), node), F.col(node).alias("id"))


def components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``(a, b)`` with one node of its component.

    Returns ``(node, component)`` for each node that has an edge to another one. Every
    round, each node joins the neighbour that comes first in a random order, and the
    edges between joined nodes are contracted. That halves even a long chain, and a star
    with any number of leaves is done after one or two rounds. Neighbours are reduced by a
    partial aggregate, so that no task gathers those of a busy node.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = partial(_rank, len(steps))
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("best"))
        step = step.select("node", F.least(F.col("best"), rank("node"))["id"].alias("into"))
        step = stored(step)
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("into").alias("a_into"))
        right = step.select(F.col("node").alias("b"), F.col("into").alias("b_into"))
        edges = edges.join(left, "a").join(right, "b").where("a_into <> b_into")
        edges = edges.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
        edges = stored(edges.distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop().withColumnRenamed("into", "component")
    while steps:
        later = found.select(F.col("node").alias("into"), F.col("component"))
        found = steps.pop().join(later, "into", "left")
        found = found.select("node", F.coalesce("component", "into").alias("component"))
    return found


def joined(found: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` after more edges ``(a, b)`` have been added to a graph."""
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = found.union(ends.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
    found = stored(found)
    a, b = (found.select(F.col("node").alias(x), F.col("component").alias(f"{x}_in")) for x in "ab")
    edges = edges.join(a, "a").join(b, "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b"))
    merged = components(edges).select(F.col("node").alias("component"), F.col("component").alias("into"))
    found = found.join(merged, "component", "left")
    return stored(found.select("node", F.coalesce("into", "component").alias("component")))
