"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is a leaf. The leaves of a group form a tree, and the roots of the groups' trees
form another one, whose root stands for the whole dataset. A row can later be checked with
its proof alone, without the other rows.

Each level is built by self-joins with the places of a node's siblings. The first node of a
run of siblings then emits their parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored

_STEP = "array<struct<before: binary, after: binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' lowercase hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*parts))), 256))


def leaf(*fields: str | Column) -> Column:
    """SHA-256 of a row: ``-`` for each field that is NULL, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    texts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*texts), 256))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's ``place`` within its group, from 0, and the group's ``size``.

    Rows are dealt out by ranges, so that a large group is spread over many tasks. Rows that
    are equal in ``group`` and ``order`` stay together.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    spread = stored(spread.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    # One row for each group and task that holds some of it.
    runs = spread.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    runs = runs.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return spread.join(runs, [group, "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _with_siblings(nodes: DataFrame, fan: int) -> DataFrame:
    """Add the joined digests of the siblings ``before`` and ``after`` each node."""
    slot = F.col("place") % fan
    found = nodes
    for i in range(1, fan):
        # The node whose i-th sibling, counted in a circle, is this one.
        asks = F.col("place").bitwiseXOR(F.lit(1)) if fan == 2 else F.col("place") - slot + (slot - i + fan) % fan
        found = found.join(nodes.select("tree", asks.alias("place"), F.col("node").alias(f"next_{i}")), ["tree", "place"], "left")
    slot_of = lambda i: (slot + i) % fan
    # In order of their slots, those behind the node come first when the circle wraps around.
    before = [F.when(slot_of(i) < slot, F.col(f"next_{i}")) for i in range(1, fan)]
    after = [F.when(slot_of(i) > slot, F.col(f"next_{i}")) for i in range(1, fan)]
    join = lambda parts: F.concat(*(F.coalesce(p, F.lit(b"")) for p in parts))
    return found.select(*nodes.columns, join(before).alias("before"), join(after).alias("after"))


def trees(leaves: DataFrame, fan: int = 2) -> tuple[DataFrame, DataFrame]:
    """Build a tree over each group's stored nodes ``(tree, place, size, node)``.

    Returns ``(tree, root)``, and ``(tree, place, path)`` for every leaf. A path has the
    siblings at each level from the leaf up.
    """
    level, levels = leaves.select("tree", "place", "size", "node"), []
    largest = level.agg(F.max("size")).first()[0] or 1
    roots = [level.where("size = 1").select("tree", F.col("node").alias("root"))]
    while largest > 1:
        parent = F.when(F.col("place") % fan == 0, digest(F.col("before"), F.col("node"), F.col("after")))
        levels.append(stored(_with_siblings(level.where("size > 1"), fan).withColumn("parent", parent)))
        up = [F.floor(F.col("place") / fan).alias("place"), F.ceil(F.col("size") / fan).alias("size")]
        level = levels[-1].where("parent is not null").select("tree", *up, F.col("parent").alias("node"))
        roots.append(level.where("size = 1").select("tree", F.col("node").alias("root")))
        largest = -(-largest // fan)
    none = F.array().cast(_STEP)
    paths = leaves.where("size = 1").select("tree", "place", none.alias("path"))
    above = None
    for level in reversed(levels):
        step = F.array(F.struct("before", "after"))
        nodes = level.select("tree", "place", F.floor(F.col("place") / fan).alias("up"), step.alias("step"))
        if above is not None:
            nodes = nodes.join(above.withColumnRenamed("place", "up"), ["tree", "up"], "left")
            step = F.concat("step", F.coalesce("path", none))
        above = nodes.select("tree", "place", (F.col("step") if above is None else step).alias("path"))
    return reduce(DataFrame.union, roots), paths if above is None else paths.union(above)


def manifest(rows: DataFrame, group: str, order: str, leaf_column: str, fan: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """The place of every row in the dataset's tree.

    Within each value of ``group``, leaves stand in ascending ``order``; groups stand in the
    order of their values as text, NULL first. Every ``fan`` consecutive nodes become the
    digest of theirs, the last ones even if they are fewer, until one is left.

    Returns, for each row, ``order``, the ``keep`` columns, and as binary digests ``leaf``,
    ``subroot`` of its group and ``root`` of the dataset, and the ``path`` of siblings
    that leads from the leaf to the root. NULL order values come first; rows with equal ones
    stand in the order of their leaves. Repeated rows are a leaf each. Without rows, there
    is no root, and the result is empty.
    """
    group_key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    chosen = {"kept_order": F.col(order), **{f"kept_{i}": F.col(c) for i, c in enumerate(keep)}}
    leaves = rows.select(group_key.alias("tree"), F.col(leaf_column).alias("node"), *(c.alias(n) for n, c in chosen.items()))
    # A number for each row keeps even rows that repeat very often apart, and so spread.
    leaves = stored(leaves.withColumn("row", F.monotonically_increasing_id()))
    leaves = stored(numbered(leaves, "tree", "kept_order", "node", "row"))
    subroots, paths = trees(leaves, fan)
    top = numbered(subroots.select(F.lit("").alias("all"), F.col("tree").alias("group"), "root"), "all", "group")
    top = stored(top.select(F.col("all").alias("tree"), "place", "size", F.col("root").alias("node"), "group"))
    root, top_paths = trees(top, fan)
    groups = top.join(top_paths.withColumnRenamed("path", "top_path"), ["tree", "place"]).join(root, "tree")
    groups = groups.select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "top_path")
    found = leaves.join(paths, ["tree", "place"]).join(groups, "tree")
    names = [F.col(n).alias(c) for n, c in zip(chosen, (order, *keep), strict=True)]
    return found.select(*names, F.col("node").alias("leaf"), "subroot", "root", F.concat("path", "top_path").alias("path"))


def folded(leaf_column: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and its path lead to. It is the dataset's if the row is unchanged."""
    start = F.col(leaf_column) if isinstance(leaf_column, str) else leaf_column
    return F.aggregate(path, start, lambda node, step: digest(step["before"], node, step["after"]))


def proof(path: str | Column = "path") -> Column:
    """One digest of all siblings of a path, from the leaf up and from left to right."""
    siblings = F.transform(path, lambda step: F.lower(F.hex(F.concat(step["before"], step["after"]))))
    return F.unhex(F.sha2(F.array_join(siblings, ""), 256))
