"""The manifest against trees built row by row."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.manifest import folded, leaf, manifest, numbered, proof

SCHEMA = "id long, kind string, text string, tree string, row int"


@pytest.fixture(autouse=True)
def spread(spark):
    """Keep small tables in several partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fan: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each leaf its slot in a run of siblings at each level."""
    level, paths = [(x, [i]) for i, x in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + fan] for i in range(0, len(level), fan)]
        for run in runs:
            for slot, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append((slot, [x for x, _ in run]))
        level = [(sha(*(x for x, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], paths


def expected(rows: list[tuple], fan: int) -> list[tuple]:
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    kinds = defaultdict(list)
    for r in rows:
        kinds[r[1]].append((r[0] is not None, r[0] or 0, sha(*map(text, r[:3])), r))
    order = sorted(kinds, key=lambda k: (k is not None, (k or "").encode()))
    found = {k: tree([x[2] for x in sorted(kinds[k], key=lambda x: x[:3])], fan) for k in order}
    root, tops = tree([found[k][0] for k in order], fan)
    out = []
    for k, top in zip(order, tops, strict=True):
        for x, path in zip(sorted(kinds[k], key=lambda x: x[:3]), found[k][1], strict=True):
            siblings = [s for slot, run in path + top for i, s in enumerate(run) if i != slot]
            out.append((x[3][0], x[2], found[k][0], root, sha(*siblings)))
    return sorted(out, key=str)


@pytest.mark.parametrize("fan", [2, 3])
def test_manifest_equals_trees_built_row_by_row(spark, fan):
    rows = [(i, ["en", "uk", "de", "", None][i % 37 % 5], f"text {i} é", "x", i) for i in range(90)]
    rows += [(None, "en", "no id", None, None), (None, "en", None, None, None), (200, "fr", "", "x", 1)] + [(7, "uk", "again", "x", 2)] * 5
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6).withColumn("original", leaf("id", "kind", "text"))
    entries = manifest(docs, "kind", "id", "original", fan=fan)
    text = lambda c: F.lower(F.hex(c))
    found = entries.select("id", text("leaf"), text("subroot"), text("root"), text(proof())).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(rows, fan)


def test_only_changed_rows_lead_to_another_root(spark):
    docs = spark.range(40).withColumn("kind", F.lit("a")).withColumn("original", leaf("id", F.lit("x")))
    docs = docs.withColumn("now", leaf("id", F.when(F.col("id") % 5 == 0, "y").otherwise("x")))
    entries = manifest(docs, "kind", "id", "original", keep=("now",))
    found = entries.select("id", (folded("now") == F.col("root")).alias("same"), (folded("leaf") == F.col("root")).alias("kept")).collect()
    assert all(r.kept and r.same == (r.id % 5 != 0) for r in found) and len(found) == 40


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), (None, "ab"), ("-", "ab"), ("1:a", None)], "x string, y string")
    assert rows.select(leaf("x", "y").alias("d")).distinct().count() == 5


def test_small_datasets(spark):
    one = spark.createDataFrame([(1, None, "x", "t", 1)], SCHEMA).withColumn("original", leaf("id"))
    r = manifest(one, "kind", "id", "original").first()
    assert r.leaf == r.subroot == r.root and r.path == []
    assert manifest(one.limit(0), "kind", "id", "original").count() == 0


def test_places_are_without_gaps_in_order(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 < 7, "a").otherwise("b").alias("g"), (-F.col("id")).alias("v"))
    found = numbered(rows.repartition(7), "g", "v").collect()
    for g, size in (("a", 700), ("b", 300)):
        own = sorted((r for r in found if r.g == g), key=lambda r: r.v)
        assert [r.place for r in own] == list(range(size)) and {r.size for r in own} == {size}
