"""Near-duplicate vectors by randomly rotated binary codes.

The signs of a randomly rotated vector are its code. With a stored correction factor, the
code gives an unbiased estimate of inner products and a bound on its error; only pairs that
may reach the threshold by that bound are computed exactly. Candidates share a run of
bits in one of several tables, so that the number of comparisons stays far below that of
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.ann import matrix, usable
from sensorlake.llm.graph import components
from sensorlake.llm.tables import stored
from sensorlake.session import ship_package

BLOCK = 1024
"""Vectors compared with each other, or with as many others, in one piece."""

DEVIATIONS = 5.0
"""How far an estimate may be off, in units of its error; more happens once in a million."""


@lru_cache(2)
def rotations(size: int, count: int) -> np.ndarray:
    """Random rotations side by side, the same in every task."""
    random = np.random.default_rng(11)
    return np.hstack([np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(count)])


def _coded(batches: Iterator[pa.RecordBatch], size: int, tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Each vector in each table: the table's bits, the code and its correction."""
    turned = rotations(size, ceil(tables * bits / size))
    for batch in (b.slice(i, 4096) for b in batches for i in range(0, len(b), 4096)):
        x = matrix(batch.column("vector"))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        x = x @ turned
        correction = np.abs(x[:, :size]).sum(1) / size**0.5
        keys = (x[:, : tables * bits] > 0).reshape(len(x), tables, bits) @ (1 << np.arange(bits))
        code = pa.FixedSizeListArray.from_arrays(pa.array(keys.astype(np.int32).ravel()), tables).cast(pa.list_(pa.int32()))
        for table in range(tables):
            yield pa.record_batch(
                [pa.array(np.full(len(x), table, np.int32)), pa.array(keys[:, table].astype(np.int32)), *batch.columns, code, pa.array(correction)],
                ["table", "bits", *batch.schema.names, "code", "correction"],
            )


def _linked(batch: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of a block that reach the threshold and meet here for the first time."""
    one, two = batch.column("one")[0].as_py(), batch.column("two")[0].as_py()
    part = batch.column("part").to_numpy()
    a, b = np.flatnonzero(part == one), np.flatnonzero(part == two)
    x = matrix(batch.column("vector").combine_chunks())
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    size = x.shape[1]
    turned = x @ rotations(size, 1)[:, :size]
    f = batch.column("correction").to_numpy()
    estimate = (np.where(turned[a] > 0, 1, -1) @ turned[b].T) / size**0.5 / f[a][:, None]
    error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - f[a] ** 2) / f[a] ** 2 / max(1, size - 1))
    i, j = np.nonzero(estimate + error[:, None] >= threshold - 1e-9)
    i, j = a[i], b[j]
    if one == two:
        i, j = i[i < j], j[i < j]
    near = np.einsum("nd,nd->n", x[i], x[j]) >= threshold
    i, j = i[near], j[near]
    table = batch.column("table")[0].as_py()
    codes = batch.column("code").combine_chunks().flatten().to_numpy().reshape(len(batch), -1)[:, :table]
    new = ~(codes[i] == codes[j]).any(1)
    return i[new], j[new]


def _links(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """For each node of a block that has links there: their number, and one node that all
    linked with it, directly or not, have in common."""
    place = ["table", "bits", "one", "two"]
    rest: pa.Table | None = None

    def blocks(rows: pa.Table, last: bool) -> Iterator[pa.Table | None]:
        keys = np.stack([rows.column(c).to_numpy() for c in place])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(rows)]
        for at, to in zip(cuts[:-1], cuts[1:], strict=True):
            if to < len(rows) or last:
                yield rows.slice(at, to - at)
        yield None if last else rows.slice(cuts[-2])

    def results(block: pa.Table) -> pa.RecordBatch:
        i, j = _linked(block, threshold) if len(block) > 1 else ([], [])
        weight, node = block.column("weight").to_numpy(), block.column("node").to_numpy()
        count, label = np.zeros(len(block), np.int64), np.arange(len(block))
        np.add.at(count, i, weight[j])
        np.add.at(count, j, weight[i])
        while len(i) and (label[i] != label[j]).any():
            least = np.minimum(label[i], label[j])
            np.minimum.at(label, i, least)
            np.minimum.at(label, j, least)
        some = count > 0
        return pa.record_batch([pa.array(node[some]), pa.array(count[some]), pa.array(node[label[some]])], ["a", "n", "b"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        if len(rows):
            *whole, rest = blocks(rows, False)
            yield from map(results, whole)
    if rest is not None and len(rest):
        yield from (results(x) for x in blocks(rest, True) if x is not None)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``threshold``.

    Takes ``(id, vector)`` and returns for each row ``(id, n_links, component_id, kept)``: the
    number of others linked directly, the smallest id of those linked directly or through
    others, itself included, and whether that is its own. ``recall`` is the probability with
    which a pair just at the threshold is found; nearer pairs are missed far more rarely.

    Equal vectors are one node with a weight, and always linked. Vectors that are NULL, zero
    or hold NULL or non-finite components link with nothing. Others must have one length.
    Rows with equal vectors count as others even if they repeat an id; a NULL id stays so.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("id").cast("long").alias("id"), "vector", F.when(F.expr(usable("vector")), F.xxhash64("vector")).alias("node"))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.count("*").alias("weight"), F.min("id").alias("least"), F.first("vector").alias("vector")))
    about = nodes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    bits = max(4, round(log2(max(2, about.n / 64))))
    tables = ceil(log(1 - recall) / log(1 - (1 - acos(threshold) / pi) ** bits))
    kind = nodes.schema["vector"].dataType.simpleString()
    coded = nodes.select("node", "weight", "vector").mapInArrow(
        partial(_coded, size=about.size or 1, tables=tables, bits=bits),
        f"table int, bits int, node long, weight long, vector {kind}, code array<int>, correction double",
    )
    place = ["table", "bits"]
    large = stored(coded.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts")).where("parts > 1"))
    coded = coded.join(large, place, "left").fillna(1, ["parts"])
    coded = coded.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    coded = coded.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    coded = coded.withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")}).drop("parts", "other")
    block = [*place, "one", "two"]
    links = coded.repartition(*block).sortWithinPartitions(*block)
    links = stored(links.mapInArrow(partial(_links, threshold=threshold), "a long, n long, b long"))

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = nodes.select("node", "weight", "least").join(components(links), "node", "left").join(counts, "node", "left")
    groups = stored(groups.select("node", "least", F.coalesce("component", "node").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select("node", "n_links", "component_id")
    found = rows.select("id", "node").join(groups, "node", "left")
    group = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), group.eqNullSafe(F.col("id")).alias("kept"))
