"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table projects the vectors on a few random Gaussian directions and cuts each projection
into slots; the slots of a vector are its bucket. A query visits buckets in the order of
the estimated probability that a near neighbour lies there, until these probabilities add
up to a limit. The candidates of all tables are compared exactly.

How near its neighbours are differs from query to query: some lie among many like them, others
alone. Each query takes its own estimate from a sample of the vectors. The limit is the one
that finds enough of the true neighbours of some queries, which are first compared with all vectors.

Buckets are visited in rounds, each with several times as many as all before. Only vectors
nearer than the worst one a query has so far leave a later round, so the number of partial
results per query grows with the logarithm of the number of buckets, not with the number itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, log2
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored
from sensorlake.session import ship_package

SAMPLE = 2048
"""Vectors from which each query estimates the nearness of its neighbours."""

TRIED = 256
"""Queries whose true neighbours show how many buckets must be visited."""

DRAWS = 1000
"""Buckets drawn to rank the one of a true neighbour among all."""

BLOCK = 4096
"""Vectors, and queries, that are compared in one piece at most."""

GROWTH = 4
"""Growth of the number of buckets that a query has visited, by round."""


def usable(column: str) -> str:
    """A condition for vectors without NULL or non-finite components that aren't all zero."""
    x = f"transform({column}, x -> cast(x as double))"
    return (
        f"{column} is not null and forall({x}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        f"and exists({x}, x -> x <> 0)"
    )


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class Tables:
    """The hash functions of all tables, for vectors of norm ``top`` at most."""

    def __init__(self, size: int, tables: int, functions: int, top: float, near: float = 0.0, width: float = 2.0) -> None:
        random = np.random.default_rng(7)
        self.lines = random.normal(size=(tables, size + 1, functions))
        self.shift = random.uniform(0, width, (tables, functions))
        self.top, self.near, self.width = top, near, width

    def project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Inner products become distances by one more component, which is 0 for queries."""
        if query:
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            last = np.zeros(len(vectors))
        else:
            vectors = vectors / self.top
            last = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(1)))
        return np.einsum("nd,tdf->tnf", np.column_stack((vectors, last)), self.lines)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector, by table."""
        return self.number(np.floor((self.project(vectors, False) + self.shift[:, None]) / self.width).astype(np.int64))

    @staticmethod
    def number(slots: np.ndarray) -> np.ndarray:
        return ((slots & 7) << (3 * np.arange(slots.shape[-1]))).sum(-1)

    def chances(self, vector: np.ndarray, near: float) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """For each table, the slots of each hash function and the chances of a neighbour to lie there.

        The projection of a neighbour at cosine c (after scaling) of a query with projection x is normal
        with mean c * x and variance 1 - c * c.
        """
        spread = NormalDist(0, max(1e-3, 1 - near**2) ** 0.5)
        for table, at in enumerate(self.project(vector[None], True)[:, 0]):
            found = []
            for i, x in enumerate(at):
                slots = np.arange(-4, 4) + int(np.floor((near * x + self.shift[table, i]) / self.width))
                edges = np.append(slots, slots[-1] + 1) * self.width - self.shift[table, i] - near * x
                found.append((slots & 7, np.diff([spread.cdf(e) for e in edges])))
            yield found

    def probes(self, vector: np.ndarray, target: float, near: float | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each table, the buckets to visit, likeliest first, and their chances."""
        for table, functions in enumerate(self.chances(vector, self.near if near is None else near)):
            numbers, chances = np.zeros(1, np.int64), np.ones(1)
            for i, (slots, inside) in enumerate(functions):
                numbers = (numbers[:, None] + (slots << (3 * i))).ravel()
                chances = (chances[:, None] * inside).ravel()
                # All cuts together lose half of what the target leaves over, at most.
                likely = np.argsort(-chances)
                needed = 1 - (1 - target) / 2 * (i + 1) / len(functions)
                likely = likely[: int(np.searchsorted(np.cumsum(chances[likely]), needed)) + 1]
                numbers, chances = numbers[likely], chances[likely]
            enough = int(np.searchsorted(np.cumsum(chances), target)) + 1
            yield table, numbers[:enough], chances[:enough]

    def needed(self, vector: np.ndarray, near: float, buckets: np.ndarray) -> np.ndarray:
        """The least target with which a query visits each bucket, one row of ``buckets`` for each table."""
        random, out = np.random.default_rng(7), []
        for functions, wanted in zip(self.chances(vector, near), buckets, strict=True):
            own, drawn = np.zeros(len(wanted)), np.zeros(DRAWS)
            for i, (slots, inside) in enumerate(functions):
                chance = np.log(np.maximum(inside, 1e-300))[np.argsort(slots)]
                own += chance[(wanted >> (3 * i)) & 7]
                drawn += chance[random.choice(slots, DRAWS, p=inside / inside.sum())]
            out.append((drawn >= own[:, None]).mean(1))
        return np.array(out)


class Nearness:
    """Estimates how near a query's ``k`` neighbours among ``n`` vectors are, from some of these."""

    def __init__(self, some: np.ndarray, top: float, k: int, n: int) -> None:
        # One more, since the query itself may be in the sample.
        self.some, self.place = some / top, min(len(some), max(2, ceil(k * len(some) / n) + 1))

    def __call__(self, queries: np.ndarray) -> np.ndarray:
        scores = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.some.T
        return np.clip(np.partition(scores, -self.place, axis=1)[:, -self.place], 0, 0.95)


def _index(batches: Iterator[pa.RecordBatch], tables: Tables) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table, buckets in enumerate(tables.buckets(matrix(batch.column("vector")))):
            yield pa.record_batch([pa.array(np.full(len(batch), table)), pa.array(buckets), *batch.columns], ["table", "bucket", *batch.schema.names])


def _visit(batches: Iterator[pa.RecordBatch], tables: Tables, target: float, nearness: Nearness) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = matrix(batch.column("vector"))
        for i, (vector, near) in enumerate(zip(vectors, nearness(vectors) if len(vectors) else [], strict=True)):
            places, buckets, chances = zip(*tables.probes(vector, target, near), strict=True)
            order = np.argsort(-np.concatenate(chances), kind="stable")
            turn = np.searchsorted(GROWTH ** np.arange(32), np.arange(1, len(order) + 1))
            found = [np.repeat(places, [len(b) for b in buckets])[order], np.concatenate(buckets)[order], turn]
            for at in range(0, len(order), BLOCK):
                part = [x[at : at + BLOCK] for x in found]
                rows = batch.take(pa.array(np.full(len(part[0]), i)))
                yield pa.record_batch([*map(pa.array, part), *rows.columns], ["table", "bucket", "round", *rows.schema.names])


def _compare(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of a block of vectors for each query of a block.

    Vectors that come after the query's ``(last_score, last_id)`` are left out.
    """
    out: list = [[], [], []]
    if len(queries) and len(vectors):
        ids = vectors.column("id").to_numpy()
        own = queries.column("id").to_numpy()
        x, q = (matrix(t.column("vector").combine_chunks()) for t in (vectors, queries))
        scores = q @ x.T
        scores[own[:, None] == ids] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(own), -np.inf)
        worst, worst_id = (queries.column(c).to_numpy() for c in ("last_score", "last_id"))
        last = np.maximum(last, worst)
        last -= 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))
        for i in np.flatnonzero(scores.max(axis=1) >= last):
            near = np.flatnonzero((scores[i] >= last[i]) & (ids != own[i]))
            exact = (x[near] * q[i]).sum(1)
            better = (exact > worst[i]) | ((exact == worst[i]) & (ids[near] < worst_id[i]))
            near, exact = near[better], exact[better]
            best = np.lexsort((ids[near], -exact))[:k]
            out[0].append(np.full(len(best), own[i]))
            out[1].append(ids[near][best])
            out[2].append(exact[best])
    kinds = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    return pa.table([pa.array(np.concatenate(x) if x else [], t) for x, (_, t) in zip(out, kinds, strict=True)], schema=pa.schema(kinds))


def _compare_all(batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _compare(queries, pa.Table.from_batches([batch]), k).to_batches()


def _target(queries: DataFrame, vectors: DataFrame, index: DataFrame, tables: Tables, nearness: Nearness, k: int, recall: float) -> float:
    """The target with which some queries find the share ``recall`` of their true neighbours."""
    tried = queries.dropDuplicates(["id"]).orderBy(F.xxhash64("id", F.lit(1))).limit(TRIED).toArrow()
    asked = tried.append_column("last_score", pa.array(np.full(len(tried), -np.inf))).append_column("last_id", pa.array(np.zeros(len(tried), np.int64)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = vectors.mapInArrow(partial(_compare_all, queries=asked, k=k), "query_id long, vec_id long, score double")
    true = true.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", F.col("vec_id").alias("id"))
    places = index.select("id", "table", "bucket").join(F.broadcast(true), "id").groupBy("query_id", "id")
    found = places.agg(*(F.max(F.when(F.col("table") == t, F.col("bucket"))).alias(f"in_{t}") for t in range(len(tables.shift)))).toPandas()
    if found.empty:
        return recall
    needed, vector = [], dict(zip(tried.column("id").to_pylist(), matrix(tried.column("vector").combine_chunks()), strict=True))
    for query, rows in found.groupby("query_id"):
        x = vector[query]
        needed.append(tables.needed(x, nearness(x[None])[0], rows.filter(like="in_").to_numpy().T).min(0))
    return float(np.quantile(np.concatenate(needed), recall))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 2,
    recall: float = 0.98,
    bucket: int = 1024,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``(id, vector)``. A vector isn't compared with a query of its own id.
    ``recall`` is the share of the true neighbours to find, as measured on some of the queries, in
    any of the ``tables``; ``bucket`` is the aimed size of buckets, from which the number of hash
    functions follows. Returns ``(query_id, rank, vec_id, score)``, nearest first and equal
    ones by id; the score is the exact inner product in double precision. Queries get fewer
    rows if there are fewer candidates. Vectors that are NULL, zero, or hold NULL or
    non-finite components are left out, as are rows without an id; all others must have one
    length. A repeated id counts once, with its best vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = (
        x.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")).where("id is not null").where(usable("vector"))
        for x in (vectors, queries)
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    about = vectors.agg(F.count("*").alias("n"), F.max(norm).alias("top"), F.max(F.size("vector")).alias("size")).first()
    if not about.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    some = matrix(vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks())
    nearness = Nearness(some, about.top, k, about.n)
    functions = max(1, round(log2(max(2, about.n / bucket))))
    hashes = Tables(about.size, tables, functions, about.top)

    kind = "id long, vector array<double>"
    place = ["table", "bucket"]
    index = stored(vectors.mapInArrow(partial(_index, tables=hashes), f"table long, bucket long, {kind}"))
    target = _target(queries, vectors, index, hashes, nearness, k, recall)
    visits = stored(queries.mapInArrow(partial(_visit, tables=hashes, target=target, nearness=nearness), f"table long, bucket long, round long, {kind}"))
    blocks = lambda name: F.ceil(F.count("*") / BLOCK).cast("int").alias(name)
    sizes = index.groupBy(*place).agg(blocks("parts"))
    sizes = stored(visits.groupBy(*place, "round").agg(blocks("turns")).join(sizes, place))
    found = spark.createDataFrame([], "query_id long, vec_id long, score double, rank int")
    for step in range((sizes.agg(F.max("round")).first()[0] or 0) + 1):
        found = stored(_round(index, visits.where(F.col("round") == step), sizes.where(F.col("round") == step), found, k))
    return found.select("query_id", "rank", "vec_id", "score")


def _round(index: DataFrame, visits: DataFrame, sizes: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` for each query after more visits."""
    last = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("last_score"), F.col("vec_id").alias("last_id"))
    visits = visits.drop("round").join(last, "id", "left").fillna({"last_score": float("-inf"), "last_id": 0})
    place = ["table", "bucket"]
    part, turn = (F.pmod(F.xxhash64("id"), n).cast("int").alias(name) for n, name in (("parts", "part"), ("turns", "turn")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    index = index.join(sizes, place).select(*place, part, every("turns").alias("turn"), "id", "vector")
    visits = visits.join(sizes, place).select(*place, every("parts").alias("part"), turn, "id", "vector", "last_score", "last_id")
    block = [*place, "part", "turn"]
    more = visits.groupBy(*block).cogroup(index.groupBy(*block)).applyInArrow(
        lambda q, x: _compare(q, x, k), "query_id long, vec_id long, score double"
    )
    found = found.drop("rank").union(more).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
