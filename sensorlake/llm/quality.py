"""Quality scores by voting of the nearest labelled texts in a latent space.

Texts become weighted counts of hashed pairs of neighbouring bytes, which tell prose from
lists, shouting and mangled characters in any language, and of words that repeat the one
before. Latent semantic analysis
of a bounded sample of labelled texts reduces these to a few dimensions. The labelled
vectors are small enough to broadcast; every document is compared with all of them, in
blocks, and the nearest ones vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sensorlake.llm.text import CHUNK, buffers, slices, word_hashes
from sensorlake.session import ship_package

TERMS = 1024

SAMPLE = 4096
"""Labelled texts that are learned from at most."""

REPEATS = 8
"""Terms that all count repeated words, to give these the weight of as many others."""


def term_counts(column: pa.Array) -> np.ndarray:
    """How often each hashed pair of bytes occurs, and how often a word repeats, by row."""
    data, offsets = buffers(column)
    total = np.zeros((len(column), TERMS), np.float32)
    for at in range(0, len(data), CHUNK):
        part = data[at : at + CHUNK + 1].astype(np.int64)
        row = np.searchsorted(offsets, np.arange(at, at + len(part)), "right") - 1
        first, last = int(row[0]), int(row[-1])
        same = row[1:] == row[:-1]
        pair = (part[:-1] * 379 + part[1:] * 41) % TERMS
        found = np.bincount(((row[:-1] - first) * TERMS + pair)[same], minlength=(last - first + 1) * TERMS)
        total[first : last + 1] += found.reshape(-1, TERMS)
    words, first = word_hashes(column, lower=True)
    again = np.concatenate(([0], np.cumsum(words[1:] == words[:-1], dtype=np.int64))) if len(words) else np.zeros(1, np.int64)
    repeated = again[np.maximum(first[1:] - 1, 0)] - again[np.minimum(first[:-1], len(again) - 1)]
    return np.column_stack((total, *[np.maximum(repeated, 0).astype(np.float32)] * REPEATS))


@dataclass(frozen=True)
class Voters:
    """Labelled texts in the latent space, and how to get there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    nearest: int

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.weights) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the votes; 0 for texts without any pair of bytes."""
        close = self.latent(counts) @ self.vectors.T
        k = min(self.nearest, close.shape[1])
        best = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, best, 1), 1e-6)
        vote = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.where(counts.any(1), np.clip(vote, 0, 1), 0.0).astype(float)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "text")):
        counts = [x.tobytes() for x in term_counts(batch.column("text"))]
        yield pa.record_batch([pa.array(counts, pa.binary()), batch.column("label")], ["counts", "label"])


def texts_to_learn(labels: DataFrame, docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The texts of at most ``sample`` labelled documents, for ``fit``.

    ``labels`` holds ``(id, label)`` and ``docs`` holds ``(id, text)``. The documents are
    chosen by their ids alone, so that only the chosen texts leave the scan. A label
    without a document doesn't count; rows that repeat an id are all returned.
    """
    known = labels.where("label in (0, 1)").join(docs.select("id").distinct(), "id", "left_semi")
    chosen = known.orderBy(F.xxhash64("id"), "label").limit(sample)
    return docs.join(F.broadcast(chosen), "id").select("id", "text", "label")


def fit(labelled: DataFrame, sample: int = SAMPLE, axes: int = 48, nearest: int = 25) -> Voters | None:
    """Learn from ``(id, text, label)`` with labels 0 and 1; None if there are none.

    At most ``sample`` rows are used, picked by a hash of id and text. Rows without a label
    or a text are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("label in (0, 1) and text is not null").select(F.col("text"), F.col("label").cast("int").alias("label"), F.xxhash64("id", "text").alias("turn"))
    rows = rows.orderBy("turn").limit(sample).select("text", "label")
    found = rows.mapInArrow(_counted, "counts binary, label int").toArrow()
    if not len(found):
        return None
    counts = np.stack([np.frombuffer(x.as_buffer(), np.float32) for x in found.column("counts")])
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    terms = _unit(np.log1p(counts) * weights)
    _, vectors = np.linalg.eigh(terms.T @ terms)
    base = vectors[:, ::-1][:, :axes].astype(np.float32)
    return Voters(weights, base, _unit(terms @ base), found.column("label").to_numpy().astype(np.float32), nearest)


def _scored(batches: Iterator[pa.RecordBatch], voters: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "text")):
        scores = [voters.value.score(term_counts(batch.column("text").slice(i, 512))) for i in range(0, len(batch), 512)]
        yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])


def score_quality(docs: DataFrame, voters: Voters | None, text_column: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to documents; higher means that label 1 is likelier.

    An existing column called ``score`` is replaced. NULL and empty texts, and texts of one
    byte, score 0. Without voters every score is NULL. Scores depend on the text alone.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    if voters is None:
        return docs.withColumn("score", F.lit(None).cast("double"))
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), F.col(text_column).alias("text"))
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    scored = rows.mapInArrow(partial(_scored, voters=shared), schema)
    return scored.select("row.*", "score")
