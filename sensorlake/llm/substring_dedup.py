"""Removing long passages that occur more than once, by seed and extend.

Every window of ``length`` words has one anchor: its run of ``seed`` words with the least hash.
Equal windows have equal anchors, so only documents that share an anchor are compared.
An anchor stands for a stretch of windows. Where the whole stretch recurs, all of it is
repeated; elsewhere it is extended window by window as far as another occurrence agrees.
Comparing by hashes of content lets any number of occurrences meet without forming pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import row_key, stored
from sensorlake.llm.text import _powers, mix, sequence_hashes, slices, word_hashes
from sensorlake.session import ship_package

_BASE = 0xA24BAED4963EE407
_INVERSE = pow(_BASE, -1, 1 << 64)


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Where each run of ``size`` values has its least one, the last of equal ones."""
    at, have = np.arange(len(values)), 1
    while have < size:
        step = min(have, size - have)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] <= values[left], right, left)
        have += step
    return at


def _anchors(batches: Iterator[pa.RecordBatch], length: int, seed: int) -> Iterator[pa.RecordBatch]:
    """For each stretch of windows with one anchor: the anchor, all its words, its place."""
    for batch in (s for b in batches for s in slices(b, "text")):
        words, first = word_hashes(batch.column("text"), lower=False)
        row = np.repeat(np.arange(len(batch)), np.diff(first))
        seeds = sequence_hashes(words, seed)
        if len(seeds) <= length - seed:
            continue
        anchor = _least(seeds, length - seed + 1)
        start = np.flatnonzero(row[: len(anchor)] == row[length - 1 :][: len(anchor)])
        if not len(start):
            continue
        own, rows = anchor[start], row[start]
        new = np.concatenate(([True], (own[1:] != own[:-1]) | (rows[1:] != rows[:-1])))
        low, high = start[new], start[np.concatenate((new[1:], [True]))]
        own, rows = own[new], rows[new]
        size = max(1 << 18, len(words)) + 1
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(_BASE, size)[: len(words)], out=sums[1:])
        around = (sums[high + length] - sums[low]) * _powers(_INVERSE, size)[low]
        around = mix(around + mix(((own - low) << 32 | (high - low)).astype(np.uint64)))
        yield pa.record_batch(
            [
                pa.array(seeds[own].view(np.int64)),
                pa.array(around.view(np.int64)),
                batch.column("doc").take(pa.array(rows)),
                pa.array((low - first[rows]).astype(np.int32)),
                pa.array((high - first[rows]).astype(np.int32)),
            ],
            ["anchor", "around", "doc", "low", "high"],
        )


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A hash for each single window of the stretches listed with the texts."""
    for batch in (s for b in batches for s in slices(b, "text")):
        words, first = word_hashes(batch.column("text"), lower=False)
        hashes = sequence_hashes(words, length)
        at, docs, single = [], [], []
        for start, doc, stretches in zip(first.tolist(), batch.column("doc").to_pylist(), batch.column("stretches").to_pylist(), strict=False):
            for x in stretches:
                run = np.arange(x["low"], x["high"] + 1)
                at.append(run + start)
                docs.append(np.full(len(run), doc))
                single.append(np.where(x["n"] == 1, run, -1))
        if at:
            yield pa.record_batch(
                [pa.array(hashes[np.concatenate(at)].view(np.int64)), pa.array(np.concatenate(docs)), pa.array(np.concatenate(single).astype(np.int32))],
                ["hash", "doc", "low"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words that their spans cover, and the spans, merged."""
    for batch in (s for b in batches for s in slices(b, "text")):
        texts, counts, removed, merged = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            found: list[list[int]] = []
            for low, high in sorted((x >> 32, x & 0xFFFFFFFF) for x in spans or ()):
                if found and low <= found[-1][1]:
                    found[-1][1] = max(found[-1][1], high)
                else:
                    found.append([low, high])
            kept, at = [], 0
            for low, high in found:
                kept += words[at:low]
                at = high
            kept += words[at:]
            texts.append(b" ".join(kept).decode())
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            merged.append(found)
        yield pa.record_batch(
            [batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(merged, pa.list_(pa.list_(pa.int64())))],
            ["id", "text", "n_words", "n_removed", "spans"],
        )


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 35, seed: int = 8
) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words that also start elsewhere.

    Elsewhere is any other position of any document, the same one included. All occurrences
    go. Words are runs of characters other than ASCII white space, compared unchanged.
    Returns for each row ``(id, text, n_words, n_removed, spans)``: the kept words joined by
    one space, the number of words before, of those removed, and the maximal repeats as
    ``[first word, word after the last]``. NULL texts have no words. Rows that repeat are
    repeats of each other.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(
        F.col(id_column).cast("long").alias("id"), row_key(id_column, text_column).alias("doc"), F.col(text_column).alias("text")
    )
    found = docs.select("doc", "text").mapInArrow(
        partial(_anchors, length=length, seed=seed), "anchor long, around long, doc long, low int, high int"
    )
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") < F.max("around")).alias("mixed"))
    found = stored(found.join(shared.where("n > 1").drop("n"), "anchor"))
    kinds = found.groupBy("anchor", "around", "mixed").agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("doc", "low", "high"))
    )
    kinds = stored(kinds)
    whole = found.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    whole = whole.select("doc", "low", "high")

    stretches = kinds.where("mixed").groupBy("doc").agg(F.collect_list(F.struct("low", "high", "n")).alias("stretches"))
    windows = docs.select("doc", "text").join(stretches.hint("shuffle_hash"), "doc")
    windows = windows.mapInArrow(partial(_windows, length=length), "hash long, doc long, low int")
    windows = stored(windows.distinct())
    again = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    part = windows.where("low >= 0").join(again, "hash").select("doc", "low", F.col("low").alias("high"))

    span = F.shiftleft(F.col("low").cast("long"), 32) + F.col("high") + length
    spans = whole.union(part).groupBy("doc").agg(F.collect_set(span).alias("spans"))
    return docs.join(spans.hint("shuffle_hash"), "doc", "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, text string, n_words long, n_removed long, spans array<array<long>>"
    )
