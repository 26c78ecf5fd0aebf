"""Packing whole documents into as few training sequences as possible.

A piece goes where the sum of squares becomes smallest: that of the numbers of open bins by
their gap, the room that they have left. So no gap becomes common, and for most lengths there
is a bin that they fill up. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.packing import words_of
from sensorlake.llm.tables import stored
from sensorlake.llm.text import slices
from sensorlake.session import ship_package

GROUP = 16_000
"""Pieces that one task packs at a time."""

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, row long, sequence_id long, offset long, full boolean"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end: int, size: int) -> Iterator[pa.RecordBatch]:
    """The pieces of every document's ids."""
    words, last = words_of(path), array("I", [end]).tobytes()
    for batch in (s for b in batches for s in slices(b, "text")):
        found = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = words.ids(text) + last
            cuts = [ids[at : at + 4 * size] for at in range(0, len(ids), 4 * size)]
            found += [(doc, i, i * size, len(x) // 4, crc32(x)) for i, x in enumerate(cuts)]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], [x.split()[0] for x in _PIECE.split(", ")])


def place(lengths: list[int], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin and offset of each length, in the given order, and the gap that each bin keeps.

    Adding a piece of length n to a bin with gap g takes one bin from g and gives one to
    g - n; a full bin is no longer open. Of several best bins, the fullest is taken.
    """
    count = np.zeros(size + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    gaps: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, n in enumerate(lengths):
        # How the sum of squares changes with a new bin, and with a bin of each gap from n up.
        best, gap = 2 * count[size - n] + 1 if n < size else 0, size
        change = 2 * (count[: size - n] - count[n:size]) + 2
        change[:1] -= 1
        change[count[n:size] == 0] = np.iinfo(np.int64).max
        at = int(change.argmin()) if n < size else None
        if at is not None and change[at] <= best:
            gap = at + n
            bins[i] = open_bins[gap].pop()
            count[gap] -= 1
        else:
            bins[i] = len(gaps)
            gaps.append(size)
        offsets[i] = size - gap
        gaps[bins[i]] = left = gap - n
        if left:
            open_bins[left].append(int(bins[i]))
            count[left] += 1
    return bins, offsets, np.array(gaps, np.int64)


def _fill(pieces: pa.Table, size: int) -> pa.Table:
    """Place the pieces of a group, the longest first."""
    pieces = pieces.sort_by([("length", "descending"), ("row", "ascending")])
    bins, offsets, gaps = place(pieces.column("length").to_pylist(), size)
    sequence = pieces.column("first_id")[0].as_py() + bins
    columns = [pieces.column(x) for x in [*(f.split()[0] for f in _PIECE.split(", ")), "row"]]
    names = [f.split()[0] for f in _PLACED.split(", ")]
    return pa.table([*columns, pa.array(sequence), pa.array(offsets), pa.array(gaps[bins] <= size // 128)], names)


def pack_whole(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", size: int = 2048) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``size`` ids.

    Returns a row per piece: ``doc_id``, ``piece`` from 0, ``start`` and ``length`` within the
    document's ids, ``ids_crc32`` over them as little-endian 32-bit numbers, ``sequence_id``
    and ``offset`` in the sequence. A document of at most ``size`` ids is one piece; a longer
    one is cut every ``size`` ids.

    Groups of pieces are packed by themselves. Sequences that are nearly full are then done;
    the pieces of all others are dealt into fewer groups and packed again, as long as that
    leaves less than half of them, so that the padding doesn't grow with the number of groups.

    NULL and empty texts are documents of the end id alone. Rows that repeat are packed each
    by itself; a NULL id stays NULL. ``tokenizer`` is the path of a tokenizer file of the
    ``tokenizers`` library, present on every executor, whose tokens never hold white space.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = docs.mapInArrow(partial(_pieces, path=tokenizer, end=end_id, size=size), _PIECE)
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()))
    result = [f.split()[0] for f in _PIECE.split(", ")] + ["sequence_id", "offset"]
    whole = pieces.where(F.col("length") == size).withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    done, left = [whole.select(result)], pieces.where(F.col("length") < size)
    count, before = left.count(), None
    while count:
        groups, turn = -(-count // GROUP), len(done)
        group = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups))
        dealt = left.select(*pieces.columns, (group * (1 << 24) + (turn << 56)).alias("first_id"))
        placed = stored(dealt.groupBy("first_id").applyInArrow(lambda x: _fill(x, size), _PLACED))
        left = placed.where("not full")
        before, count = count, left.count()
        if groups == 1 or 2 * count > before:
            done.append(placed.select(result))
            break
        done.append(placed.where("full").select(result))
    return reduce(DataFrame.union, done)
