"""Packing tokenised documents into training sequences of fixed length.

Each partition keeps a fixed number of open windows. A piece goes into the window that it
fills best; when none has room, the fullest is emitted and a new one opened. What is open
at the end of the partitions is merged across them.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache, partial
from unicodedata import is_normalized
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import stored
from sensorlake.llm.text import slices
from sensorlake.session import ship_package

WORDS = 300_000
"""Words whose ids a Python worker remembers, about 100 MB."""

MERGED = 64
"""Partitions whose open windows are merged by one task."""

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_SCHEMA = pa.schema([(x.split()[0], pa.int64()) for x in _PIECE.split(", ")])


# How byte-level vocabularies write each byte: printable ones of Latin-1 as themselves, the
# others in order from U+0100.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)}.difference(_PRINTED)))}

_PLAIN = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")
"""A word of letters, perhaps with punctuation (but no apostrophe) behind."""


class Words:
    """Token ids of texts, put together from those of their words.

    For tokenizers that drop white space, so that no token spans two words. Plain words
    are looked up in the vocabulary's model directly if the tokenizer treats them as
    lower-case letters, then punctuation; all others pass through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.plain = True
        probe = "Zwölf boxkämpfer, (quickly) jagen?! \u0439\u043e\u0434... viktor; don't"
        self.plain = self.ids(probe) == self._whole(probe)
        self.known.clear()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTES)
            ids = array("I", [x.id for x in self.tokenizer.model.tokenize(written)]).tobytes()
            self.parts[part] = ids
        return ids

    def _word(self, word: str) -> bytes:
        plain = self.plain and _PLAIN.fullmatch(word)
        if not plain or not is_normalized("NFC", word) or word != word.lower():
            return self._whole(word)
        letters, rest = plain.groups()
        if not letters.isalpha():  # digits such as ² and ½ count as word characters, too
            return self._whole(word)
        return self._part(letters) + self._part(rest) if rest else self._part(letters)

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        data = (text or "").encode()
        words = (data.lower() if self.plain and b"<|" not in data else data).split()
        new = {*words}.difference(self.known)
        if len(self.known) + len(new) > WORDS:
            self.known.clear()
            self.parts.clear()
            new = {*words}
        for word in new:
            self.known[word] = self._word(word.decode())
        return b"".join(map(self.known.__getitem__, words))


words_of = lru_cache(1)(Words)


class Windows:
    """A fixed number of open windows, filled by best fit."""

    def __init__(self, size: int, count: int) -> None:
        self.size, self.count = size, count
        self.free: list[tuple[int, int]] = []
        self.pieces: dict[int, list] = {}
        self.made = 0

    def place(self, piece: tuple, length: int) -> list | None:
        """Add a piece; returns the pieces of the window that had to be emitted, if any."""
        out, at = None, bisect_left(self.free, (length, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.count:
                out = self.pieces.pop(self.free.pop(0)[1])
            room, window = self.size, self.made
            self.pieces[window] = []
            self.made += 1
        self.pieces[window].append((*piece, window, self.size - room))
        if room > length:
            insort(self.free, (room - length, window))
        else:
            out = (out or []) + self.pieces.pop(window)
        return out


def _pack(batches: Iterator[pa.RecordBatch], path: str, end: int, size: int, count: int) -> Iterator[pa.RecordBatch]:
    """Pieces of emitted windows, then those of open windows along with their ids."""
    words, windows = words_of(path), Windows(size, count)
    part = TaskContext.get().partitionId()
    last = array("I", [end]).tobytes()

    def rows(pieces: list, is_open: bool) -> pa.RecordBatch:
        columns = list(zip(*pieces, strict=True)) or [[]] * 7
        ids, numbers = columns[3], [*columns[:3], [crc32(x) for x in columns[3]], columns[4], [part << 32 | w for w in columns[5]], columns[6]]
        arrays = [pa.array(x, pa.int64()) for x in numbers]
        return pa.record_batch(
            [*arrays, pa.array(ids if is_open else [None] * len(ids), pa.binary()), pa.array([part // MERGED] * len(ids), pa.int64())],
            [*_SCHEMA.names, "ids", "part"],
        )

    for batch in (s for b in batches for s in slices(b, "text")):
        done: list = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = words.ids(text) + last
            total = len(ids) // 4
            for start in range(0, total, size):
                piece = ids[4 * start : 4 * (start + size)]
                done += windows.place((doc, start, len(piece) // 4, piece, total), len(piece) // 4) or []
        yield rows(done, False)
    yield rows([piece for pieces in windows.pieces.values() for piece in pieces], True)


def _merge(left: pa.Table, size: int) -> pa.Table:
    """Fill windows one after the other, cutting the piece that crosses a border."""
    out, used = [], 0
    part = left.column("part")[0].as_py()
    for row in left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
        ids, start = row["ids"], row["start"]
        while ids:
            piece = ids[: 4 * (size - used % size)]
            n, window = len(piece) // 4, used // size
            out.append((row["doc_id"], start, n, crc32(piece), row["doc_tokens"], 1 << 62 | part << 32 | window, used % size))
            ids, start, used = ids[len(piece) :], start + n, used + n
    return pa.table([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], schema=_SCHEMA)


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 4096,
    windows: int = 128,
) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``size`` ids.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` within the document's ids,
    ``ids_crc32`` over them as little-endian 32-bit numbers, ``doc_tokens`` of the whole
    document, ``sequence_id`` and ``offset`` in the sequence. Documents longer than ``size``
    are cut there; others stay whole, except where open windows are merged at the end. Only
    the last sequence of each merge can be far from full.

    NULL and empty texts are documents of the end id alone. Rows that repeat are packed
    each by itself; a NULL id stays NULL. ``tokenizer`` is the path of a tokenizer file of the
    ``tokenizers`` library, present on every executor, whose tokens never hold white space.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    run = partial(_pack, path=tokenizer, end=end_id, size=size, count=windows)
    pieces = stored(docs.mapInArrow(run, f"{_PIECE}, ids binary, part long"))
    merged = pieces.where("ids is not null").groupBy("part").applyInArrow(lambda left: _merge(left, size), _PIECE)
    return pieces.where("ids is null").select(*_SCHEMA.names).union(merged)
