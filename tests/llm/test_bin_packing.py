"""Packing whole documents: an exact round trip, little padding, and the rule of placement."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pytest

from sensorlake.llm import bin_packing
from sensorlake.llm.bin_packing import pack_whole, place

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def placed_row_by_row(lengths, size):
    """Every open bin is tried for each length."""
    gaps, out = [], []
    for n in lengths:
        def squares(change):
            after = [*gaps, size]
            after[change] -= n
            return sum(x * x for x in collections.Counter(g for i, g in enumerate(after) if g and (i < len(gaps) or i == change)).values())

        tries = [(squares(i), g, i) for i, g in enumerate(gaps) if g >= n]
        best = min(tries, default=None, key=lambda t: t[:2])
        if best is None or squares(len(gaps)) < best[0]:
            gaps.append(size)
            out.append((size, 0))
        else:
            out.append((gaps[best[2]], size - gaps[best[2]]))
            gaps[best[2]] -= n
            continue
        gaps[-1] -= n
    return out, sorted(gaps)


def test_each_piece_makes_the_squares_smallest():
    rng = random.Random(1)
    for size in (1, 7, 40):
        lengths = [rng.randrange(1, size + 1) for _ in range(150)]
        bins, offsets, gaps = place(lengths, size)
        want, want_gaps = placed_row_by_row(lengths, size)
        assert [size - o for o in offsets] == [g for g, _ in want] and sorted(gaps) == want_gaps
        assert np.bincount(bins, lengths).tolist() == (size - gaps).tolist()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["river", "stone", "walks²", "slowly"]) for _ in range(int(rng.paretovariate(1.1) * 12))) for _ in range(900)]
    rows = [*enumerate([*texts, None, "", " ", "x " * 5000]), (None, "no id"), (None, None), (3, texts[3]), (3, texts[3])]
    return spark.createDataFrame([(*r, 5, "a") for r in rows], "doc_id int, text string, length int, row string").repartition(5)


@pytest.mark.parametrize("group", [100, 16_000])
def test_packing_is_an_exact_round_trip(docs, monkeypatch, group):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bin_packing, "GROUP", group)
    tokenizer, size = Tokenizer.from_file(TOKENIZER), 256
    rows = pack_whole(docs, TOKENIZER, end_id=0, size=size).collect()
    want = collections.Counter()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        for i, at in enumerate(range(0, len(ids), size)):
            want[r.doc_id, i, at, len(ids[at : at + size]), zlib.crc32(ids[at : at + size].tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in rows) == want
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for x in sequences.values():
        x.sort()
        assert [a for a, _ in x] == [sum(n for _, n in x[:i]) for i in range(len(x))] and sum(n for _, n in x) <= size
    assert sum(r.length for r in rows) > 0.98 * size * len(sequences)


def test_documents_that_never_fit_together_end(spark, monkeypatch):
    monkeypatch.setattr(bin_packing, "GROUP", 10)
    docs = spark.createDataFrame([(i, "river " * 20) for i in range(95)], "doc_id long, text string")
    assert pack_whole(docs, TOKENIZER, end_id=0, size=32).select("sequence_id").distinct().count() == 95
    assert pack_whole(docs.limit(0), TOKENIZER, end_id=0).count() == 0
