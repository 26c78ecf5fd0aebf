"""Operators on documents against brute force, with nulls, repeats, ties and empty tables."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib
from importlib.resources import files

import numpy as np
import pytest

from sensorlake.llm.licenses import KNOWN, scan_licenses
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from sensorlake.llm.mixing import mix_sources, mixed_documents
from sensorlake.llm.packing import pack
from sensorlake.llm.quality import fit, score_quality, texts_to_learn
from sensorlake.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, doc string, row string, id int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Random words, with copies, edited copies, shared passages and odd cases."""
    rng = random.Random(3)
    new = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    base, passage = new(120), new(50)
    texts = [" ".join(new(rng.randrange(1, 200))) for _ in range(40)]
    texts += [" ".join(base)] * 3 + [" ".join(base).upper()]
    for i in range(12):
        edited = list(base)
        for _ in range(i):
            edited[rng.randrange(len(base))] = f"e{rng.random()}"
        texts.append(" ".join(edited))
    texts += [" ".join(new(30) + passage + new(30)) for _ in range(4)]
    texts += [None, "", " \n\t ", "one", "one", "the " * 300, "a\nb\n\na", "x" * 5000, " ".join(new(60_000))]
    texts += [f"line {i}\n  Same LINE \nsame line\nend {i}" for i in range(12)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", "y", i) for i, t in enumerate(made_up_texts())]
    rows += [rows[5], rows[5], (None, "no id here", "s1", None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "text")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = []
    for r in rows:
        w = words_of(r.text.lower()) if r.text else []
        sets.append({tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    least = collections.defaultdict(lambda: 1 << 60)
    for r, g in zip(rows, group, strict=True):
        least[g] = min(least[g], r.doc_id)
    want = {r.doc_id: (len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)}
    found = near_duplicates(docs, shingle_words=2).collect()
    assert len(found) == docs.count()
    assert {r.id: (r.n_shingles, r.component_id) for r in found if r.id is not None} == want
    assert all(r.kept == (r.component_id == r.id) for r in found if r.id is not None)


def test_one_document_of_each_group_stays(docs, nothing):
    left = drop_near_duplicates(docs, shingle_words=5)
    assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    assert texts.count(docs.where("doc_id = 40").first().text) == 1
    assert texts.count("one") == 1 and "no id here" in texts
    assert drop_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("keep", [0, 1])
def test_repeated_lines_equal_brute_force(docs, keep):
    key = lambda x: x.strip(" \t\n\x0b\f\r").lower()
    rows = sorted(docs.where("doc_id is not null and doc_id <> 5").collect(), key=lambda r: r.doc_id)
    held = collections.Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")})
    seen, want = set(), {}
    for r in rows:
        lines = (r.text or "").split("\n")
        left = []
        for x in lines:
            k = key(x)
            if not k or held[k] < 10 or keep and k not in seen:
                left.append(x)
            seen.add(k)
        want[r.doc_id] = ("\n".join(left), len(lines), len(lines) - len(left))
    found = drop_repeated_lines(docs, min_docs=10, keep=keep)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in found.collect() if r.doc_id in want} == want
    assert found.count() == docs.count()


@pytest.mark.parametrize("doc_id", [1, None])
def test_repeated_rows_keep_the_first_of_their_lines(spark, doc_id):
    rows = [(doc_id, "one\nTwo\none")] * 12 + [(i, f"two\nown {i}") for i in range(2, 5)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string").repartition(4), min_docs=10, keep=1)
    left = collections.Counter((r.doc_id, r.text, r.n_dropped) for r in found.collect())
    first = doc_id is not None
    want = {(doc_id, "one\nTwo" if first else "one", 1 if first else 2): 12}
    want |= {(i, f"own {i}" if first or i > 2 else f"two\nown {i}", int(first or i > 2)): 1 for i in range(2, 5)}
    assert left == want


def test_repeated_passages_equal_brute_force(docs, nothing):
    rows = docs.collect()
    starts = collections.Counter(tuple(w[i : i + 35]) for r in rows for w in [words_of(r.text)] for i in range(len(w) - 34))
    want = []
    for r in rows:
        w = words_of(r.text)
        cover = np.zeros(len(w), bool)
        for i in range(len(w) - 34):
            cover[i : i + 35] |= starts[tuple(w[i : i + 35])] > 1
        want.append((r.doc_id, " ".join(x for x, c in zip(w, cover, strict=True) if not c), len(w), int(cover.sum())))
    found = remove_repeated_passages(docs, length=35).collect()
    assert collections.Counter((r.id, r.text, r.n_words, r.n_removed) for r in found) == collections.Counter(want)
    assert all(sum(b - a for a, b in r.spans) == r.n_removed for r in found)
    assert remove_repeated_passages(nothing).count() == 0


def test_packing_is_an_exact_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = pack(docs, TOKENIZER, end_id=2, size=256, windows=8).collect()
    pieces = collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for r in docs.where("doc_id is not null and doc_id <> 5").collect():
        ids, at = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for p in sorted(pieces[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for x in sequences.values():
        x.sort()
        assert [a for a, _ in x] == [sum(n for _, n in x[:i]) for i in range(len(x))]
        assert sum(n for _, n in x) <= 256
    assert sum(r.length for r in rows) > 0.97 * 256 * len(sequences)
    assert pack(nothing, TOKENIZER, end_id=2).count() == 0


@pytest.mark.parametrize("text", ["DON'T stop, Été İstanbul! ΣΟΦΟΣ", "a<|endoftext|>b x_1 é. 12ab?!", "\x1c y\xa0z ​ “q”"])
def test_words_have_the_ids_of_the_whole_text(text):
    from sensorlake.llm.packing import Words

    words = Words(TOKENIZER)
    assert words.plain
    assert words.ids(text) == np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_random_words_of_all_scripts_have_the_ids_of_the_whole_text():
    from sensorlake.llm.packing import Words

    words, rng = Words(TOKENIZER), random.Random(6)
    drawn = [c for c in map(chr, range(0x21, 0x3000)) if c.isprintable()]
    texts = ["m²", "x³", "naïve²", "①②", "½"] + ["".join(rng.choice(rng.choice([drawn, "abcdé²½,."])) for _ in range(rng.randrange(1, 6))) for _ in range(20_000)]
    assert [t for t in texts if words.ids(t) != words._whole(t)] == []


def test_mixture_meets_its_limit_and_keeps_all(spark, nothing):
    sizes = {"big": 900, "mid": 300, "small": 30, None: 60}
    rows = [(i, "w " * 10, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, f"{s}{t}", s) for i, t, s in rows], "doc_id long, text string, source string")
    found = mix_sources(docs, repeats=3.0, block_tokens=2000).collect()
    times = collections.Counter(r.source for r in found)
    assert times["big"] == 900 and times["small"] == pytest.approx(90, abs=2)
    assert sizes["mid"] < times["mid"] < 3 * sizes["mid"]
    assert len({(r.source, r.id) for r in found}) == len(rows)
    blocks = collections.Counter(r.block for r in found if r.source == "mid")
    assert max(blocks.values()) - min(blocks.values()) <= 2
    even = collections.Counter(r.source for r in mix_sources(docs, entropy=9.0, repeats=None).collect())
    assert max(even.values()) - min(even.values()) <= 1
    limited = collections.Counter(r.source for r in mix_sources(docs, entropy=9.0, repeats=3.0).collect())
    assert limited == times
    assert mixed_documents(docs, repeats=3.0).count() == len(found)
    assert mix_sources(nothing).count() == 0


def test_licenses_are_found_in_any_spelling(spark, nothing):
    mit = next(t for n, t in KNOWN if n == "MIT" and len(t) > 500)
    other = "MIT License\n" + mit
    texts = [
        "Copyright (c) 2020 Someone\n\n" + mit.upper().replace("SUBLICENSE", "sub-license").replace("\n", "\n\n"),
        "Some text.\n  released under the mit LICENCE \nmore",
        "Licensed under the Apache License, Version 2.0.",
        other, "nothing", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.id: (r.whole, [tuple(x) for x in r.notices]) for r in scan_licenses(docs).collect()}
    assert found[0] == ("MIT", [])
    assert found[1] == (None, [(1, "MIT")])
    assert found[2] == ("Apache-2.0", [(0, "Apache-2.0")])
    assert found[3] == ("MIT", [])
    assert all(found[i] == (None, []) for i in (4, 5, 6))
    assert scan_licenses(nothing).count() == 0


def test_full_licenses_are_found_with_and_without_title(spark):
    texts = {f.name: f.read_text("utf-8") for f in files("sensorlake.llm").joinpath("license_texts").iterdir()}
    docs = [(name.removesuffix(".txt").split("_")[0], text) for name, text in texts.items()]
    docs += [(name, text.strip().split("\n\n", 1)[1]) for name, text in docs]
    docs += [("GPL-3.0-only", texts["GPL-3.0-only.txt"].split("How to Apply")[0]), (None, texts["GPL-3.0-only.txt"][:9000])]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert len(found) == len(docs) and {"Apache-2.0", "GPL-2.0-only", "BSD-3-Clause"} <= {r.id for r in found}
    assert [r for r in found if r.whole != r.id] == []


def test_licenses_can_be_given(spark):
    known = spark.createDataFrame([("House-1", "Use it\nat home."), ("House-2", "Use it at home")], "license string, text string")
    docs = spark.createDataFrame([(1, "USE IT AT HOME!"), (2, "Licensed under CC0 1.0.")], "doc_id int, text string")
    assert {r.id: r.whole for r in scan_licenses(docs, known=known).collect()} == {1: "House-1", 2: None}


def test_quality_is_right_on_texts_not_learned_from(spark, nothing):
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["the", "of", "river", "stone", "walks", "slowly", "under"]) for _ in range(60)) + "."
    junk = lambda: rng.choice([lambda: "BUY!! " + prose().upper().replace(" ", "!! "), lambda: prose().replace(" ", " | "), lambda: "spam " * 80])()
    rows = [(i, prose() if i % 3 else junk(), int(i % 3 > 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows[:300], (900, None, 1), (901, "x", None)], "id long, text string, label int")
    voters = fit(labelled, sample=200)
    tests = spark.createDataFrame([(*r, 0.5) for r in [*rows[300:], (1, None, 0), (2, "", 0)]], "id long, text string, label int, score double")
    found = score_quality(tests, voters).collect()
    assert all((r.score >= 0.7) == (r.label == 1) and 0 <= r.score <= 1 for r in found)
    assert fit(labelled.limit(0)) is None
    assert score_quality(nothing, voters).count() == 0
    assert score_quality(tests, None).where("score is null").count() == len(found)


def test_texts_to_learn_belong_to_labelled_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(3, None), (None, "x")], "id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20, 90)] + [(3, 1), (4, None), (None, 1)], "id long, label int")
    found = texts_to_learn(labels, docs).collect()
    assert sorted((r.id, r.text or "", r.label) for r in found) == sorted([(i, f"text {i}", i % 2) for i in range(20, 50)] + [(3, "text 3", 1), (3, "", 1)])
    assert texts_to_learn(labels, docs, sample=10).count() in (10, 11)
