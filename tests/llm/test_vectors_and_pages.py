"""Neighbour search, vector groups and page texts against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm.ann import Tables, nearest
from sensorlake.llm.embedding_dedup import near_duplicate_vectors
from sensorlake.llm.graph import components
from sensorlake.llm.html_text import Page, extract_main_text

KIND = "id long, vector array<double>"
ODD = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    x = random.normal(size=(900, 16)) * random.uniform(0.5, 2, (900, 1))
    x[700:760] = x[3]
    x[760:850] = x[4] + 0.08 * random.normal(size=(90, 16)) * np.linalg.norm(x[4]) / 4
    return x


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, x) for i, x in enumerate(ODD)], KIND)


def test_most_true_neighbours_are_found(spark, table, vectors):
    found = nearest(table, table.where("id % 20 = 0"), k=10, bucket=128).collect()
    hits = 0
    for q in range(0, 900, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [x[0] for x in own] == list(range(1, 11))
        scores = (vectors * vectors[q]).sum(1)
        order = np.lexsort((np.arange(900), -scores))
        hits += len({x[1] for x in own} & set(order[order != q][:10].tolist()))
        assert np.allclose([x[2] for x in own], scores[[x[1] for x in own]], rtol=0, atol=1e-12)
        assert own == sorted(own, key=lambda x: (-x[2], x[1]))
    assert hits >= 0.9 * 450
    assert nearest(table.limit(0), table).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], KIND)
    assert [(r.query_id, r.vec_id) for r in nearest(few, few).orderBy("query_id").collect()] == [(0, 1), (1, 0)]


def test_single_vectors_beside_groups_find_their_neighbours(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(4000, 32))
    x[:2000] = x[:40].repeat(50, 0) + 0.01 * random.normal(size=(2000, 32))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True))[random.permutation(4000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], KIND)
    found = {(r.query_id, r.vec_id) for r in nearest(table, table.where("id % 20 = 0"), bucket=256).collect()}
    scores = x[::20] @ x.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert sum((20 * q, int(i)) in found for q, own in enumerate(true) for i in own) >= 0.95 * 4000


@pytest.mark.parametrize("functions", [1, 4, 16])
def test_visited_buckets_reach_the_target(functions):
    hashes = Tables(16, 2, functions, 1.0, near=0.6)
    for _, buckets, chances in hashes.probes(np.arange(1.0, 17.0), 0.85):
        assert chances.sum() >= 0.85
        assert len(set(buckets.tolist())) == len(buckets)


def test_vector_groups_equal_brute_force(table, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(900)
    for _ in range(900):
        new = np.where(near, label, 900).min(1)
        if (new == label).all():
            break
        label = new
    found = {r.id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table, 0.9, recall=0.99999).collect()}
    assert len(found) == 905
    for i in range(900):
        assert found[i] == (near[i].sum() - 1, label[i], label[i] == i)
    assert all(found[1000 + i] == (0, 1000 + i, True) for i in range(5))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 150)] + [(1000, i) for i in range(1001, 1300)] + [(7, 7), (5000, 5000)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.component for r in found if r.node <= 150}) == 1
    assert len({r.component for r in found}) == 2 and len(found) == 151 + 300


def test_main_text_of_made_up_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>My site</header>
    <nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">We use cookies here.</div>
    <main><article><h1>A &amp; B</h1><p>One  <b>two</b>\n three&nbsp;four<p>Short.<script>var x="</p>";</script>
    <form>Your mail <input></form><aside>Read this</aside><ul><li>Item</li></ul><div id="comments"><p>I like it a lot.</p></div></article></main>
    <footer>&copy; me</footer></body></html>"""
    rows = [(1, page, "u", "t"), (2, None, None, None), (3, "", "u", "t"), (4, page[: page.index("Short") + 6], "u", "t"), (5, "<p", "u", "t")]
    pages = spark.createDataFrame(rows, "page_id int, html string, url string, text string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == "A & B\nOne two three four\nShort.\nItem"
    assert found[2] == found[3] == ""
    assert found[4] == "A & B\nOne two three four\nShort."
    assert extract_main_text(pages).columns == ["page_id", "url", "text"]
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>One</p><p>Two</p></body></html>",
        "<head><title>T</title><noscript><img src=x>None</noscript><p>One<p>Two",
        "<head><title>T</title>One<p>Two",
        "<p>One</p><select><option>A<option>B</select><p>Two</p>",
        "<p>One</p><select><optgroup label=x><option>A<optgroup label=y><option>B</select><p>Two</p>",
        "<p>One</p><datalist id=x><option value=a>A<option value=b>B</datalist><p>Two</p>",
    ],
)
def test_pages_can_leave_out_end_tags(page):
    assert [x[0] for x in Page(page).blocks] == ["One", "Two"]


def test_names_that_mention_furniture_keep_their_article(spark):
    names = [
        "content has-sidebar", "layout with-nav", "post share-enabled", "article-body no-comments", "ad-free story",
        "page-with-footer", "search-result-page", "widget-area", "entry-content",
    ]
    text = ["River stones lie under slow water, and the path follows them down to the old mill. " * 4] * 3
    body = "".join(f"<p>{t}</p>" for t in text)
    nav = "<div class='site-nav'><ul><li><a>Home</a></li></ul></div><div class='post-comments'><p>I like it.</p></div>"
    pages = [(f"{tag} {n}", f"<{tag} class='{n}'>{body}</{tag}>{nav}") for tag in ("div", "article") for n in names]
    found = {r.id: r.text for r in extract_main_text(spark.createDataFrame(pages, "id string, html string")).collect()}
    assert found == {key: "\n".join(t.strip() for t in text) for key, _ in pages}


def test_deep_nesting_takes_time_in_proportion():
    page = Page("<div>" * 30_000 + "<p>Text</p>" + "</div>" * 30_000)
    assert [x[0] for x in page.blocks] == ["Text"]
