"""The main text of web pages, block by block.

A page is a flat list of text blocks. Each has its number of words and the share of them in
links, those of its neighbours, and where it stands in the page. A decision tree, trained
on the blocks of a few labelled example pages, tells main text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.text import slices
from sensorlake.session import ship_package

# Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text isn't shown as part of the page. Those whose end tag can be left out are not
# among them: any text ends a head, and options stand in a datalist or select.
HIDDEN = set("button datalist iframe math noscript object script select style svg template textarea title".split())
# Elements that hold navigation and the like.
FURNITURE = set("aside dialog footer form menu nav".split())
# Words in a class, id or role that mark the same.
HINTS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related reply replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that make such a name tell of the page or of what it lacks, as in "has-sidebar" or "ad-free".
ABOUT = set("disabled enabled free has no with without".split())
# Last words of names that stand for the text itself, as in "search-result-page".
TEXTUAL = set("area article body content layout page post story text".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "place", "furniture"]
"""Of a block and its neighbours: number of words, share of words in links. ``place`` is 1
within an article or main element, -1 outside it, and 0 in pages without one."""


def marks_furniture(name: str) -> bool:
    """Whether a class, id or role is that of navigation and the like."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if w]
    return not HINTS.isdisjoint(words) and ABOUT.isdisjoint(words) and words[-1] not in TEXTUAL


class Page(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool, bool]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.opened: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.link = self.hidden = 0
        self.main = self.furniture = False
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), self.main, self.furniture))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append("\n")
        if tag in BLOCKS:
            self.end_block()
        if tag in EMPTY:
            return
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.link = 1
        elif tag in BLOCKS and tag not in ("p", "li", "tr", "td", "th", "dd", "dt", "html", "body") or attrs and tag in ("ul", "p", "li", "td", "span"):
            self.open.append((tag, self.main, self.furniture))
            self.opened[tag] += 1
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
            header = tag == "header" and not self.main
            self.furniture |= tag in FURNITURE or header or any(map(marks_furniture, named))
            self.main |= tag in ("article", "main") or "main" in named

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.link = 0
        elif self.opened[tag]:
            while True:
                name, self.main, self.furniture = self.open.pop()
                self.opened[name] -= 1
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.link:
                self.linked += len(data.split())

    def features(self) -> list[list[float]]:
        """A row of ``FEATURES`` for each block."""
        known = any(x[3] for x in self.blocks)
        size = [(0.0, 0.0), *((float(n), linked / n) for _, n, linked, _, _ in self.blocks), (0.0, 0.0)]
        return [
            [*size[i + 1], *size[i], *size[i + 2], (1.0 if block[3] else -1.0) if known else 0.0, float(block[4])]
            for i, block in enumerate(self.blocks)
        ]


# Made-up pages for training. The words stand for text of the same length; blocks of main
# text begin with "Main".
_LONG, _MID = "word " * 60, "word " * 14
_NAV = "<ul><li><a>One</a></li><li><a>Two</a></li><li><a>Three more</a></li></ul>"
EXAMPLES = [
    f"<nav>{_NAV}</nav><div class=ad>Buy {_MID}</div><article><h1>Main title</h1><p>Main {_LONG}</p><p>Main.</p><p>Main {_MID}</p>"
    f"<p><a>Main {_MID}</a></p><aside>See {_LONG}</aside><section id=comments><p>Nice {_LONG}</p></section></article><footer>All {_MID}</footer>",
    f"<header><h1>Site</h1>{_NAV}</header><div role=notice>We {_MID}</div><main><h2>Main title</h2><p>Main</p><ul><li>Main one</li><li>Main {_MID}</li></ul>"
    f"<p>Main {_LONG}</p><form>Give {_MID}</form></main><div>More {_LONG}</div><div><p>Short</p></div><p>Last {_MID}</p>",
    f"{_NAV}<div><h1>Main title of it</h1><p>Main {_LONG}</p><p>Main {_MID}</p><p>Main {_LONG}</p></div><div class=sidebar>Old {_LONG}</div><div><a>Top</a></div>",
    f"<div>{_NAV}</div><p>Main {_LONG}</p><p>Main {_MID}</p><p>Main {_LONG}</p><div class=footer>By {_MID}</div><div><a>About</a> <a>Us all</a></div>",
    f"<div class=menu>{_NAV}</div><h1>Main story</h1><p>Main {_MID}</p><p>Main {_LONG}</p><div class='social share'>Tell {_MID}</div>",
    f"<p>Main {_LONG}</p>",
    f"<p>Main {_MID}</p>",
    "<p>Main text</p>",
]


def labelled_blocks(pages: list[str]) -> list[tuple[float, list[float]]]:
    """``(label, features)`` of every block of the example pages."""
    found = []
    for page in map(Page, pages):
        found += [(float(block[0].startswith("Main")), x) for block, x in zip(page.blocks, page.features(), strict=True)]
    return found


def fit_tree(spark: SparkSession, pages: list[str] | None = None, depth: int = 6) -> str:
    """Train the tree and return its decision as a SQL condition on a block ``x``."""
    rows = [(y, Vectors.dense(x)) for y, x in labelled_blocks(pages or EXAMPLES)]
    tree = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]))
    lines = [x.strip() for x in tree.toDebugString.splitlines()[1:] if x.strip()]

    def node() -> str:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return "true" if line.endswith("1.0") else "false"
        feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = node()
        lines.pop(0)
        return f"if(x.features[{feature}] <= {limit}D, {left}, {node()})"

    return node()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, "html")):
        texts, features, ends = [], [], [0]
        for html in batch.column("html").to_pylist():
            page = Page(html or "")
            texts += [x[0] for x in page.blocks]
            features += page.features()
            ends.append(len(texts))
        block = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(features, pa.list_(pa.float64()))], ["text", "features"])
        yield pa.record_batch([batch.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), block)], ["row", "blocks"])


def extract_main_text(pages: DataFrame, html_column: str = "html", tree: str | None = None) -> DataFrame:
    """Replace the html column by ``text``: the main text, a line for each block.

    Character references are decoded and white space within a block becomes one space.
    Pages that are NULL, empty, broken off or without main text give what there is, or an
    empty text. Other columns stay, but for one that is called ``text``. ``tree`` is a
    condition from ``fit_tree``; by default it is trained on the example pages.
    """
    spark = pages.sparkSession
    ship_package(spark)
    names = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(F.struct(F.lit(0).alias("_"), *names).alias("row"), F.col(html_column).alias("html"))
    kind = rows.schema["row"].dataType.simpleString()
    blocks = rows.mapInArrow(_blocks, f"row {kind}, blocks array<struct<text:string,features:array<double>>>")
    text = F.expr(f"array_join(transform(filter(blocks, x -> {tree or fit_tree(spark)}), x -> x.text), '\\n')")
    return blocks.select(*(F.col("row")[c].alias(c) for c in names), text.alias("text"))
