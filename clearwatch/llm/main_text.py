"""The main text of web pages, chosen by boosted trees over the nodes of their element trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwatch.llm.trees import Node, ensemble_trees
from clearwatch.session import ensure_checkpoint_dir
from clearwatch.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript iframe object svg math canvas select button textarea option".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Tags, and words of class, id and role, that speak for and against main text.
MAIN = set("article main articlebody story entry".split())
ASIDE = set(
    "nav header footer aside form menu menubar navbar navigation sidebar breadcrumb breadcrumbs ad ads advert advertisement banner promo sponsor "
    "sponsored cookie consent notice alert popup modal newsletter subscribe signup login search share sharing social related recommended "
    "comment comments reply replies disqus pagination pager copyright legal toolbar widget contentinfo complementary".split()
)
#: Inside an article these belong to it.
OWN = {"header"}
SAMPLE_PAGES = 400


class Page(HTMLParser):
    """An element tree in document order: elements and texts with their parents and the end of their subtrees."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.end, self.depth, self.main, self.aside, self.link, self.texts, self.block = [], [], [], [], [], [], [], []
        self.open, self.tags, self.blocks = [], [], 0
        #: Nodes that a line break follows.
        self.breaks: set[int] = set()
        self.add("", False, False, False)
        self.open.append(0)
        self.tags.append("")
        self.feed(re.sub(r"<[a-zA-Z/][^<>]*\Z", "", html))  # a tag that the end of the page cuts off is no text
        self.close()
        self.drop(0)
        self.end[0] = len(self.end)

    def add(self, text: str, main: bool, aside: bool, link: bool) -> None:
        above = self.open[-1] if self.open else -1
        for column, value in (
            (self.parent, above), (self.end, len(self.end) + 1), (self.depth, len(self.open)), (self.texts, text), (self.block, self.blocks),
            (self.main, main or above >= 0 and self.main[above]), (self.aside, aside or above >= 0 and self.aside[above]), (self.link, link or above >= 0 and self.link[above]),
        ):
            column.append(value)

    def drop(self, place: int) -> None:
        """Close the open elements above ``place``."""
        while len(self.open) > place + 1:
            self.end[self.open.pop()] = len(self.end)
            self.blocks += self.tags.pop() in BLOCKS

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.blocks += 1
            if "p" in self.tags:
                self.drop(len(self.tags) - 2 - self.tags[::-1].index("p"))
        for k in range(len(self.tags) - 1, 0, -1):
            if self.tags[k] in ENDS.get(tag, ()):
                self.drop(k - 1)
            elif self.tags[k] in ("ul", "ol", "dl", "table", "select"):
                break
        if tag == "br":
            self.breaks.add(len(self.texts) - 1)
        if tag in VOID:
            return
        words = {tag, *(w for name, value in attrs if name in ("class", "id", "role", "itemprop") and value for w in re.split(r"[^a-z]+", value.lower()))}
        aside = words & ASIDE - (OWN if self.main[self.open[-1]] else set())
        self.add("", bool(words & MAIN), bool(aside), tag == "a")
        self.open.append(len(self.end) - 1)
        self.tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.tags[1:]:
            self.drop(len(self.tags) - 2 - self.tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if data and HIDDEN.isdisjoint(self.tags):
            self.add(data, False, False, False)


def node_features(page: Page, marks: int = 2) -> np.ndarray:
    """A row for each node: how much text, links and tags its subtree has, its place among page, parent and siblings, and its marks.

    Fewer ``marks`` than 2 hide those that speak for main text, and 0 all of
    them, which teaches the trees to judge pages that lack them.
    """
    parent, end = np.array(page.parent), np.array(page.end)
    own = np.array([len(t.strip()) for t in page.texts])
    stops = np.array([t.count(".") + t.count(",") for t in page.texts])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[: len(end)]

    text, links, nodes = below(own), below(own * np.array(page.link)), end - np.arange(len(end))
    siblings = np.bincount(parent[1:], minlength=len(end))[parent]
    some = np.maximum(text, 1)
    main, aside = np.array(page.main) & (marks > 1), np.array(page.aside) & (marks > 0)
    return np.stack([
        page.depth, np.log1p(text), links / some, nodes / some, text / max(text[0], 1), text / np.maximum(text[parent], 1), siblings, below(stops) / some,
        main, aside, np.full(len(end), main.any()), below(own * main) / some, below(own * aside) / some,
    ], axis=1).astype(float)


def node_labels(page: Page) -> np.ndarray:
    """Whether a node holds text that the page's own marks call its main text."""
    good = np.array([bool(t.strip()) for t in page.texts]) & np.array(page.main) & ~np.array(page.aside)
    sums = np.concatenate([[0], np.cumsum(good)])
    return sums[page.end] > sums[: len(good)]


class Model(NamedTuple):
    """Boosted trees and their weights."""

    trees: list[tuple[float, Node]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        def walk(node: Node, rows: np.ndarray) -> None:
            if isinstance(node, tuple):
                low = features[rows, node[0]] <= node[1]
                walk(node[2], rows[low])
                walk(node[3], rows[~low])
            else:
                total[rows] += 2 * weight * node

        total = np.zeros(len(features))
        for weight, tree in self.trees:
            walk(tree, np.arange(len(features)))
        return total


#: For pages like none that could be learned from: a node is main text unless it is marked as something else or is mostly links.
BY_LINKS = Model([(1.0, (9, 0.5, (2, 0.5, 1.0, -1.0), -1.0))])


def learn_main_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, trees: int = 12, depth: int = 4) -> Model:
    """Learn from the marks of at most ``sample_pages`` pages, those with the smallest hashes of their ids.

    Pages that mark their article teach what main text looks like, with the
    marks and with some or all of them hidden; so do copies in which a part of
    the article is marked as something else. Other pages are not drawn. When
    there is none to learn from, ``BY_LINKS`` decides.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = Page(html or "")
                labels = node_labels(page)
                inside = np.flatnonzero(labels & np.array(page.main))
                if not len(inside):
                    continue
                seen = [(node_features(page, marks), labels) for marks in range(3)]
                for node in inside[len(inside) // 3 :: max(1, len(inside) // 3)]:
                    kept, end = list(page.aside), page.end[node]
                    page.aside[node:end] = [True] * (end - node)
                    seen.append((node_features(page), node_labels(page)))
                    page.aside = kept
                for features, own in seen:
                    yield pa.RecordBatch.from_arrays([pa.array(features.tolist(), pa.list_(pa.float64())), pa.array(own.astype(float))], ["x", "label"])

    ensure_checkpoint_dir(pages.sparkSession)
    marked = F.col("html").rlike(f"(?i)<(?:[a-z][^<>]*[^a-z<>])?(?:{'|'.join(sorted(MAIN))})(?![a-z])")
    chosen = pages.where(marked).orderBy(F.xxhash64("page_id"), "page_id").select("html").limit(sample_pages)
    data = chosen.mapInArrow(rows, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label").checkpoint()
    if data.select("label").distinct().count() < 2:
        return BY_LINKS
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(data)
    return Model(list(zip(map(float, model.treeWeights), ensemble_trees(model.toDebugString))))


def main_text(page: Page, odds: np.ndarray) -> str:
    """The text of the most likely choice of nodes in which every chosen node's parent is chosen too.

    A subtree is worth its node's log odds and its children's worth where
    that is positive; it is left out when that is not positive.
    """
    worth = odds.tolist()
    for node in range(len(worth) - 1, 0, -1):
        if worth[node] > 0:
            worth[page.parent[node]] += worth[node]
    chosen, blocks = [worth[0] > 0], {}
    for node in range(1, len(worth)):
        chosen.append(chosen[page.parent[node]] and worth[node] > 0)
        if page.texts[node] and (chosen[node] or not page.texts[node].strip() and chosen[page.parent[node]]):
            blocks.setdefault(page.block[node], []).append(page.texts[node] + " " * (node in page.breaks))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole html.

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by line breaks. Null html, and pages without
    main text, give an empty text. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for first in range(0, batch.num_rows, 500):
                parsed = [Page(html or "") for html in batch.column("html").slice(first, 500).to_pylist()]
                features = [node_features(page) for page in parsed]
                odds = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts += map(main_text, parsed, odds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_main_text(pages))
