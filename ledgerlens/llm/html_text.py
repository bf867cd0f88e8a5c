"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is read as a flat run of text blocks, without building a document tree. Each block is
described by its number of words and the share of them in links, by the same two figures of
the blocks before and after it (Kohlschütter et al., 2010), and by the part of the page it
lies in. The tree is trained on ``html_blocks.csv``, hand-labelled blocks of typical pages.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from functools import cache
from html import unescape
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, texts_of

# Comments, elements whose content isn't page text, and tags. Unclosed ones reach to the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg\b[^>]*/>
    |<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^"'>])*+)>
    |<[/!?a-z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark"
    " q rp rt ruby s samp small source span strike strong sub sup td th time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
SITE_PARTS = frozenset("nav header footer aside menu dialog button".split())
ATTRIBUTE = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Words in a class, id or role that mark what isn't the article.
MARKED = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|"
    r"cookies?|consent|notice|alert|popup|modal|menu|nav\w*|breadcrumbs?|sidebar|widget|related|share|"
    r"social|newsletter|subscri\w*|login|signup|comments?|replies|disqus|footer|contentinfo|search)(?![a-z])"
)
# Names that say how a page is laid out around an element, not what the element holds.
LAYOUT = re.compile(r"(?:has|no|with|without|is)[-_].*|.*[-_](?:page|enabled|disabled|layout|template)")
# Parts of a page, from the least to the most likely to hold the article.
REGIONS = ("marked", "site", "form", "plain", "article")


class Block(NamedTuple):
    text: str
    region: str
    words: int
    linked_words: int


def flat_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order. Inline tags, line breaks and table cells don't end
    a block; all other tags do. A link may go on over several blocks, but if it isn't closed it
    ends with the element it began in."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    link_depth = link_item = items = 0
    open_tags: list[tuple[str, str]] = []
    region = "plain"

    def close_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append(Block(" ".join(words), region, len(words), min(linked, len(words))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(text := unescape(raw))
            linked += len(text.split()) if in_link else 0

    at = 0
    for m in MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m["close"] and "href" in m["attributes"].lower()
                link_depth, link_item = len(open_tags), items
            if tag in ("br", "td", "th"):
                parts.append(" ")
            continue
        close_block()
        if tag in ("p", "li"):  # often not closed, so they are only counted
            items += not m["close"]
            in_link = in_link and not (m["close"] and link_item == items)
        elif m["close"]:
            depth = next((i for i in reversed(range(len(open_tags))) if open_tags[i][0] == tag), None)
            if depth is not None:
                region = open_tags[depth][1]
                del open_tags[depth:]
                in_link = in_link and link_depth <= depth
        elif tag not in EMPTY and tag not in ("html", "body"):
            open_tags.append((tag, region))
            region = _region(tag, m["attributes"], region)
    add(html[at:])
    close_block()
    return blocks


def is_marked(attributes: str) -> bool:
    """Whether an element's class, id or role says that it isn't part of the article."""
    names = " ".join(v.strip("\"'") for v in ATTRIBUTE.findall(attributes)).lower().split()
    return any(MARKED.search(name) and not LAYOUT.fullmatch(name) for name in names)


def _region(tag: str, attributes: str, around: str) -> str:
    """The part of the page that an element opens inside another part. A page has one ``main``,
    so it counts wherever it is; an ``article`` may also be a comment or a teaser, but not where
    a form is put around the whole page."""
    marked = is_marked(attributes)
    if tag == "main" and not marked:
        return "article"
    if around in ("site", "marked"):
        return around
    if marked:
        return "marked"
    if tag == "article":
        return "article"
    if tag == "form" or around == "form":
        return "form"
    if tag in SITE_PARTS and not (tag == "header" and around == "article"):
        return "site"
    return around


def features(words: np.ndarray, linked: np.ndarray, region: np.ndarray) -> np.ndarray:
    """A row for each block of one page: words and link density of it, of the block before and
    of the block after, then the place of its region in ``REGIONS``.

    At the edge of a page a block stands in for its missing neighbour, so that the edge itself
    says nothing about it: an article may be the first or last thing on a page."""
    own = np.stack([words, linked / np.maximum(words, 1)], axis=1).astype(float)
    around = [own, np.concatenate([own[:1], own[:-1]]), np.concatenate([own[1:], own[-1:]])]
    return np.concatenate([*around, region[:, None]], axis=1)


class Tree(NamedTuple):
    """A decision tree: rows with ``column`` at most ``cut`` go left. A leaf has no column."""

    main: bool
    column: int = -1
    cut: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.left is None or self.right is None:
            return np.full(len(rows), self.main)
        low = rows[:, self.column] <= self.cut
        out = np.empty(len(rows), bool)
        out[low] = self.left.predict(rows[low])
        out[~low] = self.right.predict(rows[~low])
        return out


def grow(rows: np.ndarray, main: np.ndarray, depth: int = 6, least_rows: int = 3) -> Tree:
    """The tree that splits labelled rows by the greatest fall of Gini impurity, with at least
    ``least_rows`` on either side."""
    leaf = Tree(bool(main.mean() >= 0.5))
    if depth == 0 or main.all() or not main.any():
        return leaf
    best, found = 2 * main.mean() * (1 - main.mean()) * len(main), None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= cut
            if min(low.sum(), (~low).sum()) < least_rows:
                continue
            impurity = sum(2 * s.mean() * (1 - s.mean()) * len(s) for s in (main[low], main[~low]))
            if impurity < best - 1e-9:
                best, found = impurity, (column, float(cut), low)
    if found is None:
        return leaf
    column, cut, low = found
    children = [grow(rows[s], main[s], depth - 1, least_rows) for s in (low, ~low)]
    return Tree(leaf.main, column, cut, *children)


@cache
def block_classifier() -> Tree:
    """The tree trained on the labelled table beside this module."""
    with (files(__package__) / "html_blocks.csv").open(encoding="utf-8") as f:
        table = list(csv.DictReader(f))
    rows = []
    for page in sorted({r["page"] for r in table}):
        own = [r for r in table if r["page"] == page]
        words, linked = (np.array([int(r[k]) for r in own]) for k in ("words", "linked_words"))
        rows.append(features(words, linked, np.array([REGIONS.index(r["region"]) for r in own])))
    labels = [r["main"] == "1" for r in sorted(table, key=lambda r: r["page"])]
    return grow(np.concatenate(rows), np.array(labels))


def main_text(html: str, classifier: Tree) -> str:
    """The blocks of a page that belong to its article, one to a line."""
    blocks = flat_blocks(html)
    if not blocks:
        return ""
    words, linked = (np.array([b[k] for b in blocks]) for k in (2, 3))
    rows = features(words, linked, np.array([REGIONS.index(b.region) for b in blocks]))
    return "\n".join(b.text for b, main in zip(blocks, classifier.predict(rows)) if main)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole ``html``.

    The article stays whole: its blocks in page order, one to a line, with character
    references decoded and white space inside a block turned into single spaces. A null or
    empty page, or one without an article, gives an empty text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = block_classifier()
        for block in text_blocks(batches, "html"):
            texts = [main_text(h, classifier) for h in texts_of(block, "html")]
            yield pa.record_batch(
                [block["page_id"], block["url"], pa.array(texts, pa.string())],
                ["page_id", "url", "text"],
            )

    texts = pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
