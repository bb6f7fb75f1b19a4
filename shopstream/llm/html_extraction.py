"""Main text of web pages.

A streaming parser turns a page into blocks of text and a tree of the elements
around them. Menus, footers, adverts and the like are left out by element and by
name, unless the named element holds the page's content. For the other blocks the
ratio of text to tags is smoothed with a Gaussian; blocks above a threshold form
the content clusters. The smallest element that holds all these clusters is the
article, and everything left in it is returned, short lines too. Headings and
paragraphs beside it belong to it as well, unless the page marks its article.

Parsing takes time in proportion to the page, however many tags are left open.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without article text; a header inside an article is its title.
SKIPPED = frozenset("head script style noscript template nav header footer aside button select textarea iframe object svg canvas audio video dialog menu".split())
_NAMES = r"adverts?|advertisements?|advertising|sponsor(?:ed|s)?|promo(?:tion|s)?|banner|sidebar|side-bar|menu|navbar|nav|navigation|breadcrumbs?|header|masthead|footer|comments?|respond|replies|disqus|notice|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|signup|share|sharing|social|related|recommended|complementary|contentinfo|search"
#: Names in class, id or role that mark parts of a page other than its article.
SKIPPED_NAMES = re.compile(rf"(?:^|[\s_-])(?:ads?|{_NAMES})(?:$|[\s_\d-])", re.IGNORECASE)
#: The same for a single paragraph or heading: "cookie-notice" is a notice, "notice-period" is not.
_SKIPPED_LINES = re.compile(rf"(?:^|[\s_-])(?:ads?(?:$|[\s_\d-])|(?:{_NAMES})[_\d-]*(?:$|\s))", re.IGNORECASE)
#: Names of an article's own header.
_TITLE_NAMES = re.compile(r"(?<![^\s])(?:entry|post|article|story|content|blog)[_-]+header(?![^\s])", re.IGNORECASE)
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tag is often missing; they hold no other blocks.
_LOOSE = _HEADINGS | frozenset("p li dt dd option tr td th thead tbody tfoot pre".split())
_ARTICLE = ("article", "main")
#: Elements that are parts of an article and never all of it.
_PARTS = _LOOSE | frozenset("blockquote ul ol dl figure".split())
#: How many times the text outside it a named element's content is, if it is the page's content.
_HOLDS_PAGE = 4
_RIGHTS = re.compile(r"©|\(c\)|copyright\b", re.IGNORECASE)


class Element(NamedTuple):
    """An element that holds blocks. Its number is its place in the page's list; parents come first."""

    number: int
    parent: int
    tag: str
    skipped: bool
    #: Number of the nearest element, itself included, whose name marks it as no part of the article; or 0.
    named: int
    in_article: bool


class Block(NamedTuple):
    text: str
    #: Tags since the block before.
    tags: int
    #: Number of the element around it.
    element: int
    #: Whether most of its text is links.
    links: bool


class _Page(HTMLParser):
    """Collects a page's blocks and elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, 0, "", False, 0, False)]
        self.open = [self.elements[0]]
        self.open_tags: Counter[str] = Counter()
        self.inline: list[tuple[str, bool]] = []
        self.inline_tags: Counter[str] = Counter()
        self.inline_skipped = 0
        self.text: list[str] = []
        self.tags = self.linked = 0
        self.blocks: list[Block] = []

    def _end_block(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            self.blocks.append(Block(text, self.tags, self.open[-1].number, 2 * self.linked > len(text)))
            self.tags = 0
        self.text, self.linked = [], 0

    def _close_inline(self) -> str:
        tag, skip = self.inline.pop()
        self.inline_tags[tag] -= 1
        self.inline_skipped -= skip
        return tag

    def _close(self) -> str:
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag in VOID:
            if tag not in ("img", "wbr"):
                self.text.append(" ")
            return
        given, around = dict(attrs), self.open[-1]
        names = _TITLE_NAMES.sub("", " ".join(given.get(k) or "" for k in ("class", "id", "role")))
        skip = "hidden" in given or (tag in SKIPPED and not (tag == "header" and around.in_article))
        named = tag == "form" or bool(names.strip() and (_SKIPPED_LINES if tag in _LOOSE else SKIPPED_NAMES).search(names))
        if tag in INLINE:
            self.inline.append((tag, skip or named))
            self.inline_tags[tag] += 1
            self.inline_skipped += skip or named
            return
        self._end_block()
        if tag in ("body", "html"):
            skip = named = False
        while self.inline and not (tag in _LOOSE and self.inline[-1][1]):
            self._close_inline()
        if tag in _LOOSE and around.tag in _LOOSE:
            self._close()
            around = self.open[-1]
        number = len(self.elements)
        self.elements.append(Element(number, around.number, tag, skip or around.skipped, number if named else around.named, around.in_article or tag in _ARTICLE))
        self.open.append(self.elements[-1])
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in SKIPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            while self.inline_tags[tag] and self._close_inline() != tag:
                pass
            return
        self._end_block()
        if self.open_tags[tag]:
            while self._close() != tag:
                pass
            while self.inline:
                self._close_inline()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped and not self.inline_skipped:
            self.text.append(data)
            if self.inline_tags["a"]:
                self.linked += len(data)

    def read(self, html: str) -> tuple[list[Block], list[Element]]:
        self.feed(html)
        self.close()
        self._end_block()
        return self.blocks, self.elements


def content_clusters(text: np.ndarray, tags: np.ndarray, spread: float = 1.0) -> np.ndarray:
    """Blocks whose smoothed text-to-tag ratio reaches the ratios' standard deviation."""
    ratio = text / np.maximum(tags, 1)
    reach = np.arange(-int(3 * spread), int(3 * spread) + 1)
    kernel = np.exp(-(reach**2) / (2 * spread**2))
    around = np.convolve(np.pad(ratio, -reach[0], mode="edge"), kernel / kernel.sum(), mode="valid")
    return around >= ratio.std() - 1e-9


def _content(blocks: list[Block]) -> list[int]:
    """Length of each block's text, 0 outside the content clusters."""
    if not blocks:
        return []
    size = np.array([len(b.text) for b in blocks], np.int64)
    return np.where(content_clusters(size, np.array([b.tags for b in blocks])), size, 0).tolist()


def _unnamed(blocks: list[Block], elements: list[Element]) -> list[Block]:
    """Blocks outside the elements that a name or a form marks as no part of the article.

    If nearly all content is in one such element, the name says nothing about
    it, nor do those of the elements around it.
    """

    def outside(holding: set[int]) -> list[Block]:
        left, tags = [], 0
        for b in blocks:
            tags += b.tags
            if elements[b.element].named in holding:
                left.append(b._replace(tags=tags))
                tags = 0
        return left

    left = outside({0})
    if len(left) == len(blocks):
        return left
    free = _content(left)
    if any(n and elements[b.element].in_article for n, b in zip(free, left, strict=True)):
        return left
    inside: Counter[int] = Counter()
    for n, b in zip(_content(blocks), blocks, strict=True):
        if named := elements[b.element].named:
            inside[named] += n
    most, size = inside.most_common(1)[0]
    if size <= _HOLDS_PAGE * sum(free):
        return left
    holding = {0}
    while most:
        holding.add(most)
        most = elements[elements[most].parent].named
    return outside(holding)


def main_text(html: str) -> str:
    """The article's text; its blocks are joined by one space."""
    blocks, elements = _Page().read(html)
    blocks = _unnamed(blocks, elements)
    if not blocks:
        return ""
    content = _content(blocks)
    total = sum(content)
    weight = [0] * len(elements)
    for n, b in zip(content, blocks, strict=True):
        weight[b.element] += n
    for e in reversed(elements[1:]):
        weight[e.parent] += weight[e.number]
    around = [elements[blocks[content.index(max(content))].element]]
    while around[-1].number:
        around.append(elements[around[-1].parent])
    around.reverse()
    # An element marked as the article needs most of the content, any other all of it.
    region = next((e for e in around if e.tag in _ARTICLE and weight[e.number] >= 0.6 * total), None)
    marked = region is not None
    if not marked:
        for e in around:
            if e.tag in _PARTS or weight[e.number] < total:
                break
            region = e
    inside = [False] * len(elements)
    for e in elements:
        inside[e.number] = e is region or inside[e.parent]

    def beside(b: Block) -> bool:
        tag = elements[b.element].tag
        return not marked and (tag == "p" or tag in _HEADINGS) and not b.links and not _RIGHTS.match(b.text)

    return " ".join(b.text for b in blocks if inside[b.element] or beside(b))


def extract_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages``, with ``text`` and ``n_chars`` after them.

    ``text`` is the main text of column ``html``, empty if there is none or html
    is null; ``n_chars`` counts its characters. Columns of these names in
    ``pages`` are replaced. Rows may repeat; each gets its own result.
    """

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    own = [F.col(f"`{c}`") for c in pages.columns if c not in ("text", "n_chars")]
    found = pages.select(*own, texts(F.coalesce(F.col("html"), F.lit(""))).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
