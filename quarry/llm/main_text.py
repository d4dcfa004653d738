"""Main text of web pages from flat text blocks and a small decision tree.

A page is read as a flat list of text blocks.  Each block is described by its
length and link density, those of the blocks before and after it, and the kind
of page region that holds it.  A decision tree trained on ``EXAMPLES`` keeps or
drops the block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, sliced

# Elements of a head whose content is not markup.
_RAW = "|".join(rf"<{tag}\b[^>]*+(?<!/)>.*?</{tag}\s*>" for tag in ("script", "style", "title"))
# Comments; the head, which ends at the body if its end tag is left out; elements
# whose content is never text of the page; tags.  A head with neither end is read
# like the rest of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<head\b[^>]*+>(?:[^<]++|<!--.*?-->|" + _RAW + r"|(?!</head\b|<body\b)<)*+(?:</head\s*>|(?=<body\b))"
    r"|<(?P<hidden>script|style|title|noscript|template|svg|math|textarea|select|iframe|object|canvas|audio|video)\b[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>[^<>\"']*+(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*+)*+)>"
    r"|</?[a-z!?][^<>]*+>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements that run inside a line of text; every other tag ends a block.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag is often left out: they end where one of their siblings
# begins, and never beyond the element that holds them all.
_SIBLINGS = {
    tag: (siblings, parents)
    for siblings, parents in (({"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dl"}), ({"td", "th"}, {"tr", "table"}), ({"tr"}, {"table"}))
    for tag in siblings
}
_OUTER = {"html", "head", "body", "main", "article"}
_ASIDE_TAGS = set("nav header footer aside form menu dialog button fieldset".split())
_ASIDE_NAMES = set(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs bottombar byline comment comments complementary consent contentinfo "
    "cookie cookies copyright disclaimer discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notification overlay pager pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe tags teaser toolbar topbar widget".split()
)
# Of those, the ones that also name a page's layout, as in "content-sidebar-wrap".
_LAYOUT_NAMES = set("ad ads banner bottombar footer header menu nav navbar navigation sidebar toolbar topbar".split())
# What follows these in a class name is a property of the page, as in "has-sidebar".
_PROPERTY = re.compile(r"\b(?:has|not?|with|without)\b.*")

# How surely an element lies in an aside region.
_PERHAPS, _SURELY = 1, 2

# How surely an element holds the page's article: its main part may also hold menus.
_MAIN, _ARTICLE = 1, 2

# Labelled blocks: inside an aside region, in the main part (1) or an article (2), words and
# link density of the block, then of the one before and the one after; main text?
EXAMPLES = [
    (1, 0, 6, 1.0, 0, 0.0, 12, 0.0, 0),
    (1, 0, 40, 0.1, 5, 1.0, 60, 0.0, 0),
    (1, 1, 12, 0.0, 80, 0.0, 70, 0.0, 0),
    (1, 1, 90, 0.0, 60, 0.0, 60, 0.0, 0),
    (1, 1, 3, 1.0, 80, 0.0, 0, 0.0, 0),
    (1, 0, 150, 0.0, 100, 0.0, 0, 0.0, 0),
    (1, 0, 4, 0.0, 0, 0.0, 0, 0.0, 0),
    (1, 1, 1, 0.0, 1, 0.0, 1, 0.0, 0),
    (0, 1, 8, 0.0, 0, 0.0, 80, 0.0, 1),
    (0, 1, 80, 0.0, 8, 0.0, 60, 0.1, 1),
    (0, 1, 1, 0.0, 60, 0.0, 45, 0.0, 1),
    (0, 1, 1, 0.0, 1, 1.0, 0, 0.0, 1),
    (0, 1, 2, 0.0, 4, 1.0, 4, 1.0, 1),
    (0, 1, 50, 0.3, 2, 0.0, 9, 1.0, 1),
    (0, 1, 9, 0.5, 60, 0.0, 60, 0.0, 1),
    (0, 1, 5, 1.0, 70, 0.0, 60, 0.0, 1),
    (0, 1, 5, 1.0, 5, 1.0, 5, 1.0, 0),
    (0, 1, 3, 1.0, 40, 0.0, 4, 1.0, 0),
    (0, 1, 4, 1.0, 4, 1.0, 0, 0.0, 0),
    (0, 2, 5, 1.0, 5, 1.0, 5, 1.0, 1),
    (0, 2, 3, 1.0, 40, 0.0, 4, 1.0, 1),
    (0, 2, 4, 1.0, 4, 1.0, 0, 0.0, 1),
    (0, 2, 60, 0.0, 4, 1.0, 50, 0.0, 1),
    (1, 2, 60, 0.0, 50, 0.0, 50, 0.0, 0),
    (1, 2, 3, 1.0, 50, 0.0, 0, 0.0, 0),
    (0, 0, 60, 0.0, 3, 1.0, 50, 0.0, 1),
    (0, 0, 25, 0.1, 50, 0.0, 30, 0.0, 1),
    (0, 0, 30, 0.0, 2, 1.0, 3, 1.0, 1),
    (0, 0, 5, 0.0, 40, 0.0, 50, 0.0, 1),
    (0, 0, 7, 0.0, 2, 1.0, 90, 0.0, 1),
    (0, 0, 6, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 12, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 2, 1.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 3, 1.0, 0, 0.0, 60, 0.0, 0),
    (0, 0, 25, 0.8, 2, 1.0, 5, 1.0, 0),
    (0, 0, 60, 0.9, 50, 0.0, 50, 0.0, 0),
    (0, 0, 4, 0.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 6, 0.0, 3, 1.0, 5, 0.8, 0),
]


@dataclass
class Node:
    """A question on one feature, or (without branches) an answer."""

    keep: bool
    feature: int = 0
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def train(examples: list[tuple[float, ...]]) -> Node:
    """Grow a binary tree by Gini impurity until every leaf is pure (or its
    rows are alike)."""
    rows = np.array(examples, float)
    x, y = rows[:, :-1], rows[:, -1]
    node = Node(keep=bool(y.mean() >= 0.5))
    best = None
    for feature in range(x.shape[1]) if 0 < y.mean() < 1 else ():
        values = np.unique(x[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit, low
    if best:
        _, node.feature, node.limit, low = best
        node.low, node.high = train(rows[low]), train(rows[~low])
    return node


def keeps(node: Node, features: tuple[float, ...]) -> bool:
    while node.low is not None:
        node = node.low if features[node.feature] <= node.limit else node.high
    return node.keep


@dataclass
class Block:
    """Text of one region between two block-level tags."""

    aside: bool
    article: int
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    links: float = 0.0

    def close(self) -> Block:
        words = "".join(self.parts).split()
        self.text, self.words = " ".join(words), len(words)
        if self.linked:
            self.links = min(1.0, len(" ".join(self.linked).split()) / max(len(words), 1))
        return self


def _region(tag: str, attributes: str, aside: int, article: int) -> tuple[int, int]:
    """Region of an element's content, from the region around it.

    The page's main element is never part of an aside.  Nor is an article whose
    wrapper only has a layout name or is a form, as some sites wrap whole pages.
    """
    if tag == "main":
        return 0, max(article, _MAIN)
    if tag == "article":
        return aside if aside == _SURELY else 0, _ARTICLE
    if tag in _OUTER or aside == _SURELY:
        return aside, article
    if tag in _ASIDE_TAGS:
        return _PERHAPS if tag == "form" else _SURELY, article
    for found in _ATTRIBUTE.findall(attributes) if attributes else ():
        for name in " ".join(found).split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            known = _ASIDE_NAMES.intersection(_PROPERTY.sub("", " ".join(words)).split())
            if known:
                aside = max(aside, _PERHAPS if len(words) > 1 and known <= _LAYOUT_NAMES else _SURELY)
    return aside, article


def _end(stack: list[tuple[str, int, int]], tags: set[str], within: set[str]) -> None:
    """End the innermost open element of ``tags``, with all that it holds,
    but none outside the innermost element of ``within``."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth][0] in tags:
            del stack[depth:]
            return
        if stack[depth][0] in within:
            return


def _end_inline(stack: list[tuple[str, int, int]], tag: str) -> None:
    """End an inline element, if it is open inside the innermost block."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth][0] == tag:
            del stack[depth:]
            return
        if stack[depth][0] not in _INLINE:
            return


def blocks(html: str) -> list[Block]:
    """The page's non-empty text blocks in order."""
    out: list[Block] = []
    stack = [("", 0, 0)]
    # The blocks of the current line, by region: an inline element of another
    # region stands apart and does not cut the text around it in two.
    line: dict[tuple[bool, int], Block] = {}
    paragraph, in_link, at = 0, False, 0

    def add(text: str) -> None:
        if not text:
            return
        text = unescape(text) if "&" in text else text
        region = stack[-1][1] > 0, stack[-1][2]
        if region not in line:
            line[region] = Block(*region)
            out.append(line[region])
        line[region].parts.append(text)
        if in_link:
            line[region].linked.append(text)
        if len(line) > 1 and (text[0].isspace() or text[-1].isspace()):
            for other in line.keys() - {region}:
                line[other].parts.append(" ")

    for found in _MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["close"]
        if not tag or tag in ("a", "img", "wbr"):
            continue
        inline = tag in _INLINE
        if not inline:
            line = {}
            if paragraph and (tag not in _VOID or tag == "hr"):
                # A paragraph ends here with all that it holds.
                del stack[paragraph:]
                paragraph = 0
        if tag in _VOID:
            continue
        siblings, parents = _SIBLINGS.get(tag, (set(), set()))
        if not found["close"]:
            if not found["attributes"].endswith("/"):
                if siblings:
                    _end(stack, siblings, parents)
                if tag == "p":
                    paragraph = len(stack)
                stack.append((tag, *_region(tag, found["attributes"], *stack[-1][1:])))
        elif inline:
            _end_inline(stack, tag)
        elif tag != "p":
            _end(stack, {tag}, parents)
    add(html[at:])
    return [b for b in out if b.close().text]


def main_text(html: str, tree: Node) -> str:
    """Kept blocks in page order, joined by one space."""
    found = blocks(html)
    edge = Block(False, 0)
    kept = []
    for before, block, after in zip([edge, *found], found, [*found[1:], edge]):
        features = (block.aside, block.article, block.words, block.links, before.words, before.links, after.words, after.links)
        if keeps(tree, features):
            kept.append(block.text)
    return " ".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree = train(EXAMPLES)
    for batch in sliced(batches, "html"):
        texts = [main_text(html.as_py(), tree) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page's whole HTML.

    Character references are decoded and white space inside a block becomes
    one space.  Null, empty and text-free pages give an empty text; plain text
    without markup is one block; repeated rows are extracted each.
    """
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return html.mapInArrow(_extract, "page_id long, url string, text string")


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length in code points for the whole ``pages`` table."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
