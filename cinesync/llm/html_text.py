"""Main text of web pages: the stretch of words and tags with the highest total score.

Words score positive and tags negative. How much, depends on the element: pages that mark
their own article show how often each element's words and tags belong to it, which serves the pages
that do not. One linear scan finds the best stretch, and elements inside it that are no article
text are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesync.llm.arrow import short_batches

# The inside of a tag. A quoted value may hold anything; a quote elsewhere is a character like others.
ATTRIBUTES = r"""((?:[^<>"'=]|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)"""
HIDDEN = "script|style|title|textarea|noscript|template|iframe|svg"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{HIDDEN})\b{ATTRIBUTES}(?<=/)>|<({HIDDEN})\b.*?(?:</\2\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+){ATTRIBUTES}>|<[!?][^<>]*+>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
# Elements that stay inside a line of text.
INLINE = frozenset("a abbr b bdi bdo br big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, words in class, id or role attributes, and beginnings of such words that mark what is no article text.
ASIDE = frozenset("nav aside footer form button select option menu dialog head".split())
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disclaimer footer header masthead menu nav navbar navigation newsletter notice notices popup promo "
                        "related share sharing sidebar signup social sponsor sponsored subscribe widget".split())
ASIDE_STEMS = ("advert", "breadcrumb", "comment", "consent", "cookie", "disclaimer", "footer", "header", "masthead", "newsletter", "notice",
               "popup", "sidebar", "sponsor", "subscri")
ARTICLE = frozenset(["article", "main"])
# Elements around the article; their names tell of the page's layout, such as "has-sidebar".
FRAME = frozenset(["html", "body", *ARTICLE])
# A tag that is never part of an article costs as much as this many article words.
TAG_COST = 40.0
BUCKETS = 1 << 22


class Piece(NamedTuple):
    """A run of text or a tag; ``element`` is the innermost block element, or the tag's own key.

    ``aside`` marks what lies in an element that is no article text, ``labelled`` what lies in a
    marked article.
    """

    element: str
    text: str | None
    aside: bool
    labelled: bool
    breaks: bool


class Region(NamedTuple):
    """An element whose kind or names say that it is no article text; ``certain`` if its kind does."""

    parent: int
    element: str
    certain: bool


def against(words: set[str]) -> set[str]:
    """Those of the names of an element that mark it as no article text."""
    return {word for word in words if word in ASIDE_NAMES or word.startswith(ASIDE_STEMS)}


def element_key(name: str, attributes: str, frame: bool) -> tuple[str, bool]:
    """The element with the names it goes by, and whether these mark it as no article text."""
    words = {w for m in NAMES.finditer(attributes) for w in WORD.findall("".join(filter(None, m.groups())).lower())} \
        if "=" in attributes else set()
    if frame:
        words -= against(words)
    return ".".join([name, *sorted(words)]), name in ASIDE or bool(against(words))


def pieces(html: str) -> list[Piece]:
    """Tags and runs of text in page order; comments, scripts and styles count as one tag each."""
    # Name, key, innermost region and outermost marked article of each open element; 0 is none.
    stack: list[tuple[str, str, int, int]] = [("", "", 0, 0)]
    regions = [Region(0, "", False)]
    articles = [0]  # the region around each
    mains: list[int] = []
    parts: list[tuple[str, str | None, int, int, bool, bool]] = []
    at, link = 0, False
    unclosed: Counter[str] = Counter()
    for found in TAG.finditer(html):
        if found.start() > at:
            parts.append((stack[-1][1], html[at : found.start()], *stack[-1][2:], False, link))
        at = found.end()
        name = (found[4] or found[2] or "!").lower()
        if name in INLINE:
            if name == "br":
                parts.append(("br", " ", *stack[-1][2:], False, link))
            elif name == "a":
                link = not found[3]
            continue
        link = False
        if found[3]:
            depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name) if unclosed[name] else 0
            parts.append((f"/{stack[depth][1] or name}", None, stack[depth or -1][2],
                          0 if name in ARTICLE else stack[depth][3], True, False))
            if depth:
                unclosed.subtract(element[0] for element in stack[depth:])
                del stack[depth:]
            continue
        # The names of an article inside another one do count: it may be a comment or a teaser.
        frame = name in FRAME and not (name == "article" and unclosed[name])
        key, aside = element_key(name, found[5] or "", frame)
        if name == "p" and stack[-1][0] == "p":
            stack.pop()
            unclosed["p"] -= 1
        region, article = stack[-1][2:]
        parts.append((key, None, region, article, found[4] is not None, False))
        if found[4] and name not in VOID:
            unclosed[name] += 1
            if name == "main":
                mains.append(region)
            if name in ARTICLE and not article:
                article = len(articles)
                articles.append(region)
            if aside:
                regions.append(Region(region, key, regions[region].certain or name in ASIDE and name != "form"))
                region = len(regions) - 1
            stack.append((name, key, region, article))
    if at < len(html):
        parts.append((stack[-1][1], html[at:], *stack[-1][2:], False, link))
    aside = aside_regions(parts, regions, articles, mains)
    # An element that turns out to hold the article goes without the names that spoke against it.
    plain = [element_key(r.element.partition(".")[0], f'class="{r.element.partition(".")[2]}"', True)[0] for r in regions]
    return [Piece(plain[region] if text and region and not aside[region] and element == regions[region].element else element,
                  text, aside[region], article > 0, breaks) for element, text, region, article, breaks, _ in parts]


def aside_regions(parts: list[tuple[str, str | None, int, int, bool, bool]], regions: list[Region], articles: list[int],
                  mains: list[int]) -> list[bool]:
    """Whether each region is no article text.

    Names and forms do not count against an element that holds the main element, the longest
    marked article, or most of the page's words. Words of links and of menus, footers and the like
    are left out of this. A marked article shorter than the text outside all regions is a teaser.
    """
    if len(regions) == 1:
        return [False]
    words, marked, free = [0] * len(regions), [0] * len(articles), 0
    for _, text, region, article, _, link in parts:
        if text and not link and not regions[region].certain:
            n = len(text.split())
            words[region] += n
            marked[article] += n
            free += 0 if region or article else n
    for at in range(len(regions) - 1, 0, -1):
        words[regions[at].parent] += words[at]
    content = {at for at, n in enumerate(words) if 2 * n > words[0]}
    longest = max(range(1, len(articles)), key=marked.__getitem__, default=0)
    for at in [*mains, articles[longest] if marked[longest] >= free else 0]:
        while at:
            content.add(at)
            at = regions[at].parent
    aside = [False]
    for at, region in enumerate(regions[1:], 1):
        aside.append(aside[region.parent] or region.certain or at not in content)
    return aside


def default_share(key: str) -> float:
    """The share of an element that is article text, where no labelled page has it."""
    name, *words = key.lstrip("/").split(".")
    return 0.02 if name in ASIDE or name in ARTICLE or against(set(words)) else 0.9


def bucket(element: str) -> int:
    return crc32(element.encode()) % BUCKETS


class Shares:
    """How often elements belong to the article, by the hash of each; tags are named with a leading "<"."""

    def __init__(self, table: np.ndarray) -> None:
        self.table = table

    def get(self, element: str) -> float | None:
        share = self.table.item(bucket(element))
        return None if share != share else share


def learn_shares(pages: DataFrame, html_col: str = "html") -> Shares:
    """How often each element belongs to the article, over all pages that mark theirs.

    Text elements and tags are counted by their hash inside the tasks and summed. So every element
    of every page counts, and neither tasks nor the result grow with the number of elements.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((BUCKETS, 2), dtype=np.int64)
        for batch in batches:
            for html in batch.column(0).to_pylist():
                if html and ("<article" in html or "<main" in html):
                    found = [2 * bucket(p.element if p.text is not None else "<" + p.element) + p.labelled
                             for p in pieces(html) if not p.aside]
                    np.add.at(counts.reshape(-1), found, 1)
        used = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[used].T)], names=["bucket", "outside", "inside"])

    counted = pages.select(html_col).mapInArrow(count, "bucket long, outside long, inside long")
    share = (F.sum("inside") + 0.02) / (F.sum("inside") + F.sum("outside") + 0.04)
    rows = counted.groupBy("bucket").agg(share.cast("float").alias("share")).toArrow()
    table = np.full(BUCKETS, np.nan, dtype=np.float32)
    table[rows["bucket"].to_numpy()] = rows["share"].to_numpy()
    return Shares(table)


def main_text(html: str, shares: Shares | dict[str, float]) -> str:
    """The best-scoring stretch of a page, as blocks with an empty line between them.

    Where the page marks an article that has text, its own pieces count fully and others not at
    all. An element that is no article text costs as one tag, whatever it holds.
    """
    parts = pieces(html)
    marked = any(p.labelled and p.text and not p.aside and not p.text.isspace() for p in parts)
    best = total = 0.0
    first = start = end = 0
    for at, piece in enumerate(parts):
        if piece.text is None:
            share = (piece.aside or piece.labelled) if marked or piece.aside else shares.get("<" + piece.element)
            total -= 0.001 + TAG_COST * (1 - (default_share(piece.element) if share is None else share)) ** 2
        elif not piece.aside and (words := len(piece.text.split())):
            share = piece.labelled if marked else shares.get(piece.element)
            total += words * (default_share(piece.element) if share is None else share) ** 2
        if total <= 0:
            total, first = 0.0, at + 1
        elif total > best:
            best, start, end = total, first, at + 1
    blocks, block = [], []
    for piece in [*parts[start:end], Piece("", None, False, False, True)]:
        if piece.text is not None and not piece.aside:
            block.append(piece.text)
        elif piece.breaks:
            if text := " ".join(unescape("".join(block)).split()):
                blocks.append(text)
            block = []
    return "\n\n".join(blocks)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col`` with the main text of every page to its other columns, without the html.

    Null, empty and wordless pages give an empty text. A column that already has the name of the
    result is replaced. Rows stay as they are, also repeated ones, and texts are never cut.
    """
    short_batches(pages.sparkSession)
    shares = pages.sparkSession.sparkContext.broadcast(learn_shares(pages, html_col))
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, shares.value) if html else "" for html in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())],
                                             names=[*kept, text_col])

    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html_col}`"))
    schema = source.drop(html_col).withColumn(text_col, F.lit("")).schema
    return source.mapInArrow(extract, schema)
