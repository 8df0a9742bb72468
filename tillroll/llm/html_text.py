"""Main text of web pages.

The standard library's parser reads a page as a stream of events. Each block of text becomes a line
with its text-to-tag ratio; the ratios are smoothed with a Gaussian, and lines above the threshold
form the clusters that point at the page's content. The element that holds most of the clustered text
is then returned as a whole, so that a short paragraph between long ones is never lost. Page
furniture (menus, headers, footers, notices, adverts, forms, comments) is left out by its markup. Where no
element is marked as the content, all that can hold text compete; lists of links go, and text outside the
chosen element stays only if it is as dense as the text inside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
HIDDEN = set("head script style noscript template svg math iframe object canvas audio video title".split())
FURNITURE = set("nav footer aside form button select textarea menu dialog".split())
CONTENT = {"article", "main"}
#: Elements that can hold the content of a page, or a part of the page beside it.
CONTAINERS = set("article body center div main section table td".split())
LISTS = CONTAINERS | set("dl ol ul".split())
#: Words that name page furniture as the first or last part of a class or id.
FURNITURE_NAMES = set(
    "ad ads adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Readers' comments can be longer than the text; no other furniture is.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
FURNITURE_ROLES = set("alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
NOT_NAMES = {"has", "no", "with", "without"}
#: A start tag that closes these open elements where their end tags were left out.
IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SPACE = re.compile(r"\s+")


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_content: bool) -> bool:
    """Whether an element is page furniture by its tag, its role, or because it is hidden."""
    if tag in FURNITURE or tag == "header" and not in_content:
        return True
    if tag in CONTENT and not in_content or tag in ("html", "body"):
        return False
    return any(
        name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and (value or "").lower() in FURNITURE_ROLES
        for name, value in attrs
    )


def _furniture_names(tag: str, attrs: list[tuple[str, str | None]], in_content: bool) -> set[str]:
    """The words in an element's classes and id that name page furniture."""
    if tag in CONTENT and not in_content or tag in ("html", "body"):
        return set()
    words = " ".join(value or "" for name, value in attrs if name in ("class", "id")).lower().split()
    parts = [re.split(r"[-_]+", word) for word in words]
    return {end for part in parts if part[0] not in NOT_NAMES for end in (part[0], part[-1]) if end in FURNITURE_NAMES}


class _Lines(HTMLParser):
    """Collects the lines of a page: text, tags seen, and the elements that hold the line."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, whether its text is left out
        self.parents, self.kinds = [0], [""]
        self.lines: list[tuple[str, int, int]] = []  # text, tags, number of the element
        self.links: list[int] = []  # characters of each line that are links
        self.in_link, self.linked = False, 0
        self.named: list[int] = []  # elements that are furniture by name alone
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := SPACE.sub(" ", "".join(self.text)).strip():
            self.lines.append((text, max(1, self.tags), self.open[-1][1]))
            self.links.append(self.linked)
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_line()
        self.in_link = self.in_link or tag == "a"
        judged = tag in BLOCKS or tag in HIDDEN or tag in FURNITURE
        if tag in VOID or not judged and not attrs:
            return
        if ends := IMPLIED_ENDS.get(tag):
            if self.open[-1][0] in ends:
                self.open.pop()
        in_content = any(self.kinds[n] in CONTENT for _, n, _ in self.open)
        names = _furniture_names(tag, attrs, in_content)
        if tag == "p" or not judged and not names and not _is_furniture(tag, attrs, True):
            return
        # A block that is named like furniture may be what holds the page; that shows when all is read.
        doubtful = tag in BLOCKS and names and not names & COMMENT_NAMES
        left_out = self.open[-1][2] or tag in HIDDEN or _is_furniture(tag, attrs, in_content) or bool(names) and not doubtful
        if doubtful and not left_out:
            self.named.append(len(self.kinds))
        self.parents.append(self.open[-1][1])
        self.kinds.append(tag)
        self.open.append((tag, len(self.kinds) - 1, left_out))

    def handle_startendtag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")

    def handle_endtag(self, tag):
        self.tags += 1
        self.in_link = self.in_link and tag != "a"
        if tag in BLOCKS:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in CONTENT and tag not in ("body", "html", *CONTENT):
                break  # a stray end tag doesn't close the article around it

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)
            self.linked += self.in_link * len(SPACE.sub(" ", data).strip())


def _smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach:reach + len(ratios)] / weights


def content_lines(html: str | None, sigma: float = 1.0) -> list[str]:
    """The lines of a page's main text, in page order; none for a page without text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _without_named_furniture(parser)
    if not lines:
        return []
    lengths = np.array([len(text) for text, _, _ in lines], dtype=float)
    ratios = _smooth(lengths / [tags for _, tags, _ in lines], sigma)
    chosen = ratios >= min(ratios.std(), ratios.max())
    at = [n for _, _, n in lines]
    # Text of the clusters that each element holds, itself or further down.
    held = _held(parser.parents, at, lengths * chosen)
    root = max((n for n, kind in enumerate(parser.kinds) if kind in CONTENT and held[n]), key=lambda n: held[n], default=0)
    if 2 * held[root] >= held[0] and root:
        inside = _within(parser.parents, {root})
        return [text for text, _, n in lines if inside[n]]
    kept = _unmarked_content(parser, at, lengths, lengths / [tags for _, tags, _ in lines], chosen, held)
    return [text for (text, _, _), keep in zip(lines, kept) if keep]


def _without_named_furniture(parser: _Lines) -> list[tuple[str, int, int]]:
    """The lines outside elements that are furniture by name.

    A name like ``page-with-sidebar`` can stand for the whole page: an element is none of the furniture if it holds all
    articles of the page, or, on a page without any, most of its text.
    """
    at = [n for _, _, n in parser.lines]
    articles = _held(parser.parents, [n for n, kind in enumerate(parser.kinds) if kind in CONTENT], 1.0)
    whole = _held(parser.parents, at, np.array([len(text) for text, _, _ in parser.lines], dtype=float))
    frames = {n for n in parser.named if (articles[n] == articles[0] if articles[0] else 2 * whole[n] > whole[0])}
    inside = _within(parser.parents, set(parser.named) - frames)
    parser.links = [linked for linked, n in zip(parser.links, at) if not inside[n]]
    parser.lines = [line for line in parser.lines if not inside[line[2]]]
    return parser.lines


def _held(parents: list[int], at: list[int], amounts: np.ndarray | float) -> np.ndarray:
    """What each element holds of the lines' amounts, itself or further down."""
    held = np.zeros(len(parents))
    np.add.at(held, at, amounts)
    for n in range(len(held) - 1, 0, -1):
        held[parents[n]] += held[n]
    return held


def _within(parents: list[int], roots: set[int]) -> np.ndarray:
    inside = np.zeros(len(parents), dtype=bool)
    for n in range(len(parents)):
        inside[n] = n in roots or n > 0 and inside[parents[n]]
    return inside


def _unmarked_content(parser: _Lines, at: list[int], lengths, density, chosen, held) -> np.ndarray:
    """Which lines are content where no element says so."""
    parents, kinds = parser.parents, parser.kinds
    root = max((n for n, kind in enumerate(kinds) if kind in CONTAINERS and 2 * held[n] > held[0]), default=0)
    inside = _within(parents, {root})[at]
    whole, links = _held(parents, at, lengths), _held(parents, at, np.array(parser.links, dtype=float))
    around, n = {0, root}, root
    while n:
        n = parents[n]
        around.add(n)
    menus = {n for n, kind in enumerate(kinds) if kind in LISTS and n not in around and 2 * links[n] > whole[n]}
    dense = density >= np.median(density[inside & chosen]) / 2
    solid = _held(parents, at, lengths * dense)
    parts = {n for n, kind in enumerate(kinds) if kind in CONTAINERS and n not in around and 2 * solid[n] > whole[n]}
    beside = _within(parents, parts)[at] | dense | np.array([kinds[n] == "h1" for n in at])
    return (inside | beside) & ~_within(parents, menus)[at]


def extract_text(pages: DataFrame, html: str = "html", sigma: float = 1.0) -> DataFrame:
    """Adds ``text``, the main text of each page: one line per block, joined by line breaks.

    Character references are decoded and white space inside a block is one space. A null or empty
    page, and one that is all furniture, gives the empty text. A column named ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(["\n".join(content_lines(page, sigma)) for page in batch], dtype=object)

    return pages.withColumn("text", text(F.col(html)))
