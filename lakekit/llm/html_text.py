"""Main text of web pages by tag-path ratios.

A page is read into blocks of text, each with the path of tags that leads to it.  For
every path the mean text length, punctuation and share of link text of its blocks are
taken together, fused into one score and smoothed over the page: article paragraphs
share a path with long, punctuated text, menus one with short links.  Paths above a
threshold show where the article is; its headings and short paragraphs come along.
An article element is believed if its paths score like the best of the page.
Elements that HTML or their names declare to be something else are left out first.
The time grows in proportion to the page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold article text.
NOT_TEXT = frozenset("head script style noscript template title nav footer aside form button select "
                     "textarea iframe object svg dialog menu".split())
#: Words in a class, id or role that mark an element as something beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies dialog disclaimer disqus footer form menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promoted promotion related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside these in a name, as in site-footer; has-sidebar names no sidebar.
PLACE_NAMES = frozenset("area bar block bottom box container content global inner item items left links list main page "
                        "primary right secondary section site slot top".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: An opening tag of the key ends open tags of its values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table td th article section div main body".split())
THRESHOLD = 0.5
LINK_SHARE = 0.75
_KERNEL = np.array([0.06, 0.24, 0.4, 0.24, 0.06])
_NAME = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?…。、，！？]")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    path: int
    parent: Element | None
    left_out: bool = False
    article: bool = False
    link: bool = False
    begin: int = 0  #: the number of blocks before it
    end: int = 0  #: the number of blocks up to its end
    around: Element | None = None  #: itself, or for inline elements the one that its text flows in


@dataclass(slots=True)
class Block:
    number: int
    element: Element
    text: str
    linked: int


class PageReader(HTMLParser):
    """Collects the text blocks of a page, also of one with missing end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", 0, None)
        root.around = root
        self.open, self.open_tags = [root], Counter()
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.parts, self.linked = [], 0

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        if self.rawdata.startswith("<!"):  # an unclosed comment or declaration lasts to the end
            self.rawdata = ""
        self.close()
        self.end_block()
        self.end_elements(0)
        return self.blocks

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skips sections such as <![if IE]>, whatever they are called."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(len(self.blocks), self.open[-1].around, text, self.linked))
        self.parts, self.linked = [], 0

    def end_elements(self, first: int) -> None:
        for element in self.open[first:]:
            element.end = len(self.blocks)
            self.open_tags[element.tag] -= 1
        del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.parts.append(" ")
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self.close_to({"p"}, SCOPES)
            if tag in ENDS:
                self.close_to(ENDS[tag], SCOPES - ENDS[tag])
        parent = self.open[-1]
        article = parent.article or tag in ("article", "main")
        path = parent.path if tag in INLINE else self.paths.setdefault((parent.path, tag), len(self.paths) + 1)
        element = Element(tag, path, parent, parent.left_out or self.is_aside(tag, dict(attrs), article), article,
                          parent.link or tag == "a", len(self.blocks))
        element.around = parent.around if tag in INLINE else element
        self.open.append(element)
        self.open_tags[tag] += 1

    @staticmethod
    def is_aside(tag: str, attrs: dict, article: bool) -> bool:
        if tag in ("html", "body"):
            return False
        if tag in NOT_TEXT or (tag == "header" and not article) or "hidden" in attrs:
            return True
        for name in " ".join(attrs.get(name) or "" for name in ("class", "id", "role")).lower().split():
            words = set(_NAME.findall(name)) - PLACE_NAMES
            if words and words <= ASIDE_NAMES:
                return True
        return False

    def close_to(self, tags: set[str], stop: frozenset[str]) -> None:
        """Ends the innermost open element of ``tags``, unless one of ``stop`` lies in between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in tags:
                self.end_elements(i)
                return
            if tag in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_to({tag}, frozenset() if tag not in INLINE | {"p"} else SCOPES)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(data)


def path_scores(blocks: list[Block]) -> dict[int, float]:
    """The fused and smoothed score of every tag path of a page."""
    sums = defaultdict(lambda: np.zeros(4))
    for block in blocks:
        sums[block.element.path] += 1, len(block.text), len(_MARKS.findall(block.text)), block.linked
    fused = {path: np.log1p(chars / n) * (1 + np.log1p(marks / n)) * max(0.0, 1 - linked / chars)
             for path, (n, chars, marks, linked) in sums.items()}
    row = np.convolve(np.pad([fused[b.element.path] for b in blocks], 2, "edge"), _KERNEL, "valid")
    smooth = defaultdict(list)
    for block, value in zip(blocks, row):
        smooth[block.element.path].append(value)
    return {path: float(np.sqrt(fused[path] * np.mean(values))) for path, values in smooth.items()}


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if there is none."""
    blocks = [b for b in PageReader().read(html or "") if not b.element.left_out]
    if not blocks:
        return ""
    scores = path_scores(blocks)
    least = THRESHOLD * max(scores.values())
    article = [b for b in blocks if b.element.article]
    if article and max(scores[b.element.path] for b in article) >= least:
        blocks = article
        scores = path_scores(blocks)
        least = THRESHOLD * max(scores.values())
    else:
        # The innermost element around all chosen blocks, with the headings right before it.
        chosen = [b for b in blocks if scores[b.element.path] >= least]
        shared = chosen[0].element
        while shared.end <= chosen[-1].number:
            shared = shared.parent.around
        first = next(i for i, b in enumerate(blocks) if b.number >= shared.begin)
        while first and blocks[first - 1].element.tag in HEADINGS:
            first -= 1
        blocks = [b for i, b in enumerate(blocks) if shared.begin <= b.number < shared.end or
                  (i >= first and b.element.tag in HEADINGS and i < first + 3)]
    linked, length = defaultdict(int), defaultdict(int)
    for b in blocks:
        linked[b.element.path] += b.linked
        length[b.element.path] += len(b.text)
    return "\n".join(b.text for b in blocks if scores[b.element.path] >= least or
                     linked[b.element.path] < LINK_SHARE * length[b.element.path])


def article_text(html: Column) -> Column:
    """The main text of each whole page; an empty string for a null or empty page.

    Pages of any length are read whole.  Each row counts for itself, so repeated pages give equal
    texts, and an empty table gives no rows.
    """
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(page.as_py()) for page in pages], pa.string())
    return F.arrow_udf(extract, "string")(html)
