"""Extract the main text of web pages by the density of text between their tags.

The standard library's parser streams a page as events.  Every block (a paragraph, heading or
list item) is one line with a text-to-tag ratio: characters outside links for each tag.  The
ratios are smoothed with a Gaussian and split at a threshold; the containers that hold the
dense lines are the content, as is every article, and all their blocks are kept, short ones too.
Where no article element marks the content, it is everything in the smallest part of the page that holds all
dense containers, except containers made mostly of links.  Parts that name themselves as menus,
footers, adverts, forms or comments never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split())
HIDDEN = frozenset(
    "head title script style noscript template nav footer aside menu dialog button select textarea svg iframe object "
    "audio video canvas".split())
CONTAINERS = frozenset("article main section div td body".split())
#: What a head may hold; any other element ends it, even without an end tag.
OF_HEAD = frozenset("title script style noscript template base link meta".split())
#: Elements that are one piece of text or a whole article: a word inside a name, as in
#: "share-price", says nothing about them, only a name of its own does.
TEXTS = frozenset("article p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figure figcaption".split()) | INLINE
#: Words in a class, id or role that mark a part as something other than the article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo(?:tion)?|banner|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|complementary|footer|contentinfo|masthead|comments?|disqus|replies|respond|cookies?|consent|"
    r"notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|widget)(?:$|[\s_-])", re.I)
#: Names about a part that is missing or stands beside this one, such as "no-sidebar".
ELSEWHERE = re.compile(r"(?<!\S)(?:no|not|without|has|with|hide|hidden)[_-]\S+", re.I)
#: How an element is hidden: with the form around it, which an article ends, or for good.
FORM, HIDES = 1, 2
SMOOTH = np.exp(-0.5 * np.arange(-3, 4) ** 2)


class Block(NamedTuple):
    text: str
    container: int
    ratio: float
    linked: int


def _is_aside(tag: str, names: str) -> bool:
    """True if the class, id or role of an element marks it as something other than the article."""
    if tag in TEXTS:
        return any(ASIDE.fullmatch(name) for name in names.split())
    return ASIDE.search(ELSEWHERE.sub("", names)) is not None


class _Events(HTMLParser):
    """Collects the visible blocks of a page; those of forms only if ``forms`` is set or an article holds them."""

    def __init__(self, forms: bool) -> None:
        super().__init__(convert_charrefs=True)
        self.forms = forms
        self.blocks: list[Block] = []
        #: Open elements: name, how hidden, number of the nearest container, inside an article.
        self.stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        #: Of each container, the one around it; containers are numbered as they open.
        self.parents = [0]
        self.articles: set[int] = set()
        self.parts: list[str] = []
        self.linked = self.tags = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            ratio = max(len(text) - self.linked, 0) / (1 + self.tags)
            self.blocks.append(Block(text, self.stack[-1][2], ratio, self.linked))
            self.linked = self.tags = 0
        self.parts.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.stack[-1][1]:
            self.tags += 1
        if self.stack[-1][0] == "head" and tag not in OF_HEAD:
            self.stack.pop()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "tr", "option", "dt", "dd"):
            self._close(tag, limit=CONTAINERS | {"ul", "ol", "dl", "table"} if tag != "td" else {"tr", "table"})
        _, hidden, container, article = self.stack[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if (tag in HIDDEN or tag == "header" and not article or any(k == "hidden" for k, _ in attrs)
                or tag not in ("html", "body", "main") and _is_aside(tag, names)):
            hidden = HIDES
        elif tag == "form" and not self.forms:
            hidden = max(hidden, FORM)
        elif tag in ("article", "main") and hidden == FORM:
            # Some pages lie in one form as a whole.
            hidden = 0
        if tag in CONTAINERS and not article:
            self.parents.append(container)
            container = len(self.parents) - 1
            if tag in ("article", "main"):
                self.articles.add(container)
        self.links += tag == "a"
        self.stack.append((tag, hidden, container, article or tag in ("article", "main")))

    def _close(self, tag: str, limit: frozenset[str] | set[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                self.links -= sum(name == "a" for name, *_ in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i][0] in limit:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        # A stray end of an inline element doesn't reach beyond its block.
        self._close(tag, limit=CONTAINERS if tag in INLINE or tag == "p" else frozenset())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][1]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def _region(parents: list[int], containers: np.ndarray) -> np.ndarray:
    """Which containers lie in the smallest one that holds all the given ones."""
    # Numbers grow inwards and onwards, so the first and the last container span all others.
    top, last = int(containers.min()), int(containers.max())
    while top != last:
        if top > last:
            top = parents[top]
        else:
            last = parents[last]
    inside = np.zeros(len(parents), bool)
    inside[top] = True
    for i in range(top + 1, len(parents)):
        inside[i] = inside[parents[i]]
    return inside


def main_text(html: str) -> str:
    """The text of a page's content regions, blocks joined by one space; empty if there is none.

    Forms don't count, unless the page has no text outside them.
    """
    return _main_text(html, forms=False) or ("<form" in html.lower() and _main_text(html, forms=True)) or ""


def _main_text(html: str, forms: bool) -> str:
    events = _Events(forms)
    events.feed(html)
    events.close()
    events.end_block()
    blocks = events.blocks
    if not blocks:
        return ""
    ratios = np.array([b.ratio for b in blocks])
    weight = np.convolve(np.ones(len(blocks)), SMOOTH)[3:-3]
    smooth = np.convolve(ratios, SMOOTH)[3:-3] / weight
    dense = smooth >= min(smooth.std(), smooth.max())
    containers = np.array([b.container for b in blocks])
    sizes = np.array([len(b.text) for b in blocks])
    names, place = np.unique(containers, return_inverse=True)
    inside = np.bincount(place, sizes * dense * (ratios > 0))
    total = np.bincount(place, sizes)
    content = (inside * 2 >= total) & (inside > 0)
    # Beside an article, a container counts if it isn't tiny compared with the largest one.
    articles = np.isin(names, list(events.articles))
    if articles.any():
        content = articles | content & (inside * 10 >= inside.max())
    elif content.any():
        linked = np.bincount(place, [b.linked for b in blocks])
        content |= _region(events.parents, names[content])[names] & (linked * 2 <= total)
    return " ".join(b.text for b, keep in zip(blocks, content[place], strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    The whole ``html`` is read.  A null or empty page, and one without content, has the empty
    text; malformed markup is read as far as the parser can follow it.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
