"""Main text of web pages, from the ratio of text to tags.

A standard-library parser turns a page into a stream of events, and these into blocks (paragraphs, headings, list
items). The ratio of text to tags per block, smoothed by a Gaussian over its neighbours, is high in the
article and low in menus. Splitting the ratios into two clusters gives the seeds of the content. The article is the
<article> or <main> around nearly all of them, or else the innermost section that also holds every other block of
prose. Within it the clusters select regions: lists and sections of links that hold no seed are menus, and go. All other
blocks are returned, short ones too, but for parts that are marked as something else.

Reader comments and teasers are often articles of their own, and can be longer than the one they follow. They are told by
their names, by an <article> around them that has prose of its own, or by their place after the main one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img math mi mn mo ms mtext mrow msup msub mfrac msqrt semantics".split())
#: Elements that never hold article text.
SKIPPED = frozenset("nav aside footer script style noscript template iframe object svg annotation button select textarea "
                    "dialog menu head title canvas audio video".split())
SECTIONS = frozenset("article main section div td body html".split())
LISTS = frozenset("ul ol dl table".split())
#: Words in a class or id that mark something other than the article.
SKIPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
                          "cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
                          "promotion related respond share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Those of reader comments and teasers, which are often articles too.
REPLY_NAMES = frozenset("comment comments disqus recommended related replies respond teaser teasers".split())
ALL_NAMES = SKIPPED_NAMES | REPLY_NAMES
#: With one of these words a name tells something about the page ("no-sidebar", "comments-open").
STATE_WORDS = frozenset("closed disabled enabled has no not open with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Characters, and characters per tag, from which a block is prose.
PROSE_CHARS, PROSE_RATIO = 80, 10
#: Share of a region's characters in links from which it is a menu, and the least number of its blocks.
MENU_LINKS, MENU_BLOCKS = 0.8, 3
#: An element that starts while one of these is open ends it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}


def _furniture_names(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> set[str]:
    """Words in class, role or id that mark something other than the article. Ids of headings and of an article's sections
    are often made from titles ("related-work"): a heading's id never counts, a section's only if all its words do. So it is
    with classes of inline elements ("hljs-comment")."""
    found: set[str] = set()
    for k, v in attrs:
        if k in ("class", "id", "role") and v:
            title = k == "id" and (inside or tag == "section" or tag in HEADINGS)
            for name in v.lower().split():
                words = {w for w in re.split(r"[^a-z]+", name) if w}
                known = words & ALL_NAMES
                if known and not words & STATE_WORDS and not (title and tag in HEADINGS) and not ((title or tag in INLINE) and words - ALL_NAMES):
                    found |= known
    return found


class _Blocks(HTMLParser):
    """Collects blocks: text, number of tags, the open sections and lists around them, the numbers of the open elements
    whose names mark something other than the article, and the share of characters in links. Layout wrappers can have
    such names too, so these blocks are kept until the whole page is known. Comments and teasers have negative numbers."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, int]] = []
        self.skipping = self.sections = self.tags = self.marked = self.linked = 0
        self.text: list[str] = []
        self.blocks: list[tuple[str, int, tuple, tuple, float]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.tags, tuple((name, n) for name, n, _, _ in self.open if n),
                                tuple(mark for *_, mark in self.open if mark), self.linked / sum(map(len, self.text))))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
            if tag != "br" and self.open:
                self.close_open(ENDED_BY.get(tag, set()) | {"p"})
        if tag in VOID:
            return
        around = {name for name, *_ in self.open}
        inside = "article" in around or "main" in around
        names = _furniture_names(tag, attrs, inside) if attrs and "pre" not in around and "code" not in around else set()
        reply = bool(names & REPLY_NAMES)
        marked = tag == "form" or (bool(names) if tag not in ("body", "html", "article", "main") else reply and tag == "article")
        skip = tag in SKIPPED or (tag == "header" and not inside) or (marked and tag in INLINE) or any(k == "hidden" for k, _ in attrs)
        numbered = tag in SECTIONS or tag in LISTS
        self.sections += numbered
        self.skipping += skip
        self.marked += marked
        self.open.append((tag, self.sections if numbered else 0, skip, (-self.marked if reply else self.marked) if marked else 0))

    def close_open(self, tags: set[str]) -> None:
        """End the nearest open element of ``tags`` that lies in the innermost section or list."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.close_from(i)
                return
            if self.open[i][0] in SECTIONS or self.open[i][0] in LISTS:
                return

    def close_from(self, i: int) -> None:
        self.skipping -= sum(skip for _, _, skip, _ in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            if any(name == "a" for name, *_ in self.open[-3:]):
                self.linked += len(data)


def content_seeds(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which blocks are in the upper of two clusters of smoothed ratios; all, if the ratios are equal."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * sigma ** 2))
    smooth = np.convolve(ratios, kernel, "same" if len(ratios) >= len(kernel) else "full")
    weight = np.convolve(np.ones(len(ratios)), kernel, "same" if len(ratios) >= len(kernel) else "full")
    if len(ratios) < len(kernel):
        smooth, weight = smooth[3:3 + len(ratios)], weight[3:3 + len(ratios)]
    smooth = smooth / weight
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return upper


def _main_article(blocks: list[tuple]) -> tuple[str, int] | None:
    """The <article> of the page, or else its <main>. Comments can be articles too: inside another one that has prose of its
    own, or after it. So it is the first that is at least a quarter as long as the longest outermost one, by its own text."""
    own: Counter = Counter()
    for text, _, around, marks, _ in blocks:
        articles = [s for s in around if s[0] == "article"]
        if articles and not any(m < 0 for m in marks):
            own[articles[-1]] += len(text)
    for text, _, around, marks, _ in blocks:
        articles = [s for s in around if s[0] == "article"]
        for outer, inner in zip(articles, articles[1:]):
            if own[outer] >= PROSE_CHARS:
                own.pop(inner, None)
    if own:
        return min((s for s, n in own.items() if 4 * n >= max(own.values())), key=lambda s: s[1])
    return next((s for _, _, around, marks, _ in blocks for s in around if s[0] == "main" and not any(m < 0 for m in marks)), None)


def _without_furniture(blocks: list[tuple]) -> list[tuple]:
    """(text, tags, sections, share in links) of the blocks outside marked elements and of other articles. A marked element
    with more than half of the main article, or of a page without one, is a wrapper and stays; comments and teasers stay only
    if the page has nothing else."""
    if any(not any(m < 0 for m in marks) for *_, marks, _ in blocks):
        blocks = [(t, n, around, marks, link) for t, n, around, marks, link in blocks if not any(m < 0 for m in marks)]
    article = _main_article(blocks)
    total, held = 0, Counter()
    for text, _, around, marks, _ in blocks:
        if article is None or article in around:
            total += len(text)
            held.update(dict.fromkeys(marks, len(text)))
    kept, passed = [], 0
    for text, tags, around, marks, link in blocks:
        inner = max((s for s in around if s[0] == "article"), key=lambda s: s[1], default=None)
        comment = article is not None and article[0] == "article" and inner is not None and inner[1] > article[1]
        if all(2 * held[m] > total for m in marks) and not comment:
            kept.append((text, tags + passed, around, link))
            passed = 0
        else:
            passed += tags
    return kept


def _without_menus(blocks: list[tuple], seeds: np.ndarray, prose: np.ndarray) -> list[str]:
    """Texts of ``blocks`` but for regions of links that hold neither a seed nor prose."""
    chars, linked, count, content = Counter(), Counter(), Counter(), set()
    for (text, _, around, link), seed, rich in zip(blocks, seeds, prose):
        chars.update(dict.fromkeys(around, len(text)))
        linked.update(dict.fromkeys(around, len(text) * link))
        count.update(around)
        if (seed or rich) and link < MENU_LINKS:
            content.update(around)
    menus = {s for s, n in count.items() if n >= MENU_BLOCKS and linked[s] >= MENU_LINKS * chars[s] and s not in content}
    return [text for text, _, around, _ in blocks if menus.isdisjoint(around)]


def main_text(html: str, piece: int = 1 << 16) -> str:
    """The article's blocks, joined by spaces; empty if the page has none."""
    parser = _Blocks()
    for begin in range(0, len(html), piece):
        parser.feed(html[begin:begin + piece])
    parser.close()
    parser.end_block()
    blocks = _without_furniture(parser.blocks)
    if not blocks:
        return ""
    lengths = np.array([len(text) for text, *_ in blocks], float)
    ratios = lengths / np.array([max(tags, 1) for _, tags, *_ in blocks])
    seeds = content_seeds(ratios)
    prose = (lengths >= PROSE_CHARS) & (ratios >= PROSE_RATIO)
    held: Counter = Counter()
    rich: Counter = Counter()
    for length, seed, is_prose, (_, _, around, _) in zip(lengths, seeds, prose, blocks):
        if seed:
            held.update(dict.fromkeys(around, length))
        if is_prose:
            rich.update(around)
    most = 0.9 * lengths[seeds].sum()
    sections = [s for s, n in held.items() if n >= most and s[0] in SECTIONS]
    section = max((s for s in sections if s[0] in ("article", "main")), key=lambda s: s[1], default=None) or max(
        (s for s in sections if rich[s] == prose.sum()), key=lambda s: s[1], default=None)
    inside = np.array([section is None or section in around for _, _, around, _ in blocks])
    return " ".join(_without_menus([b for b, i in zip(blocks, inside) if i], seeds[inside], prose[inside]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    The text is empty for null or empty pages and for pages without an article. Very long pages are read whole. Repeated rows
    stay repeated; other columns are ignored; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
