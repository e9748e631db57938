"""Main text of web pages by composite text density.

Every element gets a density: its characters for each tag below it, weighted down by the share of
link text. The element whose children's densities sum highest holds the main text; the lowest
density on its way up to the body is what other parts need to count as main text too. Elements
that say what they are (menus, adverts, comments and so on) are left out beforehand.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from quantlane.llm.frames import map_columns

SILENT = {
    "script", "style", "noscript", "template", "head", "title", "iframe", "object", "svg", "canvas", "select",
    "textarea", "button", "form", "nav", "footer", "aside", "menu", "dialog", "audio", "video",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
# Elements that end an open element of the same group: a new paragraph ends the last one.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
# Elements that an implied end doesn't reach beyond.
WALLS = {"ul", "ol", "dl", "table", "body", "html", "article", "section", "main", "div", "blockquote"}
# Elements that are parts of a text, never a whole one.
PARTS = INLINE | {"p", "pre", "blockquote", "ul", "ol", "li", "dl", "dd", "table", "tbody", "tr", "td", "h1", "h2", "h3", "h4"}
# Words in an element's class, id or role that mark it as something else than main text.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Beside these words, a mark describes the layout around the main text, as in "has-sidebar".
LAYOUT = {"has", "with", "no", "without", "hide", "layout", "wrapper", "container"}
# Beside these, "related" names a section of the text, as in "related-work".
TOPICS = {"work", "works", "research", "literature"}
# Beside these, "header" is the head of an article and not of the page.
ARTICLE_HEAD = {"entry", "post", "article", "content", "story"}
_WORD = re.compile(r"[a-z]+")
_WHITE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "silent", "chars", "tags", "link_chars", "link_tags", "density", "total", "order")

    def __init__(self, tag: str, parent: Element | None, silent: bool, order: int):
        self.tag, self.parent, self.silent, self.order = tag, parent, silent, order
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Page(HTMLParser):
    """Reads a page into elements, in page order, and text runs with the element that holds them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", None, False, 0)]
        self.open = [self.elements[0]]
        self.runs: list[tuple[Element, str, int]] = []
        self.block = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and tag in (e.tag for e in self.open[:2]):
            return
        if tag not in INLINE:
            self.block += 1
            self._end_implied({"p"} | ENDS.get(tag, set()) if tag not in ("script", "style") else set())
        if tag == "br":
            self.handle_data(" ")
        parent = self.open[-1]
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        marked = tag not in ("html", "body", "article", "main") and self._marked(tag, attrs)
        silent = parent.silent or tag in SILENT or hidden or marked
        element = Element(tag, parent, silent, len(self.elements))
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        words = [set(_WORD.findall(n)) for n in names]
        if any(w & MARKS and not w & LAYOUT and not ("related" in w and w & TOPICS) for w in words):
            return True
        # The header of an article carries its title; that of a page doesn't.
        header = tag == "header" or any("header" in w and not w & ARTICLE_HEAD for w in words)
        return header and not any(e.tag in ("article", "main") for e in self.open)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def _end_implied(self, tags: set[str]) -> None:
        cut = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in WALLS:
                break
            if self.open[i].tag in tags:
                cut = i
        if cut:
            del self.open[cut:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.runs.append((self.open[-1], data, self.block))


def _measure(page: Page) -> None:
    """Fill in every element's density and the sum over its children."""
    for element, data, _ in page.runs:
        element.chars += len(_WHITE.sub("", data))
    for e in reversed(page.elements):  # children come after their parents
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.link_tags + 1
        if e.parent and not e.silent:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags
    root = page.elements[0]
    page_links = root.link_chars / max(root.chars, 1)
    for e in reversed(page.elements):
        if e.silent or not e.chars:
            continue
        tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
        base = math.log(e.chars / max(e.chars - e.link_chars, 1) * links + page_links * e.chars + math.e)
        e.density = e.chars / tags * max(0.0, math.log(e.chars / links * tags / link_tags)) / math.log(base)
        if e.parent:
            e.parent.total += e.density


def _around_sections(page: Page, way: list[Element], needed: float) -> Element:
    """The highest element on the way up that divides its text into sections, or else the first on the way.

    A section beside one on the way has the same tag, parts of its own and more text than links. Other
    elements than ``section`` must be dense too, as they may hold anything.
    """
    above = {e.parent.order: e for e in way if e.parent}
    best = way[0]
    for e in page.elements:
        beside = above.get(e.parent.order) if e.parent else None
        if beside is None or e is beside or e.tag != beside.tag or e.tag in INLINE or not e.total or 2 * e.link_chars > e.chars:
            continue
        if (e.tag == "section" or e.density >= needed) and e.parent.order < best.order:
            best = e.parent
    return best


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, with an empty line between them.

    White space inside a block becomes one space. A page without text gives an empty string.
    """
    page = Page(html or "")
    _measure(page)
    best = max(page.elements, key=lambda e: (e.total, -e.order))
    # A paragraph that holds most of the text stands beside its headline.
    while best.tag in PARTS and best.parent:
        best = best.parent
    way = [best]
    while way[-1].parent:
        way.append(way[-1].parent)
    needed = min((e.density for e in way if e.density), default=0.0)
    best = _around_sections(page, way, needed)
    divided = best is not way[0]
    has_blocks = {e.parent.order for e in page.elements if e.parent and e.tag not in INLINE}

    chosen = [False] * len(page.elements)
    reached = [False] * len(page.elements)
    for e in page.elements:
        up = e.parent.order if e.parent else e.order
        dense = e.density >= needed and e.tag not in INLINE
        reached[e.order] = dense and (e.parent is None or reached[up])
        # Beside the best element, a dense block without blocks of its own is main text as well.
        alone = reached[e.order] and e.order not in has_blocks and e.chars > 0
        # Beside sections, a list of links isn't.
        links = divided and e.parent is best and e.tag not in INLINE and 2 * e.link_chars > e.chars
        chosen[e.order] = e is best or alone or (e.parent is not None and chosen[up] and not links)

    blocks: dict[int, list[str]] = {}
    for element, data, block in page.runs:
        if chosen[element.order]:
            blocks.setdefault(block, []).append(data)
    texts = (_WHITE.sub(" ", "".join(parts)).strip() for parts in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points.

    Columns of those names are replaced. A null page counts as empty and gives an empty text.
    """

    def make():
        def read(pages: list[str | None]):
            texts = [main_text(p) for p in pages]
            return texts, [len(t) for t in texts]

        return read

    return map_columns(df, [html_col], "text string, n_chars bigint", make)
