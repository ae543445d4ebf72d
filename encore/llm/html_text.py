"""Main text of web pages by tree scoring.

A page is parsed into a tree without its menus, forms and other furniture. Every paragraph gives
points for its length and commas to the elements around it; an element's points are discounted
by the share of its text that is links. Forms and elements whose class or id names furniture go
too, unless they hold most of the page's paragraphs; those only start with fewer points. Reader
comments always go, however many there are. The best container is kept with its siblings, except
for marked ones and lists of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table

#: Elements that never hold article text.
FURNITURE = frozenset("""head title nav header footer aside menu button select textarea dialog script style
noscript template iframe object svg canvas audio video""".split())
#: Words of a class or id that mark an element as furniture.
MARKS = frozenset("""ad ads adbox advert adverts advertisement advertising banner sponsor sponsored promo promotion
nav navigation navbar menu breadcrumb breadcrumbs header masthead footer sidebar widget related share sharing
social cookie cookies consent gdpr notice alert popup modal overlay
subscribe subscription newsletter login signup search pagination pager""".split())
#: Words of a class or id that mark reader comments.
COMMENTS = frozenset("comment comments disqus respond reply replies".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; every other element starts a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
#: A start tag of the key ends an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(("article", "main"))
#: Any other start tag ends the head.
HEAD = frozenset("base link meta noscript script style template title".split())
#: A block of so many characters is a paragraph, also outside a p element.
PARAGRAPH = 80
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
WORDS = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "children", "marked", "points", "text_length", "link_length")

    def __init__(self, tag: str, parent: Element | None, marked: bool = False):
        self.tag, self.parent, self.children, self.marked = tag, parent, [], marked
        self.points = 25.0 if tag in ARTICLE else 0.0
        self.text_length = self.link_length = 0


class PageTree(HTMLParser):
    """Builds the tree; furniture is read by the same rules, but its parent does not hold it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.marked: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open.tag == "head" and tag not in HEAD:
            self.open = self.open.parent
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end("p", {"table", "td", "li"} | FURNITURE)
            for name in ENDS.get(tag, ()):
                self._end(name, {"table", "ul", "ol", "dl"} | FURNITURE)
        if tag in VOID:
            if tag not in INLINE:
                self.open.children.append(Element(tag, self.open))
            elif tag == "br":
                self.open.children.append(" ")
        else:
            words = self._words(attrs) if tag not in ARTICLE else set()
            element = Element(tag, self.open, tag == "form" or not MARKS.isdisjoint(words))
            if tag in FURNITURE or not COMMENTS.isdisjoint(words) or any(name == "hidden" for name, _ in attrs):
                if tag not in INLINE:
                    self.open.children.append(Element("hr", self.open))
            else:
                self.open.children.append(element)
                if element.marked:
                    self.marked.append(element)
            self.open = element

    @staticmethod
    def _words(attrs: list) -> set[str]:
        """Words of class, id and role, without those that a "no" denies."""
        words = [word.lower() for name, value in attrs if name in ("class", "id", "role") and value for word in ["", *WORDS.findall(value)]]
        return {word for before, word in zip(["", *words], words) if before != "no"}

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end(tag, () if tag not in INLINE else None)

    def _end(self, tag: str, within) -> None:
        """Close the nearest open ``tag``; ``within`` names where to stop looking (None: any block)."""
        element = self.open
        while element.parent is not None:
            if element.tag == tag:
                self.open = element.parent
                return
            if element.tag not in INLINE if within is None else element.tag in within:
                return
            element = element.parent

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def blocks(top: Element) -> Iterator[tuple[Element, str, int]]:
    """Blocks of text below ``top`` in page order: block element, text, length of its links."""
    owner, parts, links = top, [], 0
    stack: list = [(top, iter(top.children), top, False)]
    while stack:
        element, children, block, linked = stack[-1]
        child = next(children, None)
        if isinstance(child, str):
            parts.append(child)
            links += len(child.strip()) if linked else 0
            owner = block
            continue
        if child is not None and child.tag in INLINE:
            stack.append((child, iter(child.children), block, linked or child.tag == "a"))
            continue
        if child is None:
            stack.pop()
        if child is not None or element.tag not in INLINE:
            if text := " ".join("".join(parts).split()):
                yield owner, text, min(links, len(text))
            parts, links = [], 0
        if child is not None:
            stack.append((child, iter(child.children), child, linked))


def drop_marked(tree: PageTree) -> None:
    """Take marked elements out of the tree, but for those that hold most of the page's paragraphs."""
    if not tree.marked:
        return
    total, held = 0, dict.fromkeys(map(id, tree.marked), 0)
    for block, text, links in blocks(tree.root):
        if links < 0.25 * len(text) and (block.tag == "p" or len(text) > PARAGRAPH):
            total += len(text)
            element = block
            while element is not None:
                if element.marked:
                    held[id(element)] = held.get(id(element), 0) + len(text)
                element = element.parent
    for element in tree.marked:
        if held[id(element)] > 0.5 * total:
            element.points = -25.0
        else:
            element.tag, element.children = "br" if element.tag in INLINE else "hr", []


def best_parts(root: Element) -> list[Element]:
    """The best container and the siblings to keep with it, in page order."""
    scored: dict[int, Element] = {}
    for block, text, links in blocks(root):
        points = 1 + text.count(",") + min(len(text) // 100, 3)
        above = [block.parent or block, (block.parent or block).parent]
        if block.tag in ARTICLE or block.tag in ("div", "section", "html"):
            above = [block, block.parent]
        for element, share in zip(above, (1.0, 0.5)):
            if element is not None:
                element.points += points * share
                scored[id(element)] = element
        element = block
        while element is not None:
            element.text_length += len(text)
            element.link_length += links
            element = element.parent
    if not scored:
        return []

    def score(element: Element) -> float:
        return element.points * (1 - element.link_length / max(element.text_length, 1))

    best = max(scored.values(), key=score)
    article = element = best
    while element is not None:
        article = element if element.tag in ARTICLE else article
        element = element.parent
    best = article
    if best.parent is None:
        return [best]
    return [child for child in best.parent.children if child is best or isinstance(child, Element)
            and not child.marked and child.link_length < 0.25 * child.text_length]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line."""
    tree = PageTree()
    tree.feed(CUT_TAG.sub("", html))
    tree.close()
    drop_marked(tree)
    return "\n\n".join(text for part in best_parts(tree.root) for _, text, _ in blocks(part))


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the html column by the page's main text; the other columns stay.

    Null, empty and text-free pages give an empty string. White space inside a block becomes one
    space. Broken markup is read as browsers do: missing end tags are supplied.
    """
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)
    kept = [F.col(f"`{name}`") for name in pages.columns if name not in (html_col, text_col)]
    return pages.select(*kept, text_of(F.coalesce(F.col(html_col), F.lit(""))).alias(text_col))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text and its length in characters for every page."""
    pages = extract(read_table(spark, table_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
