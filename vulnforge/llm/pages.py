"""Extract the main text of web pages by scoring the containers of their paragraphs.

Every paragraph earns points for its length and commas and passes them on to
the elements around it, less with each level; links discount an element's
points.  The main container is the article or main element around the element
with most points.  Without one it is the outermost element around it that
adds text with few links, so that all sections of an article are inside.
All text of the container is kept, except what follows.

Scripts, styles, forms, navigation, headers, footers, asides and elements
whose class or id names them as adverts, notices, menus, sharing bars or
reader comments are left out, and outside article and main elements also
lists of links that no other text introduces.  A missing page, or one without text, gives ''.
Repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.texts import map_texts, read_table

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold main text.
LEFT_OUT = frozenset(
    "script style noscript template head title nav footer aside form button select textarea iframe object svg canvas "
    "dialog menu audio video".split())
# Words in a class or id that name something beside the main text.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup "
    "promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
SIDE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu".split())
WHOLE = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Points halve with each level; beyond this share they are not passed on.
FAINTEST = 1 << 50
# Elements whose end tag is often missing, and what else ends them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "option": {"option"}}
_NAME = re.compile(r"[a-z]+")
_CASE_BREAK = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Element:
    __slots__ = ("tag", "parent", "parts", "block", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.block = self if parent is None or tag in BLOCKS else parent.block
        self.parts: list[str | Element] = []
        self.points = 0.0
        self.chars = self.linked = 0

    def link_share(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    def score(self) -> float:
        return self.points * (1 - self.link_share())


def is_side(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", *WHOLE):
        return False
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in SIDE_ROLES:
            return True
        if name in ("class", "id") and value and tag not in HEADINGS:
            words = set(_NAME.findall(_CASE_BREAK.sub(" ", value).lower()))
            # Ids inside an article are often made from headings: one such word among others says nothing.
            if words and (words <= SIDE_WORDS if name == "id" and in_article else words & SIDE_WORDS):
                return True
        if name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return True
    return False


class PageTree(HTMLParser):
    """The elements and texts of a page, without the parts that are never main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        self.skipped: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in VOID:
            self.at.parts.append(" ")
            return
        if tag in BLOCKS:
            self._close("p", {"p"}, ("table", "td", "th", "div", "article", "section", "main", "blockquote"))
        if tag in ENDED_BY:
            self._close(tag, {t for t, by in ENDED_BY.items() if tag in by}, ("ul", "ol", "dl", "table", "select"))
        if is_side(tag, attrs, any(self.open[t] for t in WHOLE)):
            self.skipped.append(tag)
            return
        element = Element(tag, self.at)
        self.at.parts.append(element)
        self.elements.append(element)
        self.open[tag] += 1
        self.at = element

    def _close(self, tag: str, tags: set[str], limits: tuple[str, ...] = ()) -> None:
        # Unclosed elements can nest without end, so nothing is looked for that is not open.
        if not any(self.open[t] for t in tags):
            return
        e = self.at
        while e.parent is not None and e.tag not in tags:
            if e.tag in limits:
                return
            e = e.parent
        if e.parent is not None:
            while self.at is not e.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            return
        if tag not in VOID:
            self._close(tag, {tag})

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.at.parts.append(data)


def score_elements(tree: PageTree) -> None:
    """Give every element its text length, linked length and points."""
    own: dict[Element, list[str]] = {}
    for e in tree.elements:
        texts = [x for x in e.parts if isinstance(x, str) and not x.isspace()]
        if texts:
            own.setdefault(e.block, []).extend(texts)
            e.chars = sum(map(len, texts))
            e.linked = e.chars if e.tag == "a" else 0
    for e in reversed(tree.elements):
        if e.parent is not None:
            e.parent.chars += e.chars
            e.parent.linked += e.chars if e.tag == "a" else e.linked
    for block, texts in own.items():
        points = 1 + sum(t.count(",") for t in texts) + sum(map(len, texts)) / 100
        block.points += points / 2
        level, around = 1, block.parent
        while around is not None and level < FAINTEST:
            around.points += points / level
            level, around = level * 2, around.parent


def is_menu(e: Element) -> bool:
    """Whether an element is a list of links without other text before it in its parent."""
    if e.tag not in ("ul", "ol") or e.link_share() <= 0.5:
        return False
    for x in e.parent.parts if e.parent is not None else ():
        if x is e:
            break
        if not x.isspace() if isinstance(x, str) else x.chars and x.link_share() <= 0.5:
            return False
    return True


def text_of(top: Element, menus: bool) -> list[str]:
    """The blocks of text of an element, in page order, with or without menus."""
    blocks, held = [], []
    work: list = [top]
    while work:
        x = work.pop()
        if isinstance(x, str):
            held.append(x)
        elif x is None:
            blocks.append("".join(held))
            held = []
        elif menus or not is_menu(x):
            edge = [None] if x.tag in BLOCKS else []
            work += [*edge, *reversed(x.parts), *edge]
    blocks.append("".join(held))
    return [clean for b in blocks if (clean := " ".join(b.split()))]


def adds_text(around: Element, inner: Element) -> bool:
    """Whether an element has text with few links besides one of its children."""
    return any(any(map(str.isalnum, x)) if isinstance(x, str) else x is not inner and x.chars and x.link_share() < 0.3 for x in around.parts)


def container(best: Element) -> tuple[Element, bool]:
    """The element that holds the whole main text, and whether the page itself marks it as such."""
    top = e = best
    while e is not None:
        if e.tag in WHOLE:
            return e, True
        if e.parent is not None and adds_text(e.parent, e):
            top = e.parent
        e = e.parent
    return top, False


def main_text(html: str) -> str:
    tree = PageTree()
    tree.feed(html)
    tree.close()
    score_elements(tree)
    best = max((e for e in tree.elements if e.tag in BLOCKS), key=Element.score, default=tree.root)
    return " ".join(text_of(*container(best)))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and main ``text`` of every page."""
    return map_texts(pages, "page_id", "html", lambda h: (main_text(h),), "text string", kept=["url"])


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address of every page, its main text and the text's length."""
    found = page_texts(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
