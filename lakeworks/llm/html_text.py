"""Main text of web pages by scoring the page's element tree.

Each paragraph passes points for its length and its commas to the elements that
hold it, fewer to those further up. An element's points are discounted by the
share of its text that is links. The best element and comparable siblings are
the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HOLDERS = frozenset("html body main article section div td th blockquote center fieldset details figure".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HOLDERS | HEADINGS | frozenset(
    "p pre ul ol li dl dt dd table thead tbody tfoot tr caption figcaption address summary hr "
    "nav header footer aside form menu dialog".split())
#: Elements that never hold article text. A form does so only if the whole page is in it.
SKIPPED = frozenset("head title script style noscript template nav footer aside button select textarea "
                    "iframe object svg math canvas audio video menu dialog".split())
#: Opening one of these closes an open element of the same group.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
#: Words of a class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Class names that tell how a page is laid out or what it allows, not what the element is.
STATE = re.compile(r"(?:^|(?<=\s))(?:(?:has|no|with|without|is|show|hide)[_-]\S+|"
                   r"\S+[_-](?:open|opened|closed|enabled|disabled|on|off|visible|hidden|active))(?=\s|$)", re.I)
#: Elements that a class name cannot mark as furniture.
PLAIN = HEADINGS | {"html", "body", "main"}
#: Elements whose content is not markup.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in "script style textarea title iframe xmp noembed noframes".split()}
#: A tag: quoted values may hold ">". Those that hold "<" are left to ``PageTree.tag_end``.
TAG = re.compile(r"""<(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>)?""", re.I)
UNQUOTED = re.compile(r"""[^<>"']*+""")
UP_TO_NEXT_TAG = re.compile(r"[^<>]*+>?")
#: Names in class, id and role; other quoted values are passed over, as they may hold markup of their own.
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))|"[^"]*"|'[^']*'""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])|aria-hidden\s*=\s*["']?true)""", re.I)
QUOTED = re.compile(r"""(?<!aria-hidden=)(?:"[^"]*"|'[^']*')""")
SIBLING_SHARE = 0.2
#: Elements beside the best container that hold text themselves: long ones may hold some links, short ones none.
TEXTS = HEADINGS | frozenset("p pre ul ol dl".split())
LONG_TEXT, TEXT_LINK_SHARE = 80, 0.25
LINK_LIST_SHARE = 0.5
LINK_LISTS = frozenset("ul ol dl table div section".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    skipped: bool = False
    doubtful: bool = False
    in_link: bool = False
    in_article: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0


class PageTree:
    """Elements of a page in document order, and its blocks of text with the element that holds each."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("html", -1)]
        self.open = [0]
        self.n_open: Counter[str] = Counter()
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[str] = []
        self.last_quote = {mark: html.rfind(mark) for mark in "\"'"}
        self.endless: set[int] = set()
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        at = 0
        while (start := html.find("<", at)) >= 0:
            self.add_text(html[at:start])
            if tag := TAG.match(html, start):
                at, name = tag.end() if tag[3] else self.tag_end(html, tag.end()), tag[2].lower()
                if tag[1]:
                    self.end_tag(name)
                    continue
                self.start_tag(name, tag[3] or html[tag.end():at])
                if name in RAW:
                    found = RAW[name].search(html, at)
                    at = found.start() if found else len(html)
            elif html.startswith(("<!", "<?", "</"), start):
                mark = "-->" if html.startswith("<!--", start) else ">"
                end = html.find(mark, start + 2)
                at = end + len(mark) if end >= 0 else len(html)
            else:
                self.add_text("<")
                at = start + 1
        self.add_text(html[at:])

    def tag_end(self, html: str, start: int) -> int:
        """End of the tag whose attributes begin at ``start``. A tag that never ends gives way to the next one.

        Places from which no end was found are remembered, so broken pages take linear time.
        """
        at, seen = start, []
        while at not in self.endless:
            seen.append(at)
            at = UNQUOTED.match(html, at).end()
            if html.startswith(">", at):
                return at + 1
            if at >= self.last_quote.get(html[at:at + 1], -1):
                break
            at = html.find(html[at], at + 1) + 1
        self.endless.update(seen)
        return UP_TO_NEXT_TAG.match(html, start).end()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.close({"p"}, BLOCKS - {"p"} - HEADINGS)
        if tag in VOID:
            return
        if tag in CLOSED_BY_NEXT:
            self.close(CLOSED_BY_NEXT[tag], {"ul", "ol", "dl", "table", "select"})
        above = self.elements[self.open[-1]]
        names = " ".join(map("".join, NAMES.findall(attributes))) if "=" in attributes else ""
        hidden = "hidden" in attributes and HIDDEN.search(QUOTED.sub("", attributes))
        skipped = above.skipped or tag in SKIPPED or bool(hidden) or tag == "header" and not above.in_article
        doubtful = tag == "form" or tag not in PLAIN and bool(
            names and FURNITURE.search(names) and FURNITURE.search(STATE.sub("", names)))
        above.links += tag == "a"
        self.n_open[tag] += 1
        self.elements.append(Element(tag, self.open[-1], skipped, doubtful, above.in_link or tag == "a",
                                     above.in_article or tag in ("article", "main")))
        self.open.append(len(self.elements) - 1)

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close({tag}, () if tag in BLOCKS else BLOCKS)

    def close(self, tags: set[str], limits: Collection[str]) -> None:
        """Close the innermost open element of ``tags`` with all in it, looking no further than ``limits``."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                self.n_open.subtract(self.elements[i].tag for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in limits:
                return

    def add_text(self, text: str) -> None:
        element = self.elements[self.open[-1]]
        if text and not element.skipped:
            text = unescape(text) if "&" in text else text
            self.pieces.append(text)
            element.chars += len(text)
            element.link_chars += len(text) * element.in_link

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.open[-1], text))
            self.pieces = []


def is_prose(element: Element) -> bool:
    """Whether a paragraph, heading or list reads as text by its length and its share of links."""
    share = TEXT_LINK_SHARE if element.chars >= LONG_TEXT else 0
    return element.tag in TEXTS and element.chars > 0 and element.link_chars <= share * element.chars


def drop_furniture(tree: PageTree) -> None:
    """Take out forms and elements with names of page furniture.

    Those stay that hold most of the page's text, if it is a form or has the main heading or part in it.
    """
    elements = tree.elements
    chars, holds_main = [e.chars for e in elements], [e.tag in ("h1", "main") for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        holds_main[elements[i].parent] |= holds_main[i]
    dropped = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        wraps_page = 2 * chars[i] > chars[0] and (e.tag == "form" or holds_main[i])
        dropped[i] = dropped[e.parent] or e.doubtful and not wraps_page
        if dropped[i]:
            elements[e.parent].links -= e.tag == "a" and not dropped[e.parent]
            e.chars = e.link_chars = e.links = 0
    tree.blocks = [(at, text) for at, text in tree.blocks if not dropped[at]]


def article_blocks(tree: PageTree) -> list[str]:
    """Text blocks of the best container, of the siblings that score like it and of the prose beside it.

    Where the page marks its article, loose prose beside it is not part of it, and lists of links in it are.
    """
    drop_furniture(tree)
    elements = tree.elements
    for at, text in tree.blocks:
        while at > 0 and elements[at].tag not in HOLDERS:
            at = elements[at].parent
        points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1
        while at >= 0 and share <= 3:
            elements[at].points += points / share
            at, share = elements[at].parent, share + 1
    for element in reversed(elements[1:]):
        above = elements[element.parent]
        above.chars += element.chars
        above.link_chars += element.link_chars
        above.links += element.links * (element.tag not in LINK_LISTS)
    score = [e.points * (1 - e.link_chars / max(1, e.chars)) for e in elements]
    best = max(range(len(elements)), key=score.__getitem__)
    at = best
    while at >= 0 and elements[at].tag not in ("article", "main"):
        at = elements[at].parent
    best = max(at, 0) or best
    enough = SIBLING_SHARE * score[best]
    inside = [False] * len(elements)
    for i, e in enumerate(elements):
        sibling = best and e.parent == elements[best].parent and (
            e.points and score[i] >= enough or at <= 0 and is_prose(e))
        link_list = at <= 0 and e.tag in LINK_LISTS and e.links > 1 and e.link_chars > LINK_LIST_SHARE * e.chars
        inside[i] = i == best or (e.parent >= 0 and inside[e.parent] or bool(sibling)) and not link_list
    return [text for at, text in tree.blocks if inside[at]]


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty where there is none."""
    return "\n".join(article_blocks(PageTree(html))) if html else ""


def extract_text(html: Column) -> Column:
    """Main text of a column of pages; null counts as empty."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return (read_table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
