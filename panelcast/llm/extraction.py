"""Main text of web pages by scoring their element tree.

Paragraphs earn points for their length and commas and pass them up: all to the
parent, half to the grandparent.  Links take their share of the points away.
The best container is the article; siblings that score well belong to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read, with_workers

# Elements that start a block of text of their own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text is never part of an article.
DROPPED = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object script select
style svg template textarea title video audio""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open paragraph or item of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}}
# Words in class, id or role that mark menus, adverts, notices and comments.
SIDE_WORDS = frozenset("""ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment
comments consent contentinfo cookie cookies discussion disqus feedback footer form gdpr header login menu modal nav navbar
navigation newsletter notice notices pager pagination paywall popup promo promoted promotion recommended related replies
responses search share sharing sidebar signup skyscraper social sponsor sponsored subscribe subscription tags toolbar
widget""".split())
# Those of them that mark what readers wrote, however long it is.
REPLY_WORDS = frozenset("comment comments discussion disqus replies responses".split())
# Class names that mark an advert inside a line of text, as names of their own: "ad", not "ad-hoc".
ADVERTS = frozenset("ad ads advert advertisement advertisements adverts promo promoted promotion sponsor sponsored".split())
# Elements that may stand in a page's head; anything else starts its body.
HEAD_CONTENT = frozenset("base html link meta noscript script style template title".split())
_WORDS = re.compile(r"[a-z]+")


class Node:
    """An element that holds blocks of text."""

    __slots__ = ("tag", "parent", "dropped", "marks", "in_article", "points", "links", "chars")

    def __init__(self, tag: str, parent: "Node | None", dropped: bool, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.marks = tag, parent, dropped, marks
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.points, self.links, self.chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.links / max(self.chars, 1))

    def within(self, other: "Node") -> bool:
        node = self
        while node is not None and node is not other:
            node = node.parent
        return node is other


class PageTree(HTMLParser):
    """Blocks of a page in order, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.blocks: list[tuple[Node, str, int]] = []
        self.text: list[str] = []
        self.links = self.link_chars = 0
        self.hidden: list[str] = []  # open inline elements whose text is dropped

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self.at, text, min(self.link_chars, len(text))))
        self.text, self.link_chars = [], 0

    def _close(self, tags: set[str], stop: frozenset[str] = frozenset()) -> None:
        node = self.at
        while node.parent is not None and node.tag not in tags and node.tag not in stop:
            node = node.parent
        if node.tag in tags and node.parent is not None:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if self.at.tag == "head" and tag not in HEAD_CONTENT:
            self._close({"head"})
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        named = {name: (value or "").lower() for name, value in attrs}
        marks = SIDE_WORDS.intersection(_WORDS.findall(" ".join(named.get(a, "") for a in ("class", "id", "role"))))
        if tag in ("html", "body", "main") or tag == "article" and "comment" not in named.get("class", ""):
            marks = frozenset()
        elif self.at.in_article:  # an article's own header holds its headline
            marks -= {"header"}
        side = tag in DROPPED or "hidden" in named or named.get("aria-hidden") == "true" or (
            "display:none" in named.get("style", "").replace(" ", ""))
        if tag not in BLOCKS and tag not in DROPPED:
            if self.hidden or side or not ADVERTS.isdisjoint(named.get("class", "").split()):
                self.hidden.append(tag)
            self.links += tag == "a"
            return
        self._end_block()
        self.hidden = []
        if tag == "hr":
            return
        if tag in BLOCKS:
            self._close({"p"} | (HEADINGS if tag in HEADINGS else set()), BLOCKS - {"p"} - HEADINGS)
        if tag in CLOSES:
            self._close(CLOSES[tag], frozenset({"ul", "ol", "dl", "table"}))
        side = side or tag == "header" and not self.at.in_article  # a page's header, unless it heads the article
        self.at = Node(tag, self.at, self.at.dropped or side, marks)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in BLOCKS and tag != "hr":
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS or tag in DROPPED:
            self._end_block()
            self.links = 0
            self._close({tag})
        elif self.hidden:
            if tag in self.hidden:
                del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data):
        if self.at.tag == "head" and not self.hidden and data.strip():
            self._close({"head"})
        if self.at.dropped or self.hidden:
            return
        self.text.append(data)
        if self.links:
            self.link_chars += len(data)

    def close(self):
        super().close()
        self._end_block()


def _without_sides(blocks: list[tuple[Node, str, int]]) -> list[tuple[Node, str, int]]:
    """Blocks outside the elements whose names mark them as surroundings.

    A marked element stays if it holds a main element, an article longer than
    all that lies outside marked elements, or, unless readers wrote it, most of
    the text: its name then tells of the page's layout.
    """
    held: dict[Node, int] = {}
    marked: list[bool] = []
    outside = total = 0
    for node, text, links in blocks:
        own, side = len(text) - links, False
        while node is not None:
            held[node] = held.get(node, 0) + own
            side = side or bool(node.marks)
            node = node.parent
        marked.append(side)
        total += own
        outside += own * (not side)
    if not any(marked):
        return blocks
    kept: set[Node] = set()
    for node, chars in held.items():
        if node.tag == "main" or node.tag == "article" and not node.marks and chars > outside:
            while node is not None and node not in kept:
                kept.add(node)
                node = node.parent
        elif node.marks and not node.marks & REPLY_WORDS and 2 * chars > total:
            kept.add(node)

    def is_side(node: Node | None) -> bool:
        while node is not None and (not node.marks or node in kept):
            node = node.parent
        return node is not None

    return [block for block, side in zip(blocks, marked) if not side or not is_side(block[0])]


def _article(blocks: list[tuple[Node, str, int]]) -> list[Node]:
    """The best container and the siblings that belong to it."""
    scored: dict[Node, None] = {}
    for node, text, links in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = node.parent if node.tag in ("p", "pre", "li", "td", *HEADINGS) and node.parent else node
        for above, share in ((holder, 1.0), (holder.parent, 0.5)):
            if above is not None:
                above.points += share * points * (node.tag not in HEADINGS)
                above.links += links
                above.chars += len(text)
                scored[above] = None
    best = max(scored, key=Node.score)
    node = best
    while node is not None and node.tag != "article":
        node = node.parent
    best = node or best
    least = max(3.0, 0.2 * best.score())
    siblings = {n for n in scored if n.parent is best.parent and n.score() >= least}
    beside = {n for n, text, links in blocks if n.parent is best.parent and best.parent is not None
              and (n.tag in HEADINGS or n.tag in ("p", "pre", "blockquote") and 4 * links < len(text))}
    return [best, *(siblings | beside) - {best}]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line; empty if it has none."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    blocks = _without_sides(tree.blocks)
    if not blocks:
        return ""
    article = _article(blocks)
    return "\n\n".join(text for node, text, _ in blocks if any(map(node.within, article)))


def extract(html: Column) -> Column:
    """Main text of a column of pages; null and empty pages give an empty text."""

    @F.arrow_udf("string")
    def of_pages(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return of_pages(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, ready to join a corpus."""
    pages = read(with_workers(spark), tables_dir, "pages")
    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
