"""Visible text of web pages, laid out the way a browser would show it.

A tree builder follows the usual rules for tags that HTML leaves out (a new
paragraph or list item ends the last one, a block ends an open paragraph) and
decides what is visible. Blocks start on lines of their own, with a blank line
around paragraphs and headings; list items carry their bullet or number at
their depth; the cells of a table are aligned in columns. What stands in a table
outside its cells is shown before it, and of a drop-down list the chosen option.

Defined cases: a null or empty page has an empty text; unclosed, stray and
misnested tags never fail; text outside the body is shown if it is visible;
repeated rows return as often as they occur; other columns pass through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "title style script noscript template iframe object canvas audio video datalist defs symbol desc annotation annotation-xml".split()
)
QUIET = frozenset({"svg", "select"})  # show no text but that of the elements in SPOKEN
SPOKEN = frozenset({"text", "foreignobject", "option"})
APART = frozenset({"text", "option", "mtd"})  # inline, but never joined to the words beside them
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav header footer main aside address form fieldset details summary figcaption li dt dd tr caption"
    " center menu dir hgroup legend search".split()
)
# An opening tag ends the nearest open element of these kinds, unless one of the stop elements lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "table": ({"table"}, {"td", "th", "caption"}),
    "option": ({"option"}, {"select"}),
}
ENDS_P = BLOCKS - {"html", "li", "dt", "dd", "tr", "caption", "body"}
# Parts of a table go into the nearest open element of these kinds and end all that is open inside it.
SECTIONS = frozenset({"table", "tbody", "thead", "tfoot"})
HOLDERS = dict.fromkeys(["tbody", "thead", "tfoot", "caption", "colgroup"], frozenset({"table"}))
HOLDERS |= {"tr": SECTIONS, "td": SECTIONS | {"tr"}, "th": SECTIONS | {"tr"}}
FRAME = SECTIONS | {"tr", "colgroup"}  # hold parts of a table only
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
BLANKS = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("children", "pre", "quiet", "shown", "start", "tag")

    def __init__(self, tag: str, shown: bool = True, start: int = 1) -> None:
        self.tag, self.shown, self.start, self.children = tag, shown, start, []
        self.pre = self.quiet = False


class TreeBuilder(HTMLParser):
    """Builds the tree of one page; hidden elements stay in it, marked as such."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]
        self.n_open: Counter[str] = Counter()  # by tag, so that stray end tags cost no search
        self.chosen: Node | None = None  # the option that the current drop-down list shows
        self.lists_all = False

    def place(self, child: Node | str) -> None:
        """Adds to the innermost open element, or before the table if that element cannot hold it."""
        parent = self.open[-1]
        fits = not child.strip() if isinstance(child, str) else child.tag in HOLDERS or child.tag == "col"
        if parent.tag not in FRAME or fits:
            parent.children.append(child)
            return
        depth = len(self.open) - 1
        while self.open[depth].tag != "table":
            depth -= 1
        self.open[depth - 1].children.insert(-1, child)  # an open table is the last child

    def choose(self, option: Node, given: dict[str, str | None]) -> None:
        """A drop-down list shows its last selected option, or else the first that can be selected."""
        option.shown = "selected" in given or (self.chosen is None and "disabled" not in given)
        if option.shown:
            if self.chosen:
                self.chosen.shown = False
            self.chosen = option

    def close_from(self, depth: int) -> None:
        self.n_open.subtract(node.tag for node in self.open[depth:])
        del self.open[depth:]

    def end(self, tags: set[str] | frozenset[str], stops: set[str] | frozenset[str]) -> None:
        """Ends the innermost open element with one of these tags, unless a stop is open inside it."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                self.close_from(depth)
                return
            if self.open[depth].tag in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "head":  # all that a head can hold is hidden by itself, and anything else ends it
            return
        if tag in ENDS_P:
            self.end({"p"}, {"td", "th", "table", "li", "div"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        if tag in HOLDERS:
            if not any(self.n_open[holder] for holder in HOLDERS[tag]):  # outside of tables these tags mean nothing
                return
            depth = next(d for d in range(len(self.open) - 1, 0, -1) if self.open[d].tag in HOLDERS[tag])
            self.close_from(depth + 1)
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                self.handle_starttag("tr", [])
        given = dict(attrs)
        unseen = tag in HIDDEN or "hidden" in given or given.get("aria-hidden") == "true" or UNSEEN_STYLE.search(given.get("style") or "")
        first = given.get("start") or ""
        node = Node(tag, not unseen, int(first) if re.fullmatch(r"-?[0-9]{1,9}", first) else 1)
        parent = self.open[-1]
        node.pre = parent.pre or tag == "pre"
        node.quiet = tag in QUIET or (parent.quiet and tag not in SPOKEN)
        if tag == "select":
            size = given.get("size") or ""
            self.chosen, self.lists_all = None, "multiple" in given or (size.isdecimal() and int(size[:9]) > 1)
        elif tag == "option" and parent.tag in ("select", "optgroup") and not self.lists_all:
            self.choose(node, given)
        self.place(node)
        if tag not in VOID:
            self.open.append(node)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, {"table"} if tag not in ("table", "body", "html") else frozenset())

    def handle_data(self, data: str) -> None:
        self.place(data)


class Layout:
    """Lines of text with collapsed blanks and at most one blank line between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False
        self.pre = False  # whether the current line keeps its blanks

    def finish_line(self, blank: bool = False) -> None:
        line = "".join(self.words)
        line = line.rstrip() if self.pre else BLANKS.sub(" ", line).strip(" ")
        self.words, self.pre = [], False
        if line:
            self.put(line)
        self.gap |= blank

    def put(self, line: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines.append(line)


def render(root: Node) -> list[str]:
    """The visible lines below a node. Depth is bounded by memory, not by recursion: pages nest without limit."""
    frames = [(root, iter(root.children), Layout(), 0)]
    while True:
        node, children, out, number = frames[-1]
        child = next(children, None)
        if child is None:
            frames.pop()
            if node.tag in BLOCKS or node.tag in ("td", "th", ""):
                out.finish_line(node.tag in SPACED and node.tag != "table")
            elif node.tag in APART:
                out.words.append(" ")
            if not frames:
                return out.lines
            close(node, out, frames, number)
        elif isinstance(child, str):
            if node.quiet or node.tag in FRAME:
                continue
            if node.pre:
                first, *rest = child.split("\n")
                out.words.append(first)
                for line in rest:
                    out.put("".join(out.words).rstrip())
                    out.words = [line]
                out.pre = True
            else:
                out.words.append(child)
        elif child.shown:
            if child.tag == "br":
                out.finish_line()
            elif child.tag in ("td", "th", "li", "table"):
                inside = Layout()
                if child.tag != "td" and child.tag != "th":
                    out.finish_line(child.tag == "table")
                frames.append((child, iter(child.children), inside, 0))
            else:
                if child.tag in BLOCKS:
                    out.finish_line(child.tag in SPACED)
                elif child.tag in APART:
                    out.words.append(" ")
                frames.append((child, iter(child.children), out, 0))


def close(node: Node, out: Layout, frames: list, number: int) -> None:
    """Puts a finished list item, cell or table into the layout around it."""
    parent, children, around, count = frames[-1]
    if node.tag == "li":
        frames[-1] = (parent, children, around, count + 1)
        mark = f"{parent.start + count}. " if parent.tag == "ol" else "- "
        for n, line in enumerate(out.lines):
            if line:
                around.put((mark if n == 0 else " " * len(mark)) + line)
    elif node.tag in ("td", "th"):
        around.words.append("\0" + " ".join(x for x in out.lines if x) + "\0")
    elif node.tag == "table":
        for line in aligned(out.lines):
            around.put(line)
        around.gap = True


def aligned(lines: list[str]) -> list[str]:
    """Table rows with their cells padded to the width of the column; other lines stay."""
    rows = [[c.strip() for c in re.findall("\0([^\0]*)\0", line)] for line in lines]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths[: len(row)] = [max(w, len(c)) for w, c in zip(widths, row)]
    return ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() if row else line for line, row in zip(lines, rows)]


def page_text(html: str | None) -> str:
    """Visible text of one page."""
    builder = TreeBuilder()
    builder.feed((html or "").replace("\0", ""))
    builder.close()
    return "\n".join(render(builder.root)).strip("\n")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the page's visible text, instead of its ``html``."""

    @F.pandas_udf("string")
    def visible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(page_text)

    return pages.withColumn("text", visible(F.col(html))).drop(*([html] if html.lower() != "text" else []))
