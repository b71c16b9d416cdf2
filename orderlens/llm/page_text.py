"""Visible text of web pages, laid out as a browser would show it.

A page's tags are read into a tree of blocks with the end tags that HTML
leaves out. Hidden parts are dropped. Blocks stand on lines of their own,
paragraphs and headings between blank lines, list items behind a mark, and
table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.tables import row_schema, whole_row

#: A longer cell doesn't widen the other rows any further.
MOST_PADDED = 40

# Element names as HTML defines them.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe template".split())
HIDDEN = frozenset("head script style title noscript iframe template svg object video audio canvas select".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
BLOCK = SPACED | frozenset(
    "html body address article aside dd details div dt fieldset figcaption footer form header hr li main nav section summary tr caption".split()
)
#: A start tag of the key ends an open element of the values, unless an element of the last set lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
} | {
    name: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})
    for name in ("thead", "tbody", "tfoot", "caption", "colgroup")
}
#: Elements that hold rows or cells. Anything else straight in them is shown before the table.
TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())
_IN_TABLES = TABLE_PARTS | {"td", "th", "caption", "colgroup", "col"}
_ENDS_PARAGRAPH = BLOCK - {"html", "body", "tr", "caption"}
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_MAY_HIDE = re.compile("hidden|display", re.I)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACES = re.compile(r"[ \t\r\n\f]+")


class Node:
    """An element with its children: strings and other elements."""

    __slots__ = ("name", "children", "hidden")

    def __init__(self, name: str, hidden: bool = False):
        self.name, self.hidden, self.children = name, hidden, []


def not_shown(attributes: str) -> bool:
    """Whether an element with these attributes is hidden. Only names and styles count, not words in other values."""
    if not _MAY_HIDE.search(attributes):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "style" and _HIDING_STYLE.search(value) or name == "aria-hidden" and value.strip("\"'").lower() == "true":
            return True
    return False


def parse(html: str) -> Node:
    """The tree of a page. Tags that don't fit are passed over; open elements end with the page."""
    root = Node("html")
    open_ = [root]

    def end(names: set[str], within: set[str]) -> None:
        """End the outermost open element of ``names`` that stands within none of ``within``."""
        found = len(open_)
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].name in names:
                found = k
            elif open_[k].name in within:
                break
        del open_[found:]

    def close_tag(name: str) -> None:
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].name == name:
                del open_[k:]
                return
            if open_[k].name == "table":
                return

    def table_at() -> int:
        """Place of the innermost open table if none of its cells is open, else 0."""
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].name == "table":
                return k
            if open_[k].name in ("td", "th", "caption"):
                return 0
        return 0

    def enter_table_part(name: str) -> None:
        """End what doesn't belong around a part of a table, and start the row that a cell lacks."""
        table = table_at()
        if not table:
            return
        if name == "table":
            del open_[table:]
            return
        inner = table + 1
        while inner < len(open_) and open_[inner].name in TABLE_PARTS:
            inner += 1
        del open_[inner:]
        if name in ("td", "th") and open_[-1].name != "tr":
            row = Node("tr")
            open_[-1].children.append(row)
            open_.append(row)

    def add(child: Node | str) -> None:
        """Add to the open element, or before the table if that is no place for ``child``."""
        stray = child.strip() if isinstance(child, str) else child.name not in _IN_TABLES
        if stray and open_[-1].name in TABLE_PARTS and (table := table_at()):
            open_[table - 1].children.insert(-1, child)  # an open table is the last child
        else:
            open_[-1].children.append(child)

    at = 0
    while at < len(html):
        tag = _TOKEN.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            add(unescape(text))
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if closing:
            close_tag(name)
            continue
        if name in IMPLIED_END:
            end(*IMPLIED_END[name])
        if name in _ENDS_PARAGRAPH:
            end({"p"}, {"table", "td", "th", "li", "div", "blockquote"})
        if name in _IN_TABLES:
            enter_table_part(name)
        elif name == "form" and open_[-1].name in TABLE_PARTS:
            continue  # the rows and cells in it are the table's
        node = Node(name, name in HIDDEN or bool(attributes and not_shown(attributes)))
        add(node)
        if name in RAW_TEXT:
            close = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            node.children.append(html[at : close.start() if close else len(html)])
            at = close.end() if close else len(html)
        elif name not in VOID:
            open_.append(node)
    return root


class Page:
    """Collects lines; blank lines stand only between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line = ""
        self.gap = False
        self.mark = ""

    def say(self, text: str) -> None:
        self.line += text.lstrip(" ") if not self.line or self.line.endswith(" ") else text

    def end_line(self, blank: bool = False) -> None:
        if self.mark and self.line == self.mark:
            return  # a list mark waits for the first text of its item
        if self.line.strip():
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.line.rstrip())
            self.gap = False
        self.line = ""
        self.gap |= blank

    def end_item(self) -> None:
        self.mark = ""


def render(root: Node) -> str:
    """The visible text of a tree. The walk keeps its own stack, so depth doesn't matter."""
    page = Page()
    stack: list[tuple[object, str, int, bool]] = [(root, "", 0, False)]
    counters: list[int] = []
    while stack:
        item, mark, depth, pre = stack.pop()
        if isinstance(item, str):
            if not pre:
                page.say(_SPACES.sub(" ", item))
            else:
                first, *rest = item.split("\n")
                page.line += first
                for line in rest:
                    page.end_line()
                    page.line = line
        elif callable(item):
            item()
        elif not item.hidden:
            name = item.name
            if name == "br":
                page.end_line()
                continue
            if name == "hr":
                page.end_line(blank=True)
                continue
            if name == "table":
                page.end_line(blank=True)
                for line in table_lines(item):
                    page.line = line
                    page.end_line()
                page.end_line(blank=True)
                continue
            if name == "li":
                page.mark = ""
            if name in BLOCK:
                spaced = name in SPACED and not (depth and name in ("ul", "ol"))
                page.end_line(blank=spaced)
                stack.append(((lambda blank=spaced: page.end_line(blank=blank)), "", depth, pre))
            if name in ("ul", "ol"):
                counters.append(0)
                stack.append((counters.pop, "", depth, pre))
                mark, depth = ("1" if name == "ol" else "-"), depth + 1
            elif name == "li":
                if counters:
                    counters[-1] += 1
                page.line = page.mark = "  " * max(0, depth - 1) + (f"{counters[-1]}. " if mark == "1" else "- ")
                stack.append((page.end_item, "", depth, pre))
            stack += [(child, mark, depth, pre or name == "pre") for child in reversed(item.children)]
    page.end_line()
    return "\n".join(page.lines)


def table_lines(table: Node) -> list[str]:
    """The rows of a table with cells padded to the width of their column, up to ``MOST_PADDED``. A cell's own lines are joined."""
    rows, queue = [], list(reversed(table.children))
    while queue:
        node = queue.pop()
        if isinstance(node, str) or node.hidden:
            continue
        if node.name == "tr":
            cells = [c for c in node.children if isinstance(c, Node) and not c.hidden and c.name in ("td", "th")]
            rows.append([" ".join(_cell_text(c).split()) for c in cells])
        elif node.name == "caption":
            rows.append([" ".join(_cell_text(node).split())])
        else:
            queue += reversed(node.children)
    widths = [min(MOST_PADDED, max((len(r[k]) for r in rows if k < len(r) - 1), default=0)) for k in range(max(map(len, rows), default=0))]
    return ["  ".join(cell.ljust(widths[k]) if k < len(r) - 1 else cell for k, cell in enumerate(r)) for r in rows]


def _cell_text(cell: Node) -> str:
    """All visible text under a cell, nested tables included."""
    out, stack = [], [cell]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        elif not node.hidden:
            if node.name in BLOCK or node.name in ("br", "td", "th"):
                out.append(" ")
            stack += reversed(node.children)
    return "".join(out)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html and other columns) as a struct ``row``, with the visible ``text``; null html gives null."""
    others = pages.drop("html")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if html is None else render(parse(html)) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return pages.select("html", whole_row(others)).mapInArrow(extract, row_schema(others, "text string"))
