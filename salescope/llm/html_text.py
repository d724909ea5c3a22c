"""Visible text of web pages, laid out as a browser would.

A tree builder opens and closes the tags that HTML lets authors omit and moves
stray content of a table in front of it, visibility rules drop what is never
shown, and the tree is rendered with a blank line between blocks, marked list
items and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Generator, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object canvas audio video datalist select".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr form fieldset".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div article section header footer nav main aside address details summary li dt dd tr caption figcaption center".split()
)
CELLS = frozenset({"td", "th"})
SECTIONS = frozenset({"thead", "tbody", "tfoot"})
# The parts of a table, each with the elements of the table that may stay open around it.
TABLE_PARTS = (
    dict.fromkeys(CELLS, SECTIONS | {"tr"}) | {"tr": SECTIONS} | dict.fromkeys(SECTIONS | {"caption", "colgroup", "col"}, frozenset())
)
# Where a table takes no content but its parts and what is never shown.
BETWEEN_CELLS = SECTIONS | {"table", "tr", "colgroup"}
HEAD_CONTENT = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag closes these open elements, up to the nearest of the listed containers.
_IN_TABLE = CELLS | {"table", "caption", "template"}
CLOSES = {
    "li": ({"li"}, _IN_TABLE | {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, _IN_TABLE | {"dl"}), "dd": ({"dt", "dd"}, _IN_TABLE | {"dl"}),
    "tr": (CELLS | {"tr"}, {"table", "template"}), "td": (CELLS, {"tr", "table", "template"}), "th": (CELLS, {"tr", "table", "template"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
# HTML elements that end a drawing or formula they appear in, the elements of those that may hold HTML, and those never shown.
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
HOLDS_HTML = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
FOREIGN_HIDDEN = frozenset(
    "desc metadata defs symbol clippath mask marker pattern lineargradient radialgradient filter annotation annotation-xml".split()
)


@dataclass
class Element:
    """A node of the tree; its children are elements and strings."""

    tag: str
    hidden: bool = False
    children: list = field(default_factory=list)
    kind: str = ""  # "svg", "text" inside the text of a drawing, "math", or empty for HTML
    apart: bool = False  # drawn at a place of its own, so its words do not join others
    columns: int = 1  # of its table that a cell takes
    rows: int = 1
    first: int = 1  # the number of a list's first item


def _number(text: str | None, least: int, most: int, default: int = 1) -> int:
    """The whole number that an attribute begins with, within limits."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return min(max(int(found[1]), least), most) if found else default


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, however broken its markup is."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag is

    def _last(self, tags: Collection[str]) -> int:
        """The place of the innermost open element with one of the tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _cut(self, place: int) -> None:
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def _close(self, tags: Collection[str], within: Collection[str]) -> None:
        barrier = self._last(within)
        while (place := self._last(tags)) > barrier:
            self._cut(place)

    def _push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.open))
        self.open.append(element)

    def _table(self) -> int:
        """The place of the table that the innermost open element is in; 0 outside of tables."""
        table = self._last({"table"})
        return table if table > self._last({"template"}) else 0

    def _kind(self) -> str:
        """The kind of content that the innermost open element takes."""
        return "" if self.open[-1].tag in HOLDS_HTML else self.open[-1].kind

    def _add(self, node: Element | str, in_table: bool = False) -> None:
        """Append to the innermost open element, or put what a table cannot hold in front of the table."""
        table = 0 if in_table or self.open[-1].tag not in BETWEEN_CELLS else self._table()
        if table:
            # An open table is the last child of its parent.
            self.open[table - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _enter_table_part(self, tag: str) -> None:
        """Close what cannot stay open around a part of the innermost table, and open the row that a cell needs."""
        self._cut(max(self._table(), self._last(TABLE_PARTS[tag])) + 1)
        if tag in CELLS and self.open[-1].tag != "tr":
            row = Element("tr")
            self._add(row, in_table=True)
            self._push(row)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]], closed: bool = False) -> None:
        if self._kind() and tag in ENDS_FOREIGN:
            while self._kind():
                self._cut(len(self.open) - 1)
        if self.open[-1].tag == "head" and tag not in HEAD_CONTENT:
            self._cut(len(self.open) - 1)
        part = tag in TABLE_PARTS and self._table() > 0
        if part:
            self._enter_table_part(tag)
        elif self.open[-1].tag in BETWEEN_CELLS and self._table():
            if tag == "form":
                return  # such a form holds nothing; the rows after it belong to the table
            if tag == "table":
                self._cut(self._table())
        if tag in BLOCKS and tag != "html":
            self._close({"p"}, {"td", "th", "table", "button", "caption"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        kind = tag if tag in ("svg", "math") else self._kind()
        if kind == "svg" and tag == "text":
            kind = "text"
        named = dict(attrs)
        style = re.sub(r"\s", "", named.get("style") or "").lower()
        hidden = tag in HIDDEN or "hidden" in named or "display:none" in style or "visibility:hidden" in style
        element = Element(tag, hidden or bool(kind) and tag in FOREIGN_HIDDEN, kind=kind)
        element.apart = kind == "text" and (tag == "text" or not named.keys().isdisjoint(("x", "y", "dy"))) or kind == "math" and tag == "mtd"
        if tag in CELLS:
            # Browsers' limits. A height of 0 reaches to the end of the table.
            element.columns = _number(named.get("colspan"), 1, 1000)
            element.rows = _number(named.get("rowspan"), 0, 65534) or 65534
        elif tag == "ol":
            element.first = _number(named.get("start"), -(10**9), 10**9)
        self._add(element, part or tag in ("script", "style", "template"))
        if tag not in VOID and not (closed and kind):
            self._push(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs, closed=True)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("table", "template"):
            within = {"template"}
        else:
            within = {"table", "template"} if tag in TABLE_PARTS else _IN_TABLE
        place = self._last({tag})
        if place and place >= self._last(within):
            self._cut(place)

    def handle_data(self, data: str) -> None:
        blank = not data.strip(" \t\n\r\f")
        if self.open[-1].tag == "head" and not blank:
            self._cut(len(self.open) - 1)
        if self._kind() != "svg":  # a drawing shows only what is in its text elements
            self._add(data, in_table=blank)


class Layout:
    """Collects text with no more white space between blocks than a reader sees."""

    def __init__(self):
        self.out: list[str] = []
        self.gap = 0  # line breaks due before the next text
        self.blank = False
        self.held = ""  # white space of preformatted text, shown if more text follows

    def preformatted(self, data: str) -> None:
        """Add text whose white space counts."""
        solid = data.rstrip(" \t\n\r\f")
        if solid:
            self.text(self.held + solid, keep=True)
            self.held = ""
        self.held += data[len(solid) :]

    def text(self, data: str, keep: bool = False) -> None:
        words = data if keep else re.sub(r"[ \t\n\r\f]+", " ", data)
        if not keep:
            lead, words = words[:1] == " ", words.strip(" ")
            self.blank |= lead
        if not words:
            return
        if self.out:
            self.out.append("\n" * self.gap if self.gap else " " * self.blank)
        self.gap, self.blank = 0, not keep and data[-1:].isspace()
        self.out.append(words)

    def line(self, breaks: int) -> None:
        self.gap, self.blank, self.held = max(self.gap, breaks), False, ""

    def render(self, element: Element, marker: str = "", keep: bool = False) -> Generator:
        """Add the visible text of ``element`` and all below it; a step for ``run``."""
        if element.hidden:
            return
        tag = element.tag
        if tag == "br" and keep:
            self.held += "\n"
            return
        if tag == "br":
            self.gap, self.blank = min(self.gap + 1, 2), False
            return
        if tag == "table":
            self.line(2)
            for row in (yield table_lines(element)):
                self.text(row, keep=True)
                self.line(1)
            self.line(2)
            return
        breaks = 2 if tag in PARAGRAPHS else int(tag in BLOCKS)
        if breaks:
            self.line(breaks)
        self.blank |= element.apart
        if marker:
            self.text(marker)
            self.blank = True
        number = element.first - 1
        keep |= tag == "pre"
        for place, child in enumerate(element.children):
            if isinstance(child, str) and keep:
                # A line break right after the tag is not part of the text.
                self.preformatted(child.removeprefix("\n") if tag == "pre" and not place else child)
            elif isinstance(child, str):
                self.text(child)
            elif child.tag == "li":
                number += 1
                yield self.render(child, f"{number}." if tag == "ol" else "-", keep)
            else:
                yield self.render(child, keep=keep)
        self.blank |= element.apart
        if breaks:
            self.line(breaks)


def _rows(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag in ("tr", "caption"):
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def table_lines(table: Element) -> Generator:
    """The rows of a table as lines, with cells padded to the width of their column; a step for ``run``."""
    rows = []
    taken: dict[int, int] = {}  # columns that cells of earlier rows reach into, and for how many rows more
    for row in _rows(table):
        if row.tag == "caption":
            rows.append([(yield rendered(row))])
            continue
        cells, below = [], {}
        for cell in row.children:
            if isinstance(cell, Element) and cell.tag in CELLS and not cell.hidden:
                while len(cells) in taken:
                    cells.append("")
                if cell.rows > 1:
                    below |= dict.fromkeys(range(len(cells), len(cells) + cell.columns), cell.rows - 1)
                cells += [re.sub(r"\s*\n\s*", " / ", (yield rendered(cell))), *[""] * (cell.columns - 1)]
        taken = {column: left - 1 for column, left in taken.items() if left > 1} | below
        while cells and not cells[-1]:
            cells.pop()
        rows.append(cells)
    columns = max((len(r) for r in rows if len(r) > 1), default=0)
    widths = [max((len(r[k]) for r in rows if len(r) > max(k, 1)), default=0) for k in range(columns)]
    return ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() if len(r) > 1 else "".join(r) for r in rows if any(r)]


def rendered(element: Element) -> Generator:
    """The visible text of one element; a step for ``run``."""
    layout = Layout()
    yield layout.render(Element("div", children=element.children))
    return "".join(layout.out)


def run(step: Generator):
    """The result of a step, after all steps that it yields; pages nest deeper than Python's calls may."""
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as end:
            steps.pop()
            result = end.value
    return result


def visible_text(html: str | None) -> str | None:
    """All text that a browser would show for a page; null for null."""
    if html is None:
        return None
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return run(rendered(builder.root))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and visible ``text`` of each page; a null page gives null, an empty one an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(html.as_py()) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_col)
