"""Visible text of web pages, laid out as blocks, lists and tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

# Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown, those of formulas and drawings on the second line.
HIDDEN = set(
    "head script style template noscript iframe object title datalist audio video canvas "
    "annotation annotation-xml desc metadata defs symbol".split()
)
# Elements that can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# Formulas and drawings, in which a slash closes an element.
FOREIGN = {"math", "svg"}
# Elements that stand on lines of their own, and those with an empty line around them.
BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table ul caption tr".split()
)
# Labels of drawings and choices of forms have lines of their own too, but end no paragraph.
LINED = BLOCK | {"text", "optgroup", "option", "textarea"}
KEPT = {"pre", "textarea"}
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
# A start tag of the key ends an open element of the values, up to the limits.
ENDS = {
    **dict.fromkeys(BLOCK - {"html", "body", "li", "dt", "dd", "tr", "caption", "legend", "summary"}, ({"p"}, {"table", "td", "th"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
ENDS["thead"] = ENDS["tfoot"] = ENDS["tbody"]
# Parts of a table and the elements that hold them. Other content is moved in front of the table.
SECTIONS = {"thead", "tbody", "tfoot"}
HOLDERS = {
    **dict.fromkeys([*SECTIONS, "caption", "colgroup"], {"table"}),
    "col": {"colgroup", "table"},
    "tr": {"table"} | SECTIONS,
    **dict.fromkeys(["td", "th"], {"table", "tr"} | SECTIONS),
}
GRID = {"table", "tr", "colgroup"} | SECTIONS
UNMOVED = {"script", "style", "template"}
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
# White space that HTML collapses; a no-break space stays.
SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    __slots__ = ("attrs", "children", "lines", "tag", "veiled")

    def __init__(self, tag: str, attrs: dict[str, str | None], veiled: bool = False):
        self.tag, self.attrs, self.children = tag, attrs, []
        self.lines: list[str] = []  # a table's text
        # Takes part in the layout without its text; elements inside can be visible again.
        said = VISIBILITY.search(attrs.get("style") or "")
        self.veiled = said[1].lower() in ("hidden", "collapse") if said else veiled

    @property
    def shown(self) -> bool:
        return not (
            self.tag in HIDDEN
            or "hidden" in self.attrs
            or (self.tag == "dialog" and "open" not in self.attrs)
            or NOT_SHOWN.search(self.attrs.get("style") or "")
        )


class TreeBuilder(HTMLParser):
    """Builds the element tree, with the end tags that HTML implies."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {})]
        self.depths: dict[str, list[int]] = {}  # of the open elements, by tag

    def innermost(self, tags: Iterable[str], within: Iterable[str] = ()) -> int:
        """Depth of the last open element of these, 0 if there is none or one of ``within`` comes first."""
        found = 0
        for tag in tags:
            depths = self.depths.get(tag)
            if depths and depths[-1] > found:
                found = depths[-1]
        if found:
            for tag in within:
                depths = self.depths.get(tag)
                if depths and depths[-1] > found:
                    return 0
        return found

    def close_from(self, depth: int) -> None:
        """Close the open element at this depth and all inside it."""
        for element in self.open[depth:]:
            self.depths[element.tag].pop()
        del self.open[depth:]

    def add(self, node: Element | str) -> None:
        """Put a node into the open element, or in front of the table if it cannot stand there."""
        parent = self.open[-1]
        if parent.tag in GRID and not (isinstance(node, Element) and (node.tag in HOLDERS or node.tag in UNMOVED)):
            table = self.innermost({"table"})
            if table:  # the last child of its parent, as it is open
                self.open[table - 1].children.insert(-1, node)
                return
        parent.children.append(node)

    def begin(self, tag: str, attrs: dict[str, str | None]) -> None:
        element = Element(tag, attrs, self.open[-1].veiled)
        self.add(element)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        ended, limits = ENDS.get(tag, ((), ()))
        while depth := self.innermost(ended, limits):
            self.close_from(depth)
        if tag == "table" and (outer := self.innermost({"table"}, {"td", "th", "caption"})):
            self.close_from(outer)  # a table stands in another one only within a cell
        elif tag == "form" and self.open[-1].tag in GRID and self.innermost({"table"}):
            return  # a form around rows holds nothing
        elif tag in HOLDERS and (holder := self.innermost(HOLDERS[tag])) and self.innermost({"table"}):
            self.close_from(holder + 1)
            if tag in ("tr", "td", "th") and self.open[-1].tag == "table":
                self.begin("tbody", {})
            if tag in ("td", "th") and self.open[-1].tag != "tr":
                self.begin("tr", {})
        self.begin(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.innermost(FOREIGN, {"foreignobject"}):  # elsewhere the slash has no meaning
            self.close_from(len(self.open) - 1)

    def handle_endtag(self, tag):
        # A stray end tag does not close the cell around it.
        around = () if tag in ("table", "tr", "tbody", "thead", "tfoot", "body", "html") else ("table", "td", "th")
        if depth := self.innermost((tag,), around):
            self.close_from(depth)

    def parse_marked_section(self, i, report=1):
        """Text in formulas and drawings if it is CDATA; anything else after ``<![`` is a comment."""
        if self.rawdata.startswith("<![CDATA[", i) and self.innermost(FOREIGN, {"foreignobject"}):
            end = self.rawdata.find("]]>", i)
            if end >= 0:
                self.handle_data(self.rawdata[i + 9 : end])
                return end + 3
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        if not data.strip(" \t\n\r\f"):
            self.open[-1].children.append(data)
            return
        if self.open[-1].tag == "head":
            self.close_from(len(self.open) - 1)
        self.add(data)


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum((unicodedata.east_asian_width(c) in "WF") + 1 for c in text if not unicodedata.combining(c))


class Page:
    """Lines of text, with blanks and empty lines added only between contents."""

    def __init__(self):
        self.lines, self.line, self.gap, self.prefix = [], "", 0, ""

    def write(self, text: str, keep: bool = False) -> None:
        if keep:
            for i, part in enumerate(text.split("\n")):
                if i:
                    self.lines.append(self.line)
                    self.line = ""
                self.line += part
            return
        text = SPACE.sub(" ", text)
        if not self.line or self.line.endswith(" "):
            text = text.removeprefix(" ")
        if text:
            if not self.line:
                self.line, self.prefix = self.prefix, ""
            self.line += text

    def end_line(self, spaced: bool = False) -> None:
        """End the line; ``spaced`` asks for an empty line before what follows."""
        if self.line.strip(" "):
            self.lines.append(self.line.rstrip(" "))
        self.line = ""
        if spaced and self.lines and self.lines[-1]:
            self.lines.append("")

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def rows_of(table: Element) -> Iterator[Element]:
    """Rows of a table, but not of tables inside it."""
    waiting = table.children[::-1]
    while waiting:
        x = waiting.pop()
        if isinstance(x, Element) and x.shown:
            if x.tag == "tr":
                yield x
            elif x.tag in SECTIONS:
                waiting += x.children[::-1]


def render_table(table: Element) -> list[str]:
    """Cells in aligned columns; a cell of several lines takes several lines of its row."""
    grid, held = [], {}  # held: column -> rows that a cell above still covers
    for row in rows_of(table):
        cells, column = {}, 0
        for cell in row.children:
            if isinstance(cell, Element) and cell.tag in ("td", "th") and cell.shown:
                while held.get(column):
                    column += 1
                cells[column] = render(cell).split("\n")
                span, down = (int(n[:6]) if (n := (cell.attrs.get(k) or "").strip()).isdecimal() else 1 for k in ("colspan", "rowspan"))
                span, down = max(1, min(1000, span)), min(65534, down or 65534)  # limits of HTML; 0 rows are all that follow
                held.update(dict.fromkeys(range(column, column + span), down))
                column += span
        held = {c: n - 1 for c, n in held.items() if n > 1}
        if any(x != [""] for x in cells.values()):
            grid.append(cells)
    widths: dict[int, int] = {}
    for cells in grid:
        for c, lines in cells.items():
            widths[c] = max(widths.get(c, 0), *map(width, lines))
    out = []
    for cells in grid:
        for i in range(max(map(len, cells.values()))):
            texts = {c: lines[i] if i < len(lines) else "" for c, lines in cells.items()}
            out.append("  ".join(x + " " * (widths[c] - width(x)) for c in sorted(widths) if c <= max(cells) for x in [texts.get(c, "")]).rstrip(" "))
    return out


def visible_children(x: Element) -> list[Element | str]:
    """Children in reverse order, without the texts of a veiled element."""
    return [c for c in reversed(x.children) if not (x.veiled and isinstance(c, str))]


def render_all(root: Element) -> str:
    """All visible text; inner tables are laid out before those around them."""
    tables, waiting = [], [root]
    while waiting:
        x = waiting.pop()
        if x.tag == "table":
            tables.append(x)
        waiting += [c for c in x.children if isinstance(c, Element) and c.shown]
    for table in reversed(tables):
        captions = [render(c) for c in table.children if isinstance(c, Element) and c.tag == "caption" and c.shown]
        table.lines = [t for t in captions if t] + render_table(table)
    return render(root)


def render(root: Element) -> str:
    """The visible text below an element whose inner tables are laid out."""
    page = Page()
    # (element or text or closing step, list prefix state, preformatted)
    waiting: list[tuple] = [(x, None, root.tag in KEPT) for x in visible_children(root)]
    while waiting:
        x, counter, keep = waiting.pop()
        if isinstance(x, str):
            page.write(x, keep)
        elif callable(x):
            x()
        elif not x.shown:
            continue
        elif x.tag == "br":
            if page.line.strip(" ") or keep:
                page.end_line()
            elif page.lines and page.lines[-1]:
                page.lines.append("")
        elif x.tag == "img":
            page.write("" if x.veiled else x.attrs.get("alt") or "")
        elif x.tag == "table":
            page.end_line(True)
            page.lines += x.lines
            page.end_line(True)
        else:
            block, spaced = x.tag in LINED, x.tag in SPACED
            nested = counter is not None and x.tag in ("ul", "ol", "menu")
            if block:
                page.end_line(spaced and not nested)
                waiting.append((lambda spaced=spaced and not nested: page.end_line(spaced), None, False))
            if x.tag in ("ul", "ol", "menu"):
                start = (x.attrs.get("start") or "").strip()
                depth = 0 if counter is None else counter["depth"] + 1
                counter = {"depth": depth, "next": (int(start) if start.lstrip("-").isdecimal() else 1) if x.tag == "ol" else None}
            elif x.tag == "li":
                mark = "- "
                if counter and counter["next"] is not None:
                    mark, counter["next"] = f"{counter['next']}. ", counter["next"] + 1
                page.prefix = "  " * (counter["depth"] if counter else 0) + mark
            elif x.tag in ("optgroup", "option") and x.attrs.get("label"):
                page.write(x.attrs["label"])
                page.end_line()
                if x.tag == "option":
                    continue  # the label is shown instead of the text
            waiting += [(c, counter, keep or x.tag in KEPT) for c in visible_children(x)]
    return page.text()


def visible_text(html: str | None) -> str:
    """The visible text of one page; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render_all(builder.open[0])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"page_id": batch["page_id"], "text": batch["html"].map(visible_text, na_action=None)})


def extract(pages: DataFrame) -> DataFrame:
    """page_id and text of every page (page_id, html).

    All visible text is kept. Blocks stand on lines of their own, paragraphs,
    headings, lists and tables with an empty line around them; list items have
    their mark or number; table cells are aligned in columns. Scripts, styles,
    hidden elements and comments are left out. Tags that authors leave out are
    implied, and content that cannot stand in a table is shown before it.

    A null html gives an empty text. Rows are independent: repeated rows and
    null ids pass as they are, other columns are not read, and an empty table
    gives an empty result.
    """
    return pages.select("page_id", "html").mapInPandas(_extract, "page_id long, text string")
