"""Turn web pages into the text that a reader sees, keeping its layout.

A page becomes a tree first. Tags that HTML lets authors leave out are implied: a new paragraph,
list item, row or cell ends the open one, the first text or tag of the body ends the head, and what a
closing tag skips is closed with it. Hidden
parts are dropped: scripts, styles and the like, ``hidden`` elements and those styled away.
The tree is then laid out: blocks on lines of their own with a blank line between paragraphs,
list items with their mark and depth, table cells in aligned columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gazette.llm.text_arrays import pieces

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")

RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
INVISIBLE = {"head", "script", "style", "template", "noscript", "iframe", "noembed", "noframes", "object", "svg", "title", "datalist"}
IN_HEAD = {"base", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Blocks that stand apart by a blank line, and those on lines of their own.
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
BLOCKS = APART | {"address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
                  "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "menu", "nav", "section", "summary", "tr", "thead",
                  "tbody", "tfoot", "td", "th", "hr", "option", "optgroup"}
LISTS, SECTIONS = {"ul", "ol", "menu"}, {"thead", "tbody", "tfoot"}
WIDEST = 40  # characters that a column is padded to
NESTED_TABLES = 20  # deeper ones are laid out as plain blocks
#: Opening one of these ends an open element of the listed kinds, searched up to the nearest stop.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}


class Node:
    """``hidden`` parts are gone with all in them; ``visible`` is None where the element around decides."""

    __slots__ = ("tag", "hidden", "visible", "span", "inside")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.hidden, self.visible, self.span, self.inside = tag, tag in INVISIBLE, None, 1, []
        if not attributes or attributes.isspace():
            return
        values = {name.lower(): value.strip("\"'") for name, value in reversed(ATTRIBUTE.findall(attributes))}  # the first of a name counts
        style = values.get("style", "")
        self.hidden |= "hidden" in values or bool(NOT_SHOWN.search(style))
        if said := VISIBILITY.findall(style):
            self.visible = said[-1].lower() == "visible"
        if values.get("colspan", "").isdecimal():
            self.span = min(max(1, int(values["colspan"][:5])), 1000)  # the limit that HTML sets


def _end(stack: list[Node], kinds: set[str], stops: set[str]) -> None:
    """Close the innermost open element of ``kinds``, with all in it, unless a stop comes first."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in kinds:
            del stack[i:]
            return
        if stack[i].tag in stops:
            return


def _add_text(stack: list[Node], text: str) -> None:
    if stack[-1].tag == "head" and not text.isspace() and text:
        stack.pop()
    stack[-1].inside.append(text)


def build_tree(page: str) -> Node:
    root = Node("html")
    stack, at = [root], 0
    while match := TOKEN.search(page, at):
        if match.start() > at:
            _add_text(stack, page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            # A closing tag without its opening one is ignored; that of inline markup never closes a block.
            _end(stack, {tag}, set() if tag in {"table", "body", "html"} else {"table"} if tag in BLOCKS else BLOCKS)
            continue
        if tag == "html":  # the root
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            stack.pop()
        if tag in BLOCKS:
            _end(stack, {"p"}, {"td", "th", "li", "table", "div", "blockquote"})
        if tag in ENDS:
            _end(stack, *ENDS[tag])
        node = Node(tag, match[3])
        stack[-1].inside.append(node)
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            node.inside.append(page[at:close.start() if close else len(page)])
            at = close.end() if close else len(page)
        elif tag not in VOID:
            stack.append(node)
    _add_text(stack, page[at:])
    return root


class Layout:
    """Text with the line ends and spaces that are due before what comes next."""

    def __init__(self):
        self.out: list[str] = []
        self.lines, self.space, self.pre = 0, False, 0
        self.marked = False  # a list item's mark waits for its text
        self.lists: list[int | None] = []  # by open list, the last number, None if it has marks only

    def new_line(self, lines: int) -> None:
        if not self.marked:
            self.lines, self.space = max(self.lines, lines), False

    def add(self, text: str) -> None:
        if self.out:
            self.out.append("\n" * self.lines if self.lines else " " * self.space)
        self.lines, self.space, self.marked = 0, False, False
        self.out.append(text)

    def add_text(self, source: str) -> None:
        text = html.unescape(source) if "&" in source else source
        if self.pre:
            self.add(text)
            return
        if words := text.split():
            self.space |= text[0].isspace()
            self.add(" ".join(words))
        self.space |= text[-1:].isspace() and not self.lines

    def enter(self, tag: str, visible: bool = True) -> None:
        self.marked &= tag not in LISTS and tag != "li"
        if tag in BLOCKS:
            self.new_line(2 if tag in APART and not self.lists else 1)
        if tag in LISTS:
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            if visible:
                self.add("  " * (len(self.lists) - 1) + (f"{self.lists[-1]}." if self.lists and self.lists[-1] else "-"))
                self.space = self.marked = True
        elif tag == "br":
            self.lines, self.space = min(self.lines + 1, 2), False
        elif tag == "pre":
            self.pre += 1

    def leave(self, tag: str) -> None:
        self.marked &= tag != "li"
        if tag in LISTS:
            self.lists.pop()
        self.pre -= tag == "pre"
        if tag in BLOCKS:
            self.new_line(2 if tag in APART and not self.lists else 1)


def lay_out(root: Node, tables: int = 0, visible: bool = True) -> str:
    """The visible text of a tree. It keeps its own stack, as pages nest without limit."""
    layout, work = Layout(), [(root, False, visible)]
    while work:
        item, done, visible = work.pop()
        if done:
            layout.leave(item.tag)
        elif isinstance(item, str):
            if visible:
                layout.add_text(item)
        elif not item.hidden:
            visible = visible if item.visible is None else item.visible
            layout.enter(item.tag, visible)
            if item.tag == "table" and tables < NESTED_TABLES:
                if text := _table(item, tables + 1, visible):
                    layout.add(text)
                layout.leave(item.tag)
                continue
            work.append((item, True, visible))
            work.extend((x, False, visible) for x in reversed(item.inside))
    return "".join(layout.out)


def _is_loose(part: Node | str) -> bool:
    """Whether a part of a row is text or inline markup outside its cells."""
    return isinstance(part, str) or part.tag not in BLOCKS and not any(isinstance(x, Node) and x.tag in {"td", "th"} for x in part.inside)


def _table(table: Node, tables: int, visible: bool) -> str:
    """Rows of cells, each padded to the width of its column; what stands outside cells comes first.

    A cell keeps its own lines, so a row is as high as its highest cell. One that spans columns takes their room.
    """
    rows, other = [], Node("div")
    for part in table.inside:
        inside = isinstance(part, Node) and part.tag in SECTIONS and not part.hidden
        shown = part.visible if inside and part.visible is not None else visible
        for row in part.inside if inside else [part]:
            if not isinstance(row, Node) or row.tag != "tr":
                other.inside.append(row)
            elif not row.hidden:
                loose = Node("div")
                loose.inside = [x for x in row.inside if _is_loose(x)]
                if any(isinstance(x, Node) or x.strip() for x in loose.inside):
                    other.inside.append(loose)
                in_row = shown if row.visible is None else row.visible
                cells = [x for x in row.inside if not _is_loose(x) and not x.hidden]
                rows.append([([line for line in lay_out(x, tables, in_row).split("\n") if line], x.span) for x in cells])
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = min(WIDEST, max([widths.get(column, 0), *map(len, lines)]))
            column += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            column, line = 0, []
            for lines, span in row:
                room = sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1) if span > 1 else widths[column]
                line.append((lines[i] if i < len(lines) else "").ljust(room))
                column += span
            out.append("  ".join(line).rstrip())
    return "\n".join(x for x in [lay_out(other, tables, visible), *out] if x)


def page_text(page: str | None) -> str:
    return lay_out(build_tree(page or ""))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and text for each row of ``pages`` (page_id, html; other columns are ignored).

    A NULL or empty page has the empty text, markup that is cut off or wrongly nested is read as far
    as it goes, and repeated rows are read each. An empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "html"):
                texts = [page_text(x) for x in piece.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column("page_id").cast(pa.int64()), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(extract, "page_id long, text string")
