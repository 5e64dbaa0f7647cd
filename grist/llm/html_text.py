"""The visible text of web pages, laid out as a reader sees it.

A tree builder turns tags into nested elements, adding the ends that authors leave out. A renderer then walks the tree:
hidden elements vanish, blocks stand on lines of their own, list items get their marks, preformatted text keeps its
spaces, and table cells line up in columns.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grist.sources.tables import table_path

TOKEN = re.compile(r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])|["'])|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++)))?""")
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: their content is no markup
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template title noscript iframe object audio video canvas datalist noembed noframes "
                   "desc metadata defs symbol clippath annotation annotation-xml".split())
#: all that may stand in a head; anything else ends it
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: blocks with a blank line around them, and blocks that only start on a new line
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCK = SPACED | frozenset("address article aside body caption center dd details dialog dir div dt fieldset figcaption footer form header hgroup html "
                           "legend li main menu nav optgroup option search section summary tbody td text tfoot th thead tr".split())
ENDS_P = SPACED | frozenset("address article aside center details dialog dir div fieldset figcaption footer form header hgroup main menu nav search section summary li dd dt".split())
#: a start tag closes these open elements, up to the nearest of the second set
IMPLIED_ENDS = {
    **dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu", "dir"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select", "datalist"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption", "colgroup"}, {"table"})),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"})),
    "body": ({"head"}, {"html"}),
}
#: an end tag doesn't reach out of these
SCOPES = frozenset(("table", "td", "th", "caption"))
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())
HIDDEN_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.children = tag, attrs, []


def attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(source)} if source.strip(" \t\r\n/") else {}


def parse(page: str) -> Element:
    """The element tree of a page; no input is an error."""
    root = Element("html", {})
    stack, count, at = [root], {"html": 1}, 0

    def close(tags: set[str] | frozenset[str], stop: set[str] | frozenset[str]) -> None:
        """Closes the outermost open element of ``tags`` that is nearer than ``stop``, with all in it."""
        depth = None
        if any(count.get(t) for t in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in tags:
                    depth = i
                elif stack[i].tag in stop:
                    break
        if depth is not None:
            for element in stack[depth:]:
                count[element.tag] -= 1
            del stack[depth:]

    while at < len(page):
        token = TOKEN.search(page, at)
        text = page[at:token.start()] if token else page[at:]
        if text:
            if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
                close({"head"}, set())
            stack[-1].children.append(html.unescape(text))
        if not token:
            break
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            if tag == "br":
                stack[-1].children.append(Element("br", {}))
            elif tag != "html":
                for i in range(len(stack) - 1, 0, -1) if count.get(tag) else ():
                    if stack[i].tag == tag:
                        for element in stack[i:]:
                            count[element.tag] -= 1
                        del stack[i:]
                        break
                    if stack[i].tag in SCOPES and tag not in TABLE_PARTS:
                        break
            continue
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag in ENDS_P:
            close({"p"}, SCOPES)
        if tag == "html":
            root.attrs.update(attributes(token["attrs"]))
            continue
        if tag not in IN_HEAD and tag != "head" and stack[-1].tag == "head":
            close({"head"}, set())
        element = Element(tag, attributes(token["attrs"]))
        stack[-1].children.append(element)
        if token["attrs"].endswith("/") and (count.get("svg") or count.get("math") or tag in ("svg", "math")) and not count.get("foreignobject"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.IGNORECASE).search(page, at)
            body = page[at:end.start() if end else len(page)]
            element.children.append(html.unescape(body) if tag in ("textarea", "title") else body)
            at = len(page) if not end else (page.find(">", end.end()) + 1 or len(page))
        elif tag not in VOID:
            stack.append(element)
            count[tag] = count.get(tag, 0) + 1
    return root


def width(text: str) -> int:
    """Columns that a line takes on a fixed-width screen."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines of laid-out text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.indent = self.mark = ""
        self.blank = self.space = False

    def add(self, text: str, kept: bool = False) -> None:
        if kept:
            first, *more = text.replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for line in more:
                self.end_line(True)
                self.line.append(line)
            return
        words = SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space = bool(self.line)
            words = words[1:]
        if words:
            self.line.append(" " * self.space + words.removesuffix(" "))
            self.space = words.endswith(" ")

    def end_line(self, even_empty: bool = False) -> None:
        text = "".join(self.line).rstrip()
        if text or even_empty:
            if self.blank and self.lines and text:
                self.lines.append("")
            self.blank = self.blank and not text
            self.lines.append((self.indent + self.mark + text).rstrip())
            self.mark = " " * len(self.mark)
        self.line, self.space = [], False

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.blank |= spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def table_lines(rows: list[list[str]]) -> list[str]:
    """Cells side by side, two spaces apart, each column as wide as its widest cell."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    wide = [max(width(line) for row in cells if i < len(row) for line in row[i]) for i in range(max(map(len, cells), default=0))]
    out = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in row]
            out.append("  ".join(part + " " * (w - width(part)) for part, w in zip(parts, wide)).rstrip())
    return out


def hidden(element: Element) -> bool:
    attrs = element.attrs
    return (element.tag in UNSEEN or "hidden" in attrs or (element.tag == "input" and attrs.get("type", "").lower() == "hidden")
            or (element.tag == "dialog" and "open" not in attrs) or bool(HIDDEN_STYLE.search(attrs.get("style", ""))))


def render(root: Element) -> str:
    """The visible text of a tree. Walks with its own stack, so no depth of nesting is too much."""
    page, tables, lists, kept = Page(), [], [], 0
    outer: list[tuple[Page, int]] = []
    todo: list[tuple[bool, Element | str]] = [(False, root)]
    while todo:
        leaving, node = todo.pop()
        if isinstance(node, str):
            page.add(node, kept > 0)
            continue
        tag = node.tag
        if not leaving:
            if hidden(node):
                continue
            if tag == "br":
                page.end_line(True)
                continue
            if tag == "input":
                page.add(node.attrs.get("value", "") if node.attrs.get("type", "").lower() in ("", "text", "submit", "button", "reset", "email", "search") else "")
                continue
            if tag in ("td", "th", "caption") and tables:
                outer.append((page, kept))
                page, kept = Page(), 0
            elif tag in BLOCK:
                page.block(tag in SPACED and not (tag in ("ul", "ol") and lists))
            if tag == "hr":
                page.line.append("---")
                page.block(True)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("ul", "ol", "menu", "dir"):
                start = node.attrs.get("start", "1")
                lists.append((tag == "ol" and [int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1], page, page.indent, page.mark))
                page.indent, page.mark = page.indent + " " * len(page.mark), ""
            elif tag == "li":
                number = lists[-1][0] if lists else False
                page.mark = f"{number[0]}. " if number else "- "
                if number:
                    number[0] += 1
            elif tag in ("blockquote", "dd"):
                page.indent += "  "
            elif tag in ("pre", "textarea"):
                kept += 1
            todo.append((True, node))
            todo += [(False, child) for child in reversed(node.children)]
            continue
        if tag in ("td", "th", "caption") and tables:
            cell = page.text()
            page, kept = outer.pop()
            if tag == "caption":
                page.lines += cell.split("\n") if cell else []
            else:
                if not tables[-1]:
                    tables[-1].append([])
                span = node.attrs.get("colspan", "1")
                tables[-1][-1] += [cell, *[""] * (min(int(span), 1000) - 1 if re.fullmatch("[0-9]{1,9}", span) else 0)]
            continue
        if tag == "table":
            for line in table_lines(tables.pop()):
                page.line.append(line)
                page.end_line()
        elif tag in ("ul", "ol", "menu", "dir"):
            page.end_line()
            _, _, page.indent, page.mark = lists.pop()
        elif tag in ("blockquote", "dd"):
            page.end_line()
            page.indent = page.indent[:-2]
        elif tag in ("pre", "textarea"):
            page.end_line()
            kept -= 1
        if tag in BLOCK:
            page.block(tag in SPACED and not (tag in ("ul", "ol") and lists))
            if tag == "li":
                page.mark = ""
    return page.text()


def visible_text(page: str) -> str:
    return render(parse(page))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) for every row of ``pages`` (page_id, html; other columns are ignored).

    NULL and empty pages give an empty text, as do pages that show nothing. Rows are handled alone, so repeated rows
    give repeated results and an empty table an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([visible_text(p.as_py() or "") for p in batch.column(1)], pa.string())],
                                             names=["page_id", "text"])

    return pages.select("page_id", "html").mapInArrow(run, "page_id long, text string")


def extract_text_from(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of all pages."""
    return extract_text(spark.read.parquet(table_path(tables, "pages")))
