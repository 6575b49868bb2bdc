"""The visible text of web pages, laid out as a browser shows it.

Markup is read in one pass.  Open elements are kept on a stack, with the end tags
that HTML lets authors leave out put in, and hidden ones are skipped.  Block
elements start new lines, paragraphs and headings stand apart, list items get their
marks, and the cells of a table are padded so that its columns line up.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title iframe object canvas audio video datalist "
             "annotation annotation-xml defs desc metadata symbol clippath mask pattern marker".split())
# Elements whose content is text up to their end tag, whatever it looks like.
RAW = set("script style title textarea noscript iframe".split())
# Blank lines around a block: none for those that only start a new line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
BLOCKS = APART | set("html body div section article aside header footer nav main address form fieldset legend details "
                     "summary dialog dd dt li figcaption center tr td th caption thead tbody tfoot option optgroup menu text foreignobject".split())
# What a start tag ends, and the elements within which it looks for it.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
}
# What may stand in a head; anything else ends it.
HEAD_CONTENT = set("title meta link base style script noscript template basefont bgsound noframes".split())
ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tr", "td", "th", "caption", "thead", "tbody", "tfoot", "option", "optgroup", "legend",
                           "text", "foreignobject"}
# A table cell keeps tags inside from closing what is outside.
SCOPE = {"td", "th", "caption", "table"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>=]++|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"'][^\s]*)))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)", re.I)
_NUMBER = re.compile(r"\s*([+-]?\d+)")
_SPACE = re.compile(r"[ \t\n\r\f]+")


def _attributes(markup: str) -> dict[str, str]:
    """Names in lower case and values; of a repeated name the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(markup):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _visibility(name: str, markup: str) -> tuple[bool, bool | None]:
    """Whether an element is left out with all it holds, and whether its text is invisible (None: as around it).

    What is inside an invisible element can be made visible again.
    """
    unseen = name in UNSEEN
    if name != "dialog" and not _MAY_HIDE.search(markup):
        return unseen, None
    attributes = _attributes(markup)
    style = {key.lower(): value.lower() for key, value in _STYLE.findall(attributes.get("style", ""))}
    left_out = "hidden" in attributes or name == "dialog" and "open" not in attributes
    invisible = {"hidden": True, "collapse": True, "visible": False}.get(style.get("visibility", ""))
    return unseen or (style["display"] == "none" if "display" in style else left_out), invisible


def _number(value: str) -> int | None:
    """The whole number at the start of an attribute's value, held to 32 bits."""
    found = _NUMBER.match(value)
    return max(-2**31, min(int(found[1][:20]), 2**31 - 1)) if found else None


class _Flow:
    """Lines of text under construction: the page, a list item or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space = False  # a space is due before the next word
        self.gap = False  # a blank line is due before the next line

    def text(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words == " ":
            self.space = True
            return
        if (self.space or words[0] == " ") and self.line:
            self.line.append(" ")
        self.line.append(words.strip(" "))
        self.space = words[-1] == " "

    def verbatim(self, text: str) -> None:
        if self.space and self.line:
            self.line.append(" ")
        self.space = False
        first, *rest = text.split("\n")
        self.line.append(first)
        for line in rest:
            self.break_line()
            self.line.append(line)

    def break_line(self) -> None:
        self._add("".join(self.line))

    def block(self, apart: bool) -> None:
        if self.line:
            self._add("".join(self.line))
        self.space = False
        self.gap |= apart

    def put(self, lines: list[str]) -> None:
        self.block(False)
        for line in lines:
            self._add(line)

    def finish(self) -> list[str]:
        self.block(False)
        while self.lines and not self.lines[-1].strip():
            self.lines.pop()
        return self.lines

    def _add(self, line: str) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = self.space = False
        self.line = []
        self.lines.append(line.rstrip(" "))


class _Table:
    """Rows of cells (lines, columns and rows spanned), each row with the number of its row group."""

    def __init__(self) -> None:
        self.rows: list[tuple[int, list[tuple[list[str], int, int]]]] = []
        self.group = 0


class _Page:
    """The open elements and the flow that text goes to."""

    def __init__(self) -> None:
        # Name, hidden, whether text around it is invisible, the flow around it if it has its own.
        self.open: list[tuple[str, bool, bool, _Flow | None]] = []
        self.count: Counter[str] = Counter()
        self.flow = _Flow()
        self.hidden = 0
        self.invisible = False
        self.lists: list[int | None] = []  # the next number, None for bullets
        self.tables: list[_Table] = []
        self.marks: list[str] = []
        self.spans: list[tuple[int, int]] = []  # columns and rows

    def text(self, text: str) -> None:
        if self.hidden and self.open[-1][0] == "head" and text.strip(" \t\n\r\f"):
            self._close()
        if not self.hidden and not self.invisible and text:
            text = html.unescape(text) if "&" in text else text
            self.flow.verbatim(text) if self.count["pre"] or self.count["textarea"] else self.flow.text(text)

    def start(self, name: str, attributes: str) -> None:
        if self.hidden and self.open[-1][0] == "head" and name not in HEAD_CONTENT:
            self._close()
        if name in ENDS_PARAGRAPH and self.count["p"]:
            self._end_within({"p"}, SCOPE)
        if name in IMPLIED_ENDS:
            self._end_within(*IMPLIED_ENDS[name])
        if name in ("td", "th") and self.tables and not self._row_is_open():
            self.start("tr", "")
        if name in VOID:
            if not self.hidden and name == "br":
                self.flow.break_line()
            elif not self.hidden and name == "hr":
                self.flow.block(True)
            return
        hidden, invisible = _visibility(name, attributes)
        self.hidden += hidden
        around_invisible, self.invisible = self.invisible, self.invisible if invisible is None else invisible
        self.count[name] += 1
        around = None
        if not self.hidden:
            if name in BLOCKS:
                # A list inside a list item does not stand apart from it.
                self.flow.block(name in APART and not (name in ("ul", "ol") and self.lists))
            numbers = {k: n for k, v in _attributes(attributes).items() if (n := _number(v)) is not None} \
                if attributes and name in ("ol", "li", "td", "th") else {}
            if name in ("ul", "menu"):
                self.lists.append(None)
            elif name == "ol":
                self.lists.append(numbers.get("start", 1))
            elif name == "table":
                self.tables.append(_Table())
            elif name in ("thead", "tbody", "tfoot") and self.tables:
                self.tables[-1].group += 1
            elif name == "tr" and self.tables:
                self.tables[-1].rows.append((self.tables[-1].group, []))
            elif name == "li" or name == "blockquote" or name == "dd" or name in ("td", "th") and self.tables:
                around, self.flow = self.flow, _Flow()
                if name == "li":
                    self.marks.append(self._mark(numbers.get("value")))
                elif name in ("td", "th"):
                    rows = numbers.get("rowspan", 1)  # 0: down to the end of the row group
                    self.spans.append((max(1, min(numbers.get("colspan", 1), 1000)), rows if rows > 0 else 1 if rows else 2**31))
        self.open.append((name, hidden, around_invisible, around))
        # Only drawings and formulas have elements that end in their own start tag.
        if attributes.endswith("/") and (self.count["svg"] or self.count["math"]):
            self._close()

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br", "")
        elif name == "p" and not self.count["p"]:
            self.flow.block(True)
        elif self.count[name]:
            self._end_within({name}, SCOPE - {name} if name not in ("table", "tr", "thead", "tbody", "tfoot") else set())

    def finish(self) -> str:
        while self.open:
            self._close()
        lines = self.flow.finish()
        return "\n".join(lines)

    def _row_is_open(self) -> bool:
        return next((n for n, *_ in reversed(self.open) if n in ("tr", "table")), "") == "tr"

    def _mark(self, value: int | None) -> str:
        if not self.lists or self.lists[-1] is None:
            return "* "
        number = self.lists[-1] if value is None else value
        self.lists[-1] = number + 1
        return f"{number}. "

    def _end_within(self, names: set[str], borders: set[str]) -> None:
        """Close up to the innermost element of ``names``, unless a border is met first."""
        if not any(self.count[n] for n in names):
            return
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name in names:
                while len(self.open) > depth:
                    self._close()
                return
            if name in borders:
                return

    def _close(self) -> None:
        name, hidden, around_invisible, around = self.open.pop()
        self.count[name] -= 1
        if not self.hidden:
            if around is not None:
                lines, self.flow = self.flow.finish(), around
                if name in ("td", "th"):
                    self.tables[-1].rows[-1][1].append((lines, *self.spans.pop()))
                else:
                    mark = self.marks.pop() if name == "li" else "  "
                    marked = name == "li" and not self.invisible
                    mark = mark if marked else " " * len(mark)
                    self.flow.put([(mark if i == 0 else " " * len(mark)) + line if line else ""
                                   for i, line in enumerate(lines or [""])] if lines or marked else [])
            elif name in ("ul", "ol", "menu"):
                self.lists.pop()
            elif name == "table":
                self.flow.put(_grid(self.tables.pop()))
            if name in BLOCKS and around is None:
                self.flow.block(name in APART and not (name in ("ul", "ol") and self.lists))
        self.hidden -= hidden
        self.invisible = around_invisible


def _grid(table: _Table) -> list[str]:
    """A table's rows with each column as wide as its widest cell that spans no other.

    A cell takes the first columns that no cell from a row above reaches down to.
    """
    widths: list[int] = []
    free_from: list[int] = []  # per column, the row from which it is free
    placed: list[list[tuple[int, list[str]]]] = []
    last_group = None
    for nth, (group, cells) in enumerate(table.rows):
        if group != last_group:
            free_from, last_group = [], group
        column, row = 0, []
        for lines, columns, rows in cells:
            while column < len(free_from) and free_from[column] > nth:
                column += 1
            end = column + columns
            widths += [0] * (end - len(widths))
            free_from += [0] * (end - len(free_from))
            free_from[column:end] = [nth + rows] * columns
            if columns == 1:
                widths[column] = max([widths[column], *map(len, lines)])
            row.append((column, lines))
            column = end
        placed.append(row)
    starts = [0, *accumulate(width + 2 for width in widths)]
    out = []
    for row in placed:
        for i in range(max([len(lines) for _, lines in row], default=0)):
            line = ""
            for column, lines in row:
                line = (line + "  " if line else line).ljust(starts[column]) + (lines[i] if i < len(lines) else "")
            out.append(line.rstrip(" "))
    return out


def visible_text(markup: str | None) -> str:
    """The text that a reader of the page sees; empty for null or a page without any."""
    page, at, markup = _Page(), 0, markup or ""
    while (token := _TOKEN.search(markup, at)) is not None:
        page.text(markup[at:token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            page.end(name)
            continue
        page.start(name, token[3])
        if name in RAW and page.open and page.open[-1][0] == name:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.I).search(markup, at)
            start, at = at, end.start() if end else len(markup)
            if name == "textarea":
                page.text(markup[start:at].removeprefix("\n"))
    page.text(markup[at:])
    return page.finish()


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id`` and its visible ``text``.  Other columns are ignored."""
    return (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).cast("string").alias("html"))
            .mapInArrow(_extract, "page_id long, text string"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            texts = [visible_text(page) for page in part.column("html").to_pylist()]
            yield pa.record_batch({"page_id": part.column("page_id"), "text": pa.array(texts, pa.string())})
