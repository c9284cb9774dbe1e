"""Parse the first visible table in an HTML page.

Exports can omit end tags or be truncated, which Spark's XML functions reject. They also nest spans
and hidden elements, which regular expressions alone cannot parse. This step thus runs in Python.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from decimal import Decimal
from html import unescape
from itertools import batched, groupby, islice
from typing import NamedTuple

from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

# Attributes that do not affect a cell's visibility or span, followed by the end of the start tag.
_PLAIN_ATTRIBUTES = r"""(?:\s++(?!style|colspan|rowspan)\w++=(?:\w++|"[^"<>]*+"))*+>"""
_PLAIN_CELL = re.compile(r"<[tT][^>]*+>([^<]*+)")
_TEXT = re.compile(r"[^<]*+(?:<(?![a-zA-Z!?/]|\Z)[^<]*+)*+")
# One markup token and its trailing text. A row of text-only data cells, optionally preceded by one
# header cell, is a single token captured in group 1. Other tags are captured in groups 2 to 4.
_TOKEN = re.compile(
    rf"""<(?:
            tr>(?:\s++(?=<td))?(
                (?:<td{_PLAIN_ATTRIBUTES}[^<]*+(?:</td>\s*+)?)++
              | <th{_PLAIN_ATTRIBUTES}[^<]*+</th>(?:<td{_PLAIN_ATTRIBUTES}[^<]*+</td>)++
            )(?:</tr>|(?=<tr>))
          | !--.*?(?:-->|\Z)
          | script(?=[\s/>]).*?(?:</script\s*>|\Z)
          | style(?=[\s/>]).*?(?:</style\s*>|\Z)
          | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>
          | [a-z!?/][^>]*+>?
          | \Z
        )
        ({_TEXT.pattern})""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Exports consist mostly of flat rows, which are parsed in batches. Flat cells are visible, have no
# spans, and contain only text, line breaks and closed inline elements with no nested tags.
_INLINE_ATTRIBUTES = r"""(?:\s++[\w-]++=(?:\w++|"[^"<>]*+"|'[^'<>]*+'))*+>"""
_INLINE_ELEMENT = "|".join(
    f"{tag}{_INLINE_ATTRIBUTES}[^<]*+</{tag}>"
    for tag in "span b i a u em strong font div small sub sup".split()
)
_FLAT_CONTENT = rf"[^<]*+(?:<(?![/t])(?:br\s*+/?>|{_INLINE_ELEMENT})[^<]*+)*+"
_FLAT_CELL = (
    rf"(?><td>[^<]*+</td>|<td{_PLAIN_ATTRIBUTES}{_FLAT_CONTENT}(?:</td>)?"
    rf"|<th{_PLAIN_ATTRIBUTES}{_FLAT_CONTENT}(?:</th>)?)\s*+"
)
_FLAT_ROW = re.compile(
    rf"<tr>\s*+(?:{_FLAT_CELL})++(?:</tr>|(?=<tr>))", re.ASCII | re.IGNORECASE
)
_CELL_CONTENT = re.compile(r"<[tT][dDhH][^>]*+>([^<]*+(?:<(?!/?[tT])[^<]*+)*+)")
_ELEMENT_WITH_ATTRIBUTES = re.compile(r"<\w++(\s++\w[^>]*+)>[^<]*+")
_TAG_OR_REFERENCE = re.compile(r"(<[^>]*+>|&[^&<;]*+;?)")
# Batch decoding is disabled if the page contains the cell separator or an overlong numeric entity.
_CELL_END, _OVERLONG_REFERENCE = "\0", re.compile(r"&#[0-9]{100}")
_ROW_BATCH_SIZE = 1024
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SPAN = re.compile(r"\s*\+?0*([1-9][0-9]*)")
# Collapsed to one space within a cell: any run of newlines, or two or more whitespace characters.
_WHITE_SPACE_RUN = re.compile(r"[\r\n]+|\s{2,}")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset({"p", "li", "dt", "dd", "option"})
# Nesting depth of each structural tag. A start tag closes open elements of equal or greater depth.
_SECTION, _ROW, _CELL, _INLINE = 1, 2, 3, 4
_DEPTHS = {
    "table": 0,
    **dict.fromkeys(("caption", "colgroup", "thead", "tbody", "tfoot"), _SECTION),
    "tr": _ROW,
    **dict.fromkeys(("td", "th"), _CELL),
}

# (tag, colspan, rowspan, text fragments)
_Cell = tuple[str, int, int, list[str]]
_Texts = tuple[str, ...]
# A flat data row is stored as a tuple of normalized cell texts.
_Row = list[_Cell] | _Texts
# (start column, exclusive end column, last row, text fragments)
_Span = tuple[int, int, int, list[str]]


class PageTable(NamedTuple):
    """A parsed HTML table. Spans are expanded lazily, only for the rows that are read."""

    head: list[_Row]
    body: list[_Row]
    foot: list[_Row]
    has_spans: bool
    damage: str | None

    def width(self, limit: int | None = None) -> int | None:
        """Return the maximum row width, including headers, or None if it exceeds ``limit``."""
        max_width = 0
        for section in filter(None, (self.head, self.body, self.foot)):
            for spans, rows in (
                _resolve_spans(section) if self.has_spans else [([], section)]
            ):
                max_width = max(max_width, _row_width(spans, max(map(len, rows))))
                if limit is not None and max_width > limit:
                    return None
        return max_width

    def header(self) -> list[str] | None:
        """Return the cell texts of the last header row, or None if there is no header."""
        if not self.head:
            return None
        spans, rows = deque(_resolve_spans(self.head), 1)[0]
        return next(_expand_rows(spans, rows[-1:]))

    def rows(self) -> Iterator[list[str]]:
        """Yield the cell texts of body rows, then footer rows, without padding to table width."""
        for section in filter(None, (self.body, self.foot)):
            for spans, rows in _resolve_spans(section):
                yield from _expand_rows(spans, rows)


def parse_first_table(html: str) -> PageTable | None:
    """The first table that has visible text and is not styled ``display:none``."""
    position = 0
    can_batch = _CELL_END not in html and not _OVERLONG_REFERENCE.search(html)
    while token := _TOKEN.search(html, position):
        (_, closing, tag, attributes, text), position = token.groups(""), token.end()
        if (
            tag.lower() == "table"
            and not closing
            and not _read_attributes(attributes)[0]
        ):
            parser = _TableParser(text, can_batch)
            position = parser.read(html, position)
            if parser.has_text:
                return parser.table()
    return None


class _TableParser:
    """Stack-based parser that collects the visible cells of a single table."""

    def __init__(self, leading_text: str, can_batch: bool) -> None:
        self.in_bulk = can_batch
        self.has_text = bool(_unescape_text(leading_text).strip())
        self.damage: str | None = None
        self.sections: dict[str, list[_Row]] = {"thead": [], "tbody": [], "tfoot": []}
        self.has_spans = False
        # Stack of open elements: (tag, depth, hidden flag, text fragment buffer, stack index of
        # the innermost structural element).
        self.open: list[tuple] = [("table", 0, False, None, 0)]
        self.open_at: dict[str, list[int]] = defaultdict(list, table=[0])
        self.row: list[_Cell] = []
        self.attributes_seen: dict[str, tuple[bool, int, int]] = {}

    def read(self, html: str, position: int) -> int:
        """Parse from ``position`` to the end of the table or page, and return the end offset."""
        while token := _TOKEN.search(html, position):
            (plain_row, closing, tag, attributes, text), position = (
                token.groups(""),
                token.end(),
            )
            tag = tag.lower()
            if closing:
                self._end(tag)
                if not self.open:
                    return position
            elif (plain_row or tag == "tr") and (
                end := self._flat_rows(html, token.start())
            ):
                text = _TEXT.match(html, end)[0]
                position = end + len(text)
            elif plain_row:
                self._plain_row(plain_row)
            elif tag:
                self._start(tag, attributes)
            if text and (self.open[-1][3] is not None or not self.has_text):
                self._text(_unescape_text(text) if "&" in text else text)
        self.damage = self.damage or "cut_off"
        return position

    def _flat_rows(self, html: str, start: int) -> int | None:
        """Parse any equal-width flat rows of the outermost table and return their end offset."""
        first = (
            self.in_bulk
            and len(self.open_at["table"]) == 1
            and _FLAT_ROW.match(html, start)
        )
        if not first:
            return None
        while self.open[-1][1] >= _ROW:
            self._close_last()
        parent, _, hidden, _, _ = self.open[-1]
        if hidden:
            return first.end()
        section = self.sections.get(parent, self.sections["tbody"])
        contents = _CELL_CONTENT.findall(first[0])
        end = first.end()
        if "<td" in first[0].lower():
            width = len(contents)
            bare_pattern, flat_pattern = _compile_row_patterns(width)
            if rows := bare_pattern.match(html, end)[0]:
                contents += rows.replace("</td>", "<td>").split("<td>")[1::2]
            else:
                contents += _CELL_CONTENT.findall(
                    rows := flat_pattern.match(html, end)[0]
                )
            end += len(rows)
            texts = _normalize_whitespace(self._visible_texts(contents))
            section.extend(batched(texts, width))
        else:
            texts = self._visible_texts(contents)
            section.append([("th", 1, 1, [text]) for text in texts])
        self.has_text = self.has_text or any(map(str.strip, texts))
        return end

    def _visible_texts(self, contents: list[str]) -> list[str]:
        joined = "".join(contents)
        if "<" not in joined and "&" not in joined:
            return contents
        visible_html = _ELEMENT_WITH_ATTRIBUTES.sub(
            self._unless_hidden, "<td>".join(contents)
        )
        fragments = _TAG_OR_REFERENCE.split(visible_html)
        replacements = {
            markup: _markup_to_text(markup) for markup in set(fragments[1::2])
        }
        fragments[1::2] = map(replacements.get, fragments[1::2])
        return "".join(fragments).split(_CELL_END)

    def _unless_hidden(self, element: re.Match[str]) -> str:
        return "" if self._attributes(element[1])[0] else element[0]

    def _attributes(self, attributes: str) -> tuple[bool, int, int]:
        if attributes not in self.attributes_seen:
            self.attributes_seen[attributes] = _read_attributes(attributes)
        return self.attributes_seen[attributes]

    def _plain_row(self, markup: str) -> None:
        texts = _PLAIN_CELL.findall(markup)
        texts = tuple(map(_unescape_text, texts) if "&" in markup else texts)
        while self.open[-1][1] >= _ROW:
            self._close_last()
        parent, _, hidden, fragments, _ = self.open[-1]
        if not hidden and fragments is None:
            # A row in a misnested table can still receive cells after that table is closed.
            self.row = [("td", 1, 1, [text]) for text in texts]
            self.sections.get(parent, self.sections["tbody"]).append(self.row)
        if fragments is not None or not self.has_text:
            self._text("".join(texts))

    def _text(self, text: str) -> None:
        _, _, hidden, fragments, _ = self.open[-1]
        if not hidden:
            self.has_text = self.has_text or bool(text.strip())
            if fragments is not None:
                fragments.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        depth = _DEPTHS.get(tag, _INLINE)
        if _SECTION <= depth <= _CELL:
            while self.open[-1][1] >= depth:
                self._close_last()
            if depth == _CELL and self.open[-1][1] != _ROW:
                self._start("tr", "")
        elif tag in _ENDED_BY_SIBLING and self.open[-1][0] == tag:
            self._close_last()

        parent, _, parent_hidden, fragments, scope = self.open[-1]
        hidden, colspan, rowspan = self._attributes(attributes)
        hidden = hidden or parent_hidden
        # A table nested inside a cell is flattened to text.
        affects_grid = not hidden and fragments is None
        if affects_grid and depth == _CELL:
            fragments = []
            self.row.append((tag, colspan, rowspan, fragments))
            self.has_spans = self.has_spans or colspan > 1 or rowspan > 1
        elif affects_grid and depth == _ROW:
            self.row = []
            self.sections.get(parent, self.sections["tbody"]).append(self.row)
        elif affects_grid and tag == "table":
            self.damage = "misnested_table"
        elif tag == "br" and not hidden:
            self._text("\n")
        if tag not in _VOID_TAGS:
            index = len(self.open)
            self.open_at[tag].append(index)
            self.open.append(
                (tag, depth, hidden, fragments, scope if depth == _INLINE else index)
            )

    def _end(self, tag: str) -> None:
        """Close the matching element within the current table, or cell or row for inline tags."""
        if self.open[-1][0] == tag:
            self._close_last()
            return
        scope = self.open_at["table"][-1] if tag in _DEPTHS else self.open[-1][4]
        if (indices := self.open_at.get(tag)) and (index := indices[-1]) >= scope:
            while len(self.open) > index:
                self._close_last()

    def _close_last(self) -> None:
        self.open_at[self.open.pop()[0]].pop()

    def table(self) -> PageTable:
        """Build the parsed table. Without a ``thead``, leading ``th`` rows form the header."""
        head, body, foot = self.sections.values()
        if not head:
            data_start = next(
                (i for i, row in enumerate(body) if _has_data(row)), len(body)
            )
            head, body = body[:data_start], body[data_start:]
        return PageTable(head, body, foot, self.has_spans, self.damage)


def _compile_row_patterns(width: int) -> list[re.Pattern[str]]:
    """Compile one pattern for a batch of bare ``td`` rows and one for a batch of any flat rows."""
    bare = rf"\s*+<tr>(?:<td>[^<]*+</td>){{{width}}}+</tr>"
    flat = rf"(?i:\s*+<tr>\s*+(?:{_FLAT_CELL}){{{width}}}+(?:</tr>|(?=<tr>)))"
    return [
        re.compile(f"(?a)(?:{row}){{0,{_ROW_BATCH_SIZE}}}+") for row in (bare, flat)
    ]


def _markup_to_text(markup: str) -> str:
    """Convert a character reference, or a tag in or between flat cells, to text."""
    if markup.startswith("&"):
        return unescape(markup)
    return {"<td": _CELL_END, "<br": "\n"}.get(markup[:3].lower(), "")


def _has_data(row: _Row) -> bool:
    return isinstance(row, tuple) or "td" in [cell[0] for cell in row]


def _resolve_spans(rows: list[_Row]) -> Iterator[tuple[list[_Span], list[_Texts]]]:
    """Yield row groups as (shared spans in document order, remaining cell texts of each row).

    The remaining texts fill the columns that no span covers. Cost is independent of colspan.
    """
    active_spans: list[_Span] = []
    row_no = 0
    for row_type, group in groupby(rows, type):
        for row in group:
            active_spans = [span for span in active_spans if span[2] >= row_no]
            if row_type is tuple:
                last_row_no = min([len(rows), *(span[2] for span in active_spans)])
                batch = [row, *islice(group, last_row_no - row_no)]
            else:
                batch = [()]
                occupied = sorted(active_spans, reverse=True)
                column = 0
                for _, colspan, rowspan, fragments in row:
                    while occupied and occupied[-1][0] <= column:
                        column = max(column, occupied.pop()[1])
                    active_spans.append(
                        (column, column + colspan, row_no + rowspan - 1, fragments)
                    )
                    column += colspan
            yield active_spans, batch
            row_no += len(batch)


def _row_width(spans: list[_Span], n_cells: int = 0) -> int:
    """Return the width of a row with ``n_cells`` cells placed between and after the spans."""
    column = 0
    for start, stop, _, _ in sorted(spans):
        n_cells -= min(max(start - column, 0), n_cells)
        column = max(column, stop)
    return column + n_cells


def _expand_rows(spans: list[_Span], rows: list[_Texts]) -> Iterator[list[str]]:
    if not spans:
        return map(list, rows)
    template: list[str | None] = [None] * _row_width(spans)
    for start, stop, _, fragments in spans:
        template[start:stop] = [_clean("".join(fragments))] * (stop - start)
    if None not in template:
        return ([*template, *row] for row in rows)
    return (
        [next(remaining, "") if text is None else text for text in template]
        + list(remaining)
        for remaining in map(iter, rows)
    )


def _normalize_whitespace(texts: list[str]) -> list[str]:
    texts = list(map(str.strip, texts))
    joined = "".join(texts)
    if joined.isprintable() and "  " not in joined:
        return texts
    return _WHITE_SPACE_RUN.sub(" ", _CELL_END.join(texts)).split(_CELL_END)


def _clean(text: str) -> str:
    text = text.strip()
    # Fast path: space is the only printable whitespace character.
    return (
        text
        if text.isprintable() and "  " not in text
        else _WHITE_SPACE_RUN.sub(" ", text)
    )


def _read_attributes(attributes: str) -> tuple[bool, int, int]:
    """Parse an element's attributes into ``(hidden, colspan, rowspan)``."""
    if not attributes:
        return False, 1, 1
    matches = reversed(_ATTRIBUTE.findall(attributes))
    values = {
        name.lower(): _unescape_text("".join(groups)) for name, *groups in matches
    }
    colspan, rowspan = (
        _SPAN.match(values.get(name, "")) for name in ("colspan", "rowspan")
    )
    return (
        "display:none" in "".join(values.get("style", "").split()),
        # Convert via Decimal because int() rejects strings with thousands of digits.
        int(Decimal(colspan[1])) if colspan else 1,
        int(Decimal(rowspan[1])) if rowspan else 1,
    )


def _unescape_text(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # Raised for numeric character references with thousands of digits.
        return text
