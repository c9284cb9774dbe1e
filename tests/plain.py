"""Slow Python reference implementation of the collection rules. Shares no code with the library."""

import codecs
import gzip
import re
import zlib
from collections import defaultdict
from datetime import datetime, timedelta
from email.message import Message
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

from pandas._libs.parsers import STR_NA_VALUES

from tests.support import read_rows

IMPLICITLY_CLOSED_TAGS = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_TAGS.update(
    dict.fromkeys(
        ("thead", "tbody", "tfoot"),
        IMPLICITLY_CLOSED_TAGS["tr"] | {"thead", "tbody", "tfoot"},
    )
)


class Reading(NamedTuple):
    run_id: int
    station_id: str
    station_name: str
    observed_at: datetime
    level_m: float
    rain_mm: float | None
    order: tuple


class _TreeBuilder(HTMLParser):
    """Parse HTML into an element tree, omitting hidden elements."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("root")
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data("\n")
            return
        while self.path[-1].tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.path.pop()
        element = Element(tag, dict(attrs))
        is_hidden = "display:none" in element.get("style", "").replace(" ", "")
        if not is_hidden and tag not in ("script", "style"):
            self.path[-1].append(element)
        self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def _build_grid(rows: list[Element]) -> list[list[str]]:
    grid = [{} for _ in rows]
    for row_index, row in enumerate(rows):
        for cell in (child for child in row if child.tag in ("td", "th")):
            text = re.sub(r"[\r\n]+|\s{2,}", " ", "".join(cell.itertext()).strip())
            col_index = min(
                set(range(len(grid[row_index]) + 1)) - grid[row_index].keys()
            )
            for spanned_row in grid[
                row_index : row_index + int(cell.get("rowspan", 1))
            ]:
                spanned_row.update(
                    {col_index + i: text for i in range(int(cell.get("colspan", 1)))}
                )
    return [[row.get(i, "") for i in range(max(row, default=-1) + 1)] for row in grid]


@cache
def parse_table(
    html: str | None,
) -> tuple[int, list[list[str]], list[list[str]]] | None:
    """Return the column count, header rows and data rows of a page's first visible table."""
    for table in _TreeBuilder(html or "").root.iter("table"):
        if not "".join(table.itertext()).strip():
            continue
        header, footer = table.findall("thead/tr"), table.findall("tfoot/tr")
        body = [row for row in table.iter("tr") if row not in header + footer]
        if not header:
            while body and body[0].find("td") is None:
                header.append(body.pop(0))
        rows = _build_grid(header) + _build_grid(body) + _build_grid(footer)
        width = max(map(len, rows), default=0)
        rows = [row + [""] * (width - len(row)) for row in rows]
        return width, rows[: len(header)], rows[len(header) :]
    return None


def parse_time(text: str) -> datetime | None:
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})\s+(\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    if not match:
        return None
    day, month, year, hour, minute, second = map(int, match.groups())
    try:
        minute_start = datetime(year, month, day, hour, minute)
    except ValueError:
        return None
    return minute_start + timedelta(seconds=second) if second <= 60 else None


def parse_number(text: str) -> float | None:
    integer_part, suffix = re.fullmatch(r"([+-]?[0-9,]*)(.*)", text, re.DOTALL).groups()
    text = re.sub(r"(?<=[0-9]),", "", integer_part) + suffix
    if not re.fullmatch(r"[0-9.eE+-]+|[+-]?(?ai:inf|infinity)", text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def evaluate_unit(
    level_page: tuple | None, rain_page: tuple | None
) -> tuple[str, list[tuple]]:
    """Return a unit's status and (time, level, rain) rows from its (status, html, error) pages."""
    pages = [level_page or (None, None, None), rain_page or (None, None, None)]
    if any(error is not None for _, _, error in pages):
        return "fetch_error", []
    if any(status != 200 or not html for status, html, _ in pages):
        return "missing_page", []
    tables = [parse_table(html) for _, html, _ in pages]
    if None in tables:
        return "no_table", []
    if any(width != 3 for width, _, _ in tables):
        return "bad_width", []
    level_rows, rain_rows = (
        [row for row in rows if not STR_NA_VALUES & set(row)] for _, _, rows in tables
    )
    rain_by_time = defaultdict(list)
    for _, time, value in rain_rows:
        rain_by_time[time].append(value)
    joined_rows = [
        (parse_time(time), level, rain)
        for _, time, level in level_rows
        if parse_time(time)
        for rain in rain_by_time[time] or [None]
    ]
    if any(
        parse_number(text) is None
        for _, *texts in joined_rows
        for text in texts
        if text
    ):
        return "bad_number", []
    return "ok", [
        (time, parse_number(level), rain and parse_number(rain))
        for time, level, rain in joined_rows
    ]


def extract_readings(
    pages: list[tuple], stations: list[tuple]
) -> tuple[dict, list[Reading]]:
    """Return the status of each landed unit and all extracted readings."""
    responses_by_request = {page[:3]: page[3:6] for page in pages}
    registry = {station_id: (name, order) for station_id, name, order in stations}
    statuses, readings = {}, []
    for unit in {page[:2] for page in pages if page[1] in registry}:
        unit_pages = (
            responses_by_request.get((*unit, metric)) for metric in ("nivel", "chuva")
        )
        statuses[unit], rows = evaluate_unit(*unit_pages)
        name, order = registry[unit[1]]
        for row_index, row in enumerate(rows):
            readings.append(
                Reading(*unit, name, *row, order=(unit[0], order, 0, row_index))
            )
    return statuses, readings


@cache
def extract_landed_readings(data_dir: str) -> tuple[dict, list[Reading]]:
    return extract_readings(
        read_rows(data_dir, "raw_pages"), read_rows(data_dir, "stations")
    )


def deduplicate_readings(readings: list[Reading]) -> list[Reading]:
    """Return the first reading for each station name and observation time."""
    readings_desc = sorted(readings, key=lambda reading: reading.order, reverse=True)
    return list({reading[2:4]: reading for reading in readings_desc}.values())


def get_planned_units(data_dir: str, run_kind: str) -> list[tuple[int, datetime, str]]:
    """Return (run id, start time, station id) for every planned unit of the given run kind."""
    return [
        (run_id, as_of, station[0])
        for run_id, as_of, kind in read_rows(data_dir, "collection_runs")
        if kind == run_kind
        for station in read_rows(data_dir, "stations")
    ]


def get_fetched_pages(data_dir: str) -> list[tuple]:
    """Return the expected pages for due runs, with True or None in place of the error message."""
    responses_by_url = {
        row[0]: row[1:] for row in read_rows(data_dir, "source_responses")
    }
    pages = []
    for run_id, as_of, station_id in get_planned_units(data_dir, "due"):
        date_params = (
            f"data1={as_of - timedelta(days=1):%Y-%m-%d}&data2={as_of:%Y-%m-%d}"
        )
        for metric in ("nivel", "chuva"):
            url = f"https://gauges.invalid/export?id={station_id}&{date_params}&tipo={metric}"
            response = _decode_response(
                *responses_by_url.get(url, (404, None, None, None))
            )
            pages.append((run_id, station_id, metric, *response))
    return pages


@cache
def _load_exchanges(data_dir: str) -> dict:
    return {row[0]: row[1:] for row in read_rows(data_dir, "http_exchanges")}


def replay_request(data_dir: str, url: str) -> tuple:
    """Replay an initially authenticated request and return its status, text and error flag."""
    has_credentials = True
    elapsed_ms = 0
    not_found = (False, 0, 404, *[None] * 5)
    for _ in range(10):
        requires_auth, delay_ms, status, location, *content = _load_exchanges(
            data_dir
        ).get(url, not_found)
        content_type, encoding, body, error = content
        if (elapsed_ms := elapsed_ms + (delay_ms or 0)) > 300_000:
            break
        if requires_auth and not has_credentials:
            return 401, None, None
        if error is None and status in (301, 302, 303, 307, 308) and location:
            origin = urlsplit(url)[:2]
            url = urljoin(url, location)
            has_credentials &= urlsplit(url)[:2] == origin
            continue
        decompress = {"gzip": gzip.decompress, "deflate": zlib.decompress}.get(
            (encoding or "").lower()
        )
        try:
            body = decompress(body) if decompress and body and status == 200 else body
        except (OSError, EOFError, zlib.error):
            break
        return _decode_response(status, content_type, body, error)
    return None, None, True


def _decode_response(status, content_type, body, error) -> tuple:
    if error is not None:
        return None, None, True
    if status != 200:
        return status, None, None
    header = Message()
    header["Content-Type"] = content_type or "text/html"
    try:
        charset = codecs.lookup(header.get_content_charset("utf-8")).name
        "".encode(charset)
    except (LookupError, UnicodeError):
        charset = "utf-8"
    try:
        return 200, (body or b"").decode(charset), None
    except UnicodeDecodeError:
        return 200, None, True
