"""Tests for the station registry, request planning and transports. No test opens a socket."""

import gzip
import http.client
import io
import time
import urllib.error
import urllib.request
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import parse_ts, collect_multiset, create_df, collect_tuples
from weirline import schemas
from weirline.session import ship_with_tasks
from weirline.sources.fetching import fetch_pages, fetch_and_land, get_landing_table
from weirline.sources.requests import plan_requests, create_single_run_schedule
from weirline.sources.saved_pages import read_saved_pages, save_pages
from weirline.sources.tables import read_registry
from weirline.sources.transports import HttpSource, BasicAuthCredentials, RecordedSource
from weirline.sources.web import HttpClient

ship_with_tasks(__name__)

SOURCE_URL = "http://source.invalid/export"
# Dummy credentials for testing only.
LOGIN = BasicAuthCredentials("made-up-user", "made-up-password")
GZIPPED_BODY = gzip.compress("nível".encode()).decode("latin-1")


class FakeServer(urllib.request.HTTPHandler):
    """HTTP handler that simulates a response or failure based on the requested station ID."""

    def http_open(self, request):
        raw_response = self.answer(
            parse_qs(urlsplit(request.full_url).query)["id"][0], request
        )
        socket = SimpleNamespace(
            makefile=lambda mode: io.BytesIO(raw_response.encode("latin-1"))
        )
        response = http.client.HTTPResponse(socket)
        response.begin()
        return response

    def answer(self, station_id, request):
        if station_id == "echo":
            headers = request.get_header("Authorization"), request.get_header(
                "User-agent"
            )
            return f"HTTP/1.1 200 OK\r\n\r\n{headers[0]}|{headers[1]}|{request.timeout}"
        if station_id == "leaky":
            raise urllib.error.URLError(
                ConnectionRefusedError(str(request.header_items()))
            )
        if station_id == "slow":
            time.sleep(request.timeout + 0.05)
        if station_id.startswith("busy"):
            start_time = time.time()
            time.sleep(0.1)
            return f"HTTP/1.1 200 OK\r\n\r\n{start_time} {time.time()}"
        return {
            "latin": "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\nnível",
            "down": "HTTP/1.1 503 Busy\r\n\r\n<table></table>",
            "short": "HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\n<table>",
            "moved": "HTTP/1.1 302 Found\r\nLocation: http://other.invalid/?id=echo\r\n\r\n",
            "slow": "HTTP/1.1 200 OK\r\n\r\nlate",
            "slash": "HTTP/1.1 301 Moved\r\nLocation: /export/?id=echo\r\n\r\n",
            "port": "HTTP/1.1 307 Moved\r\nLocation: //source.invalid:81/?id=echo\r\n\r\n",
            "detour": "HTTP/1.1 302 Found\r\nLocation: //other.invalid/?id=back\r\n\r\n",
            "back": f"HTTP/1.1 302 Found\r\nLocation: {SOURCE_URL}?id=echo\r\n\r\n",
            "loop": "HTTP/1.1 302 Found\r\nLocation: ?id=loop\r\n\r\n",
            "file": "HTTP/1.1 302 Found\r\nLocation: file:///etc/hosts\r\n\r\n",
            "packed": f"HTTP/1.1 200 OK\r\nContent-Encoding: GZIP\r\n\r\n{GZIPPED_BODY}",
            "torn": f"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n{GZIPPED_BODY[:-4]}",
        }[station_id]


def build_requests(spark, station_ids):
    stations_df = create_df(
        spark, [(id_, id_, i) for i, id_ in enumerate(station_ids)], schemas.STATIONS
    )
    return plan_requests(
        create_single_run_schedule(spark, parse_ts("2024-03-01 00:10")),
        stations_df,
        SOURCE_URL,
    )


def test_csv_registry_reads_ids_as_strings(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text(
        'station_id,station_name,station_order\n007,"Açude ""A"", sul",1\n', "utf-8"
    )
    assert collect_tuples(read_registry(spark, str(path))) == [
        ("007", 'Açude "A", sul', 1)
    ]


@pytest.mark.parametrize(
    ("lines", "fault"), [("7,,1", "empty cell"), ("7,a,1\n7,b,2", "twice")]
)
def test_csv_registry_rejects_empty_cells_and_duplicate_ids(
    spark, tmp_path, lines, fault
):
    path = tmp_path / "stations.csv"
    path.write_text(f"station_id,station_name,station_order\n{lines}\n")
    with pytest.raises(ValueError, match=fault):
        read_registry(spark, str(path))


def test_lookback_window_includes_leap_day(spark):
    assert collect_multiset(
        build_requests(spark, ["007"]), "run_id", "url"
    ) == collect_multiset(
        (
            20240301001000,
            f"{SOURCE_URL}?id=007&data1=2024-02-29&data2=2024-03-01&tipo={metric}",
        )
        for metric in schemas.METRICS
    )


# The second URL contains dummy credentials for testing only.
@pytest.mark.parametrize(
    "address", ["file:///etc/hosts", "https://made-up:login@host.invalid/"]
)
def test_unsafe_urls_are_rejected_and_omitted_from_error_message(spark, address):
    with pytest.raises(ValueError) as exc_info:
        plan_requests(spark.range(0), spark.range(0), address)
    assert address not in str(exc_info.value)


def test_http_source_returns_row_for_every_response_or_error(spark):
    expected = {
        "echo": (200, f"{LOGIN.header()}|probe/1|0.5", None),
        "moved": (200, "None|probe/1|0.5", None),
        "slash": (200, f"{LOGIN.header()}|probe/1|0.5", None),
        "port": (200, "None|probe/1|0.5", None),
        "detour": (200, "None|probe/1|0.5", None),
        "loop": (None, None, "TooManyRedirects"),
        "file": (None, None, "ValueError"),
        "packed": (200, "nível", None),
        "torn": (None, None, "EOFError"),
        "latin": (200, "nível", None),
        "down": (503, None, None),
        "leaky": (None, None, "ConnectionRefusedError"),
        "short": (None, None, "ConnectionAbortedError"),
        "slow": (None, None, "TimeoutError"),
    }
    transport = HttpSource(LOGIN, "probe/1", timeout_s=0.5, handlers=(FakeServer,))
    pages_df = fetch_pages(
        build_requests(spark, expected), transport, max_concurrency=4
    )
    actual = collect_multiset(
        pages_df, "station_id", "http_status", "html", "fetch_error"
    )
    assert actual == collect_multiset(
        [(id_, *response) for id_, response in expected.items()] * 2
    )
    assert "made-up" not in repr(transport)


def test_connection_is_reused_until_server_closes_it(monkeypatch):
    requests_by_connection = []

    def connect(connection):
        requests_by_connection.append([])
        responses = iter([b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok"] * 3)
        connection.sock = SimpleNamespace(
            sendall=requests_by_connection[-1].append,
            makefile=lambda mode: io.BytesIO(next(responses, b"")),
            close=lambda: None,
        )

    monkeypatch.setattr(http.client.HTTPConnection, "connect", connect)
    client = HttpClient({}, 5, [urllib.request.ProxyHandler({})], time.monotonic)
    assert [client.get(f"{SOURCE_URL}?id={i}")["body"] for i in range(5)] == [b"ok"] * 5
    assert list(map(len, requests_by_connection)) == [4, 2]
    assert b"gzip" in requests_by_connection[0][0]


def test_non_charset_codecs_fall_back_to_utf8(spark):
    requests_df = build_requests(
        spark, ["undefined", "idna", "punycode", "unicode_escape", "hex"]
    )
    responses = [
        (url, 200, f"text/html; charset={codec}", "nível".encode(), None)
        for url, codec in collect_tuples(requests_df, "url", "station_id")
    ]
    pages_df = fetch_pages(
        requests_df,
        RecordedSource(create_df(spark, responses, schemas.SOURCE_RESPONSES)),
        1,
    )
    assert set(collect_tuples(pages_df, "html")) == {("nível",)}


@pytest.mark.parametrize("limit", [3, 20])
def test_http_source_respects_concurrency_limit(spark, limit):
    requests_df = build_requests(spark, [f"busy{i}" for i in range(2 * limit)])
    pages_df = fetch_pages(requests_df, HttpSource(handlers=(FakeServer,)), limit)
    intervals = [
        tuple(map(float, html.split())) for (html,) in collect_tuples(pages_df, "html")
    ]
    peak_concurrency = max(
        sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
    )
    assert 1 < peak_concurrency <= limit


def test_rerun_lands_only_missing_pages(spark, tmp_path):
    def create_source(body):
        responses = [
            (url, 200, None, body, None)
            for (url,) in collect_tuples(requests_df, "url")
        ]
        return RecordedSource(create_df(spark, responses, schemas.SOURCE_RESPONSES))

    requests_df = build_requests(spark, ["a", "b"])
    landing_table = get_landing_table(spark, tmp_path)
    fetch_and_land(
        requests_df.filter(F.col("station_id") == "a"),
        create_source(b"first"),
        landing_table,
    )
    fetch_and_land(requests_df, create_source(b"second"), landing_table)
    pages_df = fetch_and_land(requests_df, create_source(b"third"), landing_table)
    assert collect_multiset(pages_df, "station_id", "html") == collect_multiset(
        [("a", "first"), ("b", "second")] * 2
    )


def test_saved_pages_round_trip_with_arbitrary_station_ids(spark, tmp_path):
    station_ids = ["01008", "1008", "_x", ".", "../up", "a b+c%20&tipo=", "é:*?[", ""]
    pages = [(-7, id_, "nivel", 200, f"<p>ã\r\n{id_}", None) for id_ in station_ids]
    failed_pages = [
        (1, "a", "nivel", 500, "x", None),
        (1, "a", "chuva", 200, None, None),
    ]
    empty_pages = [(2, "a", "nivel", 200, "", None)]
    folder = str(tmp_path / "saved pages")
    save_pages(
        create_df(spark, pages * 2 + failed_pages + empty_pages, schemas.RAW_PAGES),
        folder,
    )
    assert len(list(tmp_path.glob("*/*/*"))) == len(pages + empty_pages)
    (tmp_path / "saved pages" / "notes.html").write_text("not a page")
    assert collect_multiset(read_saved_pages(spark, folder)) == collect_multiset(pages)
    assert len(read_saved_pages(spark, folder, runs=[-7, 99]).inputFiles()) == len(
        pages
    )


def test_many_saved_pages_are_listed_and_read_on_executors(spark, tmp_path):
    station_ids = [
        *map(str, range(1100)),
        "_x",
        ".",
        "../up",
        "a b+c%20&tipo=",
        "é:*?[",
        "",
    ]
    pages = [(7, id_, "nivel", 200, f"<p>ã\r\n{id_}", None) for id_ in station_ids]
    pages.append((7, "large", "chuva", 200, "x" * 5_000_000, None))
    empty_page = (7, "empty", "nivel", 200, "", None)
    other_run_page = (8, "a", "nivel", 200, "x", None)
    folder = tmp_path / "saved pages"
    save_pages(
        create_df(spark, [*pages, empty_page, other_run_page], schemas.RAW_PAGES),
        str(folder),
    )
    (folder / "7" / "notes.html").write_text("not a page")
    for parent in ("_hidden", ".hidden", "nested"):
        (folder / "7" / parent / "9").mkdir(parents=True)
        (folder / "7" / parent / "9" / f"id={parent}&tipo=nivel.html").write_text("y")
    pages.append((9, "nested", "nivel", 200, "y", None))
    pages_df = read_saved_pages(spark, str(folder), runs=[7, 99])
    assert not pages_df.inputFiles()
    assert collect_multiset(pages_df) == collect_multiset(pages)
    assert collect_multiset(read_saved_pages(spark, str(folder))) == collect_multiset(
        [*pages, other_run_page]
    )
