"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic.

The time series cross block boundaries, the Unix epoch and a DST gap in the session time zone. They
include fractional seconds, intervals exactly equal to each threshold, and duplicate rows.
"""

import math
from datetime import datetime, timedelta
from random import Random

STATION_NAMES = [
    "Açude São João",
    "Açude São João ",
    "ACUDE  SAO JOAO",
    "Açude São João",
    ' Tomada d\'Água "Velha", km 4/5 ',
    "#comment\\",
    "two\nlines\r\nand more",
    "",
    "\U0001f30a wave",
    "￮ last of the basic plane",
    "x" * 300,
]
START_TIMES = [datetime(1969, 12, 27), datetime(2018, 10, 31), datetime(2024, 2, 4)]
INTERVALS_S = [
    0.25,
    1,
    299,
    900,
    3600,
    3600,
    3600,
    3600,
    3600,
    3601,
    7200,
    21600,
    21600.5,
    86400,
]
RUNS = [
    (5, datetime(2018, 11, 4, 0, 30), "cells"),
    (10, datetime(2024, 2, 24, 7), "cells"),
    (11, datetime(2024, 2, 24, 13, 5, 11, 500000), "pages"),
    (12, datetime(2024, 2, 25, 0, 0), "cells"),
    (13, datetime(2024, 2, 24, 19), "cells"),
    (14, datetime(2024, 2, 25, 1, 5, 11, 500000), "pages"),
    (17, datetime(2024, 2, 25, 23, 59, 59), "pages"),
    (18, datetime(2024, 2, 29, 7), "cells"),
    (19, datetime(2024, 2, 29, 8), "pages"),
    (20, datetime(2024, 3, 1, 0, 10), "due"),
    (21, datetime(2024, 3, 1, 12), "due"),
    (22, datetime(2024, 3, 2, 12), "due"),
]
UNSCHEDULED_RUN = (15, datetime(2024, 2, 25, 12), "none")
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "-",
    "31/02/2024 10:00:00",
    "24/02/2024 24:00:00",
    "24/02/2024 10:00:61",
    "24/02/2024 10:00",
    "2024-02-24 10:00:00",
    "24/02/2024 10:00:00 h",
    "24/02/2024 05:59:60",
    "04/11/2018 00:30:00",
    "01/01/2000 00:00:00",
    "23/02/2024 23:59:60",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    "#N/A N/A",
    "+2.10",
    ".4",
    "212.",
    "2.1e+02",
    "-999.0",
    "20000.001",
    "12,5",
    "1,204.50",
    "-0.0",
    "inf",
    "-Infinity",
    "1e999",
    "1e60",
]
INVALID_VALUES = ["-", "erro", "1.5d", "0x1p3", "1.204,50", "1,,2", "١٢"]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    station_ids = [
        "1008",
        "01008",
        "9999",
        "10000",
        "7",
        "a b/../+%",
        "_x",
        "8",
        "9",
        "10",
        "11",
        "12",
    ]
    sort_orders = rng.sample(range(100), len(station_ids))
    stations = list(zip(station_ids, [*STATION_NAMES, STATION_NAMES[0]], sort_orders))
    readings = _generate_readings(rng)
    return {
        "stations": stations,
        "collection_runs": RUNS,
        "source_responses": _generate_responses(rng, station_ids),
        "raw_pages": _add_duplicates_and_skew(
            rng, _generate_pages(rng, [*station_ids, "retired"])
        ),
        "series_rows": _add_duplicates_and_skew(
            rng, _generate_series_rows(rng, [*station_ids, "retired"])
        ),
        "readings": _add_duplicates_and_skew(rng, readings),
        "reading_reviews": [
            (review_id, name, timestamp, rng.choice([True, False, False, None]))
            for review_id, (name, timestamp, _, _) in enumerate(
                rng.choices(readings, k=400)
            )
        ],
    }


def _add_duplicates_and_skew(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some rows, repeat one until it is about a third of the table, and shuffle."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _generate_readings(rng: Random) -> list[tuple]:
    rows = [
        ("one reading", START_TIMES[2], 1.0, 0.0),
        ("no level", START_TIMES[2], math.inf, 3.0),
    ]
    for name in [*STATION_NAMES[1:], "açude são joão", "unlisted"]:
        level = rng.choice([0.0, 2.5, 212.37])
        for timestamp in rng.sample(START_TIMES, 2):
            for _ in range(25):
                interval_s = rng.choice(INTERVALS_S)
                is_stuck = rng.random() < 0.3
                is_raining = rng.random() < 0.3
                for _ in range(rng.randint(1, 6 if interval_s > 21000 else 30)):
                    level += 0 if is_stuck else rng.gauss(0, 0.07)
                    rain = rng.choice([0.0, 0.2, 1.4, 7.8]) if is_raining else 0.0
                    rows.append((name, timestamp, level, rain))
                    if rng.random() < 0.06:
                        edge_case_level = rng.choice(
                            [level + 3, -999.0, math.nan, -math.inf, level]
                        )
                        edge_case_rain = rng.choice(
                            [None, math.nan, -999.0, math.inf, 0.6]
                        )
                        rows[-1:] = [
                            (name, timestamp, edge_case_level, edge_case_rain)
                        ] + rows[-1:] * is_raining
                    timestamp += timedelta(seconds=interval_s)
                if rng.random() < 0.7:
                    timestamp = timestamp.replace(
                        minute=0, second=0, microsecond=0
                    ) + timedelta(hours=1)
    for hour in range(24 * 40):
        timestamp = START_TIMES[2] + timedelta(hours=hour)
        rows.append(("constant", timestamp, 5.0, 0.0))
        if hour < 72:
            shared_level = float(hour % 5)
            rows += [
                ("twin a", timestamp, shared_level, None),
                ("twin b", timestamp, shared_level or -0.0, 1.0),
            ]
            rows += [("twin c", timestamp, shared_level + (hour == 31) / 4, None)]
            rows += [("twin c", timestamp, -1.0, None)]
    sparse_levels = [1.0, 1.0, 1.0, 9.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1.1]
    rows += [
        ("sparse", START_TIMES[1] + timedelta(days=100 * i), level, 30.0)
        for i, level in enumerate(sparse_levels)
    ]
    return rows


def _generate_cells(
    rng: Random, station_id: str, metric: str, as_of: datetime
) -> list[tuple]:
    """Generate the (station code, timestamp, value) rows for one export."""
    start = datetime.combine(as_of.date(), datetime.min.time()) - timedelta(days=1)
    typical_values = ["2.1", "2.10", "212.37"] if metric == "nivel" else ["0.0", "0.2"]
    rows = []
    for i in range(-1, 15):
        offset_s = rng.choice([0, 0, 0, 0, 0, 0, 0, 150, -300, 300, 301, 600])
        timestamp = start + timedelta(hours=3 * i, seconds=offset_s)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
            time_text = f"{timestamp:%d/%m/%Y %H:%M:%S}"
            if rng.random() < 0.1:
                time_text = f"{timestamp.day}/{timestamp.month}/{timestamp.year} {timestamp.hour}:{timestamp:%M:%S}"
            value = rng.choice(typical_values)
            value = value.replace(".", ",") if station_id == "7" else value
            code = _maybe_edge_case(
                rng, 0.02, [None, "NA", "1008", "no owner"], station_id
            )
            time_text = _maybe_edge_case(rng, 0.1, EDGE_CASE_TIMESTAMPS, time_text)
            value = _maybe_edge_case(rng, 0.1, EDGE_CASE_VALUES, value)
            rows.append(
                (code, time_text, _maybe_edge_case(rng, 0.01, INVALID_VALUES, value))
            )
    return rows


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_landed_exports(rng: Random, station_ids: list[str], landing_type: str):
    runs = [run for run in RUNS if run[2] == landing_type] + [UNSCHEDULED_RUN]
    for run_id, as_of, _ in runs:
        for station_id in station_ids:
            for metric, probability in (
                ("nivel", 0.95),
                ("chuva", 0.93),
                ("vento", 0.1),
            ):
                if rng.random() < probability:
                    yield run_id, station_id, metric, _generate_cells(
                        rng, station_id, metric, as_of
                    )


def _generate_series_rows(rng: Random, station_ids: list[str]) -> list[tuple]:
    return [
        (*page_key, 2 * i - 3, *row)
        for *page_key, rows in _generate_landed_exports(rng, station_ids, "cells")
        for i, row in enumerate(rows)
    ]


def _generate_html(rng: Random, rows: list[tuple]) -> str:
    cell_template, row_end = rng.choice(
        [
            ("<td>{}</td>", "</tr>\n"),
            ("<TD ALIGN=right>{}", "\n"),
            ("<td>&nbsp;<b>{}</b><span style='display: none'>9</span></td>", "</tr>"),
        ]
    )
    header = rng.choice(
        ["", "<tr><th>Cód.<th>Hora<th>Valor", "<thead><tr><th colspan=3>T</thead>"]
    )
    html_rows = (
        "".join(cell_template.format(text or "") for text in row) for row in rows
    )
    body = "".join(f"<tr>{html_row}{row_end}" for html_row in html_rows)
    table = f"<table>{header}{body}</table>"
    malformed_pages = [
        "",
        " \n",
        "<p>manutenção</p><table></table>",
        f"<table>{header}</table>",
        f"<table>{body}<tr><td>1<td>2<td>3<td>4</table>",
        "<table><tr><td>1<td>2</table>",
        table[: table.rfind("/20")],
    ]
    return _maybe_edge_case(rng, 0.15, malformed_pages, table)


def _generate_pages(rng: Random, station_ids: list[str]) -> list[tuple]:
    pages, cache = [], {}
    for run_id, station_id, metric, rows in _generate_landed_exports(
        rng, station_ids, "pages"
    ):
        html = _generate_html(rng, rows)
        if station_id in ("8", "9"):
            html = cache.setdefault((station_id, metric), html)
        failures = [(503, None, None), (None, None, "timeout"), (200, None, None)]
        failures += [(None, html, None), (500, html, None), (200, html, "")]
        failure_rate = 0.6 if station_id in ("10", "11") else 0.05
        response = _maybe_edge_case(rng, failure_rate, failures, (200, html, None))
        pages.append((run_id, station_id, metric, *response))
    return pages


def _generate_responses(rng: Random, station_ids: list[str]) -> list[tuple]:
    charsets = [
        (None, "utf-8"),
        ("text/html", "utf-8"),
        ("text/html; charset=ISO-8859-1", "latin-1"),
        ('text/html;Charset="windows-1252"; x=y', "cp1252"),
        ("text/html; charset=utf-16", "utf-16"),
        ("text/html; charset=unheard-of", "utf-8"),
    ]
    responses = {}
    for _, station_id, metric, _ in _generate_landed_exports(rng, station_ids, "due"):
        as_of = rng.choice(RUNS[-2:])[1]
        date_params = (
            f"data1={as_of - timedelta(days=1):%Y-%m-%d}&data2={as_of:%Y-%m-%d}"
        )
        content_type, charset = rng.choice(charsets)
        body = _generate_html(
            rng, _generate_cells(rng, station_id, metric, as_of)
        ).encode(charset, "replace")
        failures = [(500, content_type, body, None), (200, None, b"\xff<table>", None)]
        failures += [
            (200, None, None, None),
            (200, None, body, "reset"),
            (None, None, body, None),
        ]
        url = (
            f"https://gauges.invalid/export?id={station_id}&{date_params}&tipo={metric}"
        )
        responses[url] = _maybe_edge_case(
            rng, 0.15, failures, (200, content_type, body, None)
        )
    return [(url, *response) for url, response in responses.items()]
