"""Tests for the rules that extract readings from a unit's level and rain pages."""

import pytest

from tests.support import (
    parse_ts,
    collect_multiset,
    create_df,
    page,
    count_scanned_rows,
    collect_tuples,
)
from weirline import schemas
from weirline.jobs.collection import Target
from weirline.operators.pairing import project_readings
from weirline.operators.precision import narrow_to_float
from weirline.operators.readings import extract_readings

T1 = "05/01/2024 10:00:00"
T2 = "05/01/2024 10:15:00"
AT1 = parse_ts("2024-01-05 10:00")
AT2 = parse_ts("2024-01-05 10:15")
LEVEL = page(("1", T1, "2.5"))
RAIN = page(("1", T1, "0.2"))

# Each case holds the level page, rain page, expected status and expected (time, level, rain) rows.
# All cases run in one batch, which also verifies that units do not affect each other.
CASES = {
    "level without rain": (
        page(("1", T1, "2.5"), ("1", T2, "2.6")),
        RAIN,
        "ok",
        [(AT1, 2.5, 0.2), (AT2, 2.6, None)],
    ),
    "rain without level": (LEVEL, page(("1", T2, "0.2")), "ok", [(AT1, 2.5, None)]),
    "other spelling": (
        page(("1", "5/1/2024 10:00:00", "2.5")),
        RAIN,
        "ok",
        [(AT1, 2.5, None)],
    ),
    "repeated times": (
        page(("1", T1, "1"), ("1", T1, "1")),
        page(("1", T1, "3"), ("1", T1, "4")),
        "ok",
        [(AT1, 1.0, 3.0), (AT1, 1.0, 4.0)] * 2,
    ),
    "no rain gauge": (LEVEL, page(), "ok", [(AT1, 2.5, None)]),
    "no level rows": (page(), RAIN, "ok", []),
    "incomplete level": (
        page(("1", T1), ("", T1, "1"), ("1", T2, "N/A")),
        RAIN,
        "ok",
        [],
    ),
    "incomplete rain": (LEVEL, page(("", T1, "0.2")), "ok", [(AT1, 2.5, None)]),
    "garbage beside a bad time": (
        page(("1", "31/02/2024 10:00:00", "x")),
        RAIN,
        "ok",
        [],
    ),
    "garbage in unmatched rain": (
        LEVEL,
        page(("1", T2, "x")),
        "ok",
        [(AT1, 2.5, None)],
    ),
    "garbage level": (
        page(("1", T1, "2.5"), ("1", T2, "1.5d")),
        RAIN,
        "bad_number",
        [],
    ),
    "garbage in matched rain": (LEVEL, page(("1", T1, "-")), "bad_number", []),
    "garbage in repeated rain": (
        LEVEL,
        page(("1", T1, "3"), ("1", T1, "-")),
        "bad_number",
        [],
    ),
    "one wide row": (page(("1", T1, "x"), ("1", T2, "1", "")), RAIN, "bad_width", []),
    "narrow rain": (LEVEL, "<table><tr><td>1<td>2</table>", "bad_width", []),
    "blank rain page": (page(("1", T1, "1", "")), " ", "no_table", []),
    "empty rain page": (" ", "", "missing_page", []),
    "refused": (LEVEL, (503, None, None), "missing_page", []),
    "never landed": (LEVEL, None, "missing_page", []),
    "transport error": (None, (None, None, "timeout"), "fetch_error", []),
}


@pytest.fixture(scope="module", params=[False, True], ids=["all pairs", "first rain"])
def first_rain(request):
    return request.param


@pytest.fixture(scope="module")
def outcomes(spark, first_rain):
    pages = [
        (
            1,
            name,
            metric,
            *((200, response, None) if isinstance(response, str) else response),
        )
        for name, case in CASES.items()
        for metric, response in zip(schemas.METRICS, case)
        if response is not None
    ]
    stations = [(name, name.upper(), order) for order, name in enumerate(CASES)]
    pages_df = create_df(spark, pages * 2, schemas.RAW_PAGES)
    result = extract_readings(
        pages_df, create_df(spark, stations, schemas.STATIONS), first_rain
    )
    report = {row.station_id: row for row in result.units.collect()}
    return report, collect_tuples(project_readings(result.readings))


@pytest.mark.parametrize("name", CASES)
def test_unit_status_and_readings(outcomes, first_rain, name):
    report, readings = outcomes
    _, _, expected_status, expected_rows = CASES[name]
    assert (report[name].status, report[name].n_rows) == (
        expected_status,
        len(expected_rows),
    )
    if first_rain and name == "repeated times":
        expected_rows = [(AT1, 1.0, 3.0)] * 2
    assert collect_multiset(
        row[1:] for row in readings if row[0] == name.upper()
    ) == collect_multiset(expected_rows)


def test_load_avoids_join_explosion_on_duplicate_timestamps(spark, tmp_path):
    n_rows = 1000
    duplicate_ts_html = page(*(("1", T1, str(value)) for value in range(n_rows, 0, -1)))
    pages = [
        (1, "1", metric, 200, duplicate_ts_html, None) for metric in schemas.METRICS
    ]
    pages_df = create_df(spark, pages, schemas.RAW_PAGES)
    stations_df = create_df(spark, [("1", "Weir", 0)], schemas.STATIONS)
    target = Target(spark, str(tmp_path))
    assert (
        count_scanned_rows(spark, lambda: target.load(pages_df, stations_df))
        < 30 * n_rows
    )
    assert collect_tuples(target.history.readings()) == [("Weir", AT1, n_rows, n_rows)]
    assert collect_tuples(target.report.current(), "status", "n_rows") == [
        ("ok", n_rows**2)
    ]


def test_float_narrowing_is_decided_per_unit_and_column(spark):
    rows = [
        (1, "a", 212.37, None),
        (2, "a", 212.37, 0.2),
        (2, "a", 20000.001, float("inf")),
    ]
    schema = "run_id bigint, station_id string, level_m double, rain_mm double"
    assert collect_multiset(
        narrow_to_float(create_df(spark, rows, schema))
    ) == collect_multiset(
        [
            (1, "a", 212.3699951171875, None, True, True),
            (2, "a", 212.37, 0.20000000298023224, False, True),
            (2, "a", 20000.001, float("inf"), False, True),
        ]
    )
