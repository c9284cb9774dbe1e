"""Test audit thresholds and tie-breaking rules against hand-computed results."""

import math
from datetime import date, timedelta

from tests.support import parse_ts, collect_multiset, write_tables
from weirline.plans import audits

START = parse_ts("2024-02-10")
RUNS = [
    (1, parse_ts("2024-02-10 12:00"), "cells"),
    (2, parse_ts("2024-02-11 06:00"), "cells"),
]


def make_export_rows(run_id, station_id, *observations, metric="nivel"):
    """Build export rows from (time, value) pairs, with February 2024 times like ``10 11:00:00``."""
    return [
        (
            run_id,
            station_id,
            metric,
            row_index,
            station_id,
            time.replace(" ", "/02/2024 "),
            value,
        )
        for row_index, (time, value) in enumerate(observations)
    ]


def make_hourly_readings(station_name, levels):
    return [
        (station_name, START + timedelta(hours=i), float(level), None)
        for i, level in enumerate(levels)
    ]


def test_arrival_lag(spark, tmp_path):
    first_run_times = ["08 23:59:59", "09 00:00:00", "10 12:00:00", "10 12:00:01"]
    second_run_times = ["10 11:00:00", "10 12:00:00", "10 12:00:01", "11 05:00:00"]
    rows = make_export_rows(1, "a", *((time, "1") for time in first_run_times)) * 2
    rows += make_export_rows(2, "a", *((time, "1") for time in second_run_times))
    rows += make_export_rows(2, "b", ("10 11:00:00", "1")) + make_export_rows(
        1, "b", ("10 11:00:00", "inf")
    )
    rows += make_export_rows(2, "c", ("01 00:00:00", "1")) + make_export_rows(
        3, "d", ("10 11:00:00", "1")
    )
    input_dir = write_tables(tmp_path, series_rows=rows, collection_runs=RUNS)
    # The lags of station a are 0, 1, 19 and 36 hours.
    assert collect_multiset(audits.arrival_lag(spark, input_dir)) == collect_multiset(
        [
            ("a", "nivel", 4, 2, 1, 3600, 36 * 3600),
            ("b", "nivel", 1, 0, 0, 19 * 3600, 19 * 3600),
            ("c", "nivel", 0, 1, 0, None, None),
        ]
    )


def test_run_differences(spark, tmp_path):
    before = {
        "09 23:59:59": "1",
        "10 00:00:00": "2.10",
        "10 05:00:00": "3",
        "10 12:00:00": "4",
    }
    after = {
        "10 00:00:00": "2.1",
        "10 06:00:00": "3",
        "10 12:00:00": "5",
        "10 12:00:01": "6",
    }
    rows = make_export_rows(1, "a", *before.items()) + make_export_rows(
        2, "a", *after.items(), ("10 12:00:00", "4")
    )
    rows += make_export_rows(1, "b", ("09 01:00:00", "1")) + make_export_rows(
        2, "b", ("11 01:00:00", "1")
    )
    input_dir = write_tables(tmp_path, series_rows=rows, collection_runs=RUNS)
    assert collect_multiset(
        audits.run_differences(spark, input_dir)
    ) == collect_multiset(
        [(2, "a", "nivel", 1, 1, 1, 1, 1), (2, "b", "nivel", 1, 0, 0, 0, 0)]
    )


def test_lost_rain(spark, tmp_path):
    rain = {
        "10 01:00:00": "1",
        "10 2:00:00": "2",
        "10 03:00:00": "4",
        "10 04:00:00": "8",
    }
    rows = make_export_rows(1, "a", ("10 01:00:00", "5"), ("10 02:00:00", "5"))
    duplicate_and_negative = ("10 03:00:00", "64"), ("10 05:00:00", "-1")
    rows += make_export_rows(
        1, "a", *rain.items(), *duplicate_and_negative, metric="chuva"
    )
    rows += make_export_rows(2, "a", ("10 03:00:00", "5"), ("10 04:00:00", "5"))
    rows += make_export_rows(
        2, "a", ("10 04:00:00", "32"), ("10 06:00:00", "0"), metric="chuva"
    )
    actual_df = audits.lost_rain(spark, write_tables(tmp_path, series_rows=rows))
    assert collect_multiset(actual_df) == collect_multiset([("a", 5, 15.0, 3, 6.0, 1)])


def test_frozen_pages(spark, tmp_path):
    offsets_seconds = [0, 1, 6 * 3600, 12 * 3600]
    runs = [
        (run_id, START + timedelta(seconds=offset), "pages")
        for run_id, offset in enumerate(offsets_seconds)
    ]
    responses_by_station = {
        "half a day": "xx-x",
        "a second less": "yxxx",
        "other case": "xxXx",
    }
    pages = [
        (
            run_id,
            station_id,
            "nivel",
            *((500, None) if html == "-" else (200, html)),
            None,
        )
        for station_id, responses in responses_by_station.items()
        for run_id, html in enumerate(responses)
    ]
    input_dir = write_tables(tmp_path, raw_pages=pages * 2, collection_runs=runs)
    assert collect_multiset(audits.frozen_pages(spark, input_dir)) == collect_multiset(
        [("half a day", 0, 3, 3, 43200)]
    )


def test_mirrored_stations(spark, tmp_path):
    varied_levels = [1, 2, 3] * 4
    rows = (
        make_hourly_readings("a", varied_levels)
        + make_hourly_readings("Z", varied_levels)
        + make_hourly_readings("Z", [0] * 12 + [math.inf])
    )
    rows += make_hourly_readings("one more", [*varied_levels, 1])
    for suffix in "12":
        rows += make_hourly_readings(
            f"short {suffix}", varied_levels[:11]
        ) + make_hourly_readings(f"flat {suffix}", [1, 2] * 6)
    actual_df = audits.mirrored_stations(spark, write_tables(tmp_path, readings=rows))
    assert collect_multiset(actual_df) == collect_multiset(
        (name, date(2024, 2, 10), "Z", 2, 12) for name in "aZ"
    )


def test_implausible_levels(spark, tmp_path):
    incoming_levels = [
        (f"11 0{hour}:00:00", value)
        for hour, value in enumerate(["8.99", "9", "12", "12.01"])
    ]
    input_dir = write_tables(
        tmp_path,
        stations=[("a", "A", 0), ("b", "new", 1)],
        readings=make_hourly_readings("A", [10, 11] * 20 + [-999]),
        series_rows=make_export_rows(1, "a", *incoming_levels)
        + make_export_rows(1, "b", *incoming_levels),
    )
    implausible_df = audits.implausible_levels(spark, input_dir)
    actual = collect_multiset(
        implausible_df, "station_id", "level_m", "low_m", "high_m"
    )
    assert actual == collect_multiset(
        [("a", 8.99, 10.0, 11.0), ("a", 12.01, 10.0, 11.0)]
    )


def test_history_by_registry_name(spark, tmp_path):
    levels = {"Açude": 1, " ACUDE ": 2, "açude": 3, "Other": 4}
    input_dir = write_tables(
        tmp_path,
        stations=[("1", "açude", 0), ("2", "Açude", 1)],
        readings=[
            row
            for name, level in levels.items()
            for row in make_hourly_readings(name, [level])
        ],
    )
    actual = collect_multiset(
        audits.history_by_registry_name(spark, input_dir), "station_name", "level_m"
    )
    assert actual == collect_multiset([("Açude", 2.0), ("açude", 3.0), ("Other", 4.0)])
