"""Compare the HTML-parsing plans with the pure Python reference implementation."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

from tests import plain
from tests.support import (
    collect_multiset,
    read_rows,
    select,
    collect_tuples,
    write_tables,
)
from weirline.plans import audits, collection, steps

TIME = "01/02/2024 00:00:00"


def expected_table_rows(data_dir):
    return [
        (*page[:3], row_no, cells)
        for page in set(read_rows(data_dir, "raw_pages"))
        if (table := plain.parse_table(page[4]))
        for row_no, cells in enumerate(table[2])
    ]


def expected_landed_readings(data_dir):
    batch_rows = select(
        data_dir,
        "SELECT run_id, station_id, station_name, observed_at, level_m, rain_mm, "
        "station_order, offer_no FROM batch",
    )
    cell_readings = [
        plain.Reading(*row[:6], (row[0], row[6], 1, row[7])) for row in batch_rows
    ]
    return plain.extract_landed_readings(data_dir)[1] + cell_readings


def get_landing_type(reading):
    return ("pages", "cells")[reading.order[2]]


def test_html_table_rows(spark, data_dir):
    assert collect_multiset(steps.html_table_rows(spark, data_dir)) == collect_multiset(
        expected_table_rows(data_dir)
    )


def test_bind_columns(spark, data_dir):
    expected = [
        (*row[:4], *row[4]) for row in expected_table_rows(data_dir) if len(row[4]) == 3
    ]
    assert collect_multiset(steps.bind_columns(spark, data_dir)) == collect_multiset(
        expected
    )


def test_station_readings(spark, data_dir):
    expected = [reading[:6] for reading in plain.extract_landed_readings(data_dir)[1]]
    assert collect_multiset(
        collection.station_readings(spark, data_dir)
    ) == collect_multiset(expected)


def test_run_report(spark, data_dir):
    statuses, readings = plain.extract_landed_readings(data_dir)
    counts = Counter(reading[:2] for reading in readings)
    units = [
        (run_id, station_id)
        for run_id, _, station_id in plain.get_planned_units(data_dir, "pages")
    ]
    expected = [
        (*unit, statuses.get(unit, "missing_page"), counts[unit]) for unit in units
    ]
    assert collect_multiset(collection.run_report(spark, data_dir)) == collect_multiset(
        expected
    )


def test_fetch_pages(spark, data_dir):
    actual = collect_tuples(collection.fetch_pages(spark, data_dir))
    expected = [
        (*page[:5], bool(page[5])) for page in plain.get_fetched_pages(data_dir)
    ]
    assert collect_multiset(page[:6] for page in actual) == collect_multiset(expected)
    assert all(failed == (error is not None) for *_, failed, error in actual)


def test_collect_run(spark, data_dir):
    _, readings = plain.extract_readings(
        plain.get_fetched_pages(data_dir), read_rows(data_dir, "stations")
    )
    existing_keys = {row[:2] for row in read_rows(data_dir, "readings")}
    expected = [
        row[2:6]
        for row in plain.deduplicate_readings(readings)
        if row[2:4] not in existing_keys
    ]
    assert collect_multiset(
        collection.collect_run(spark, data_dir)
    ) == collect_multiset(expected)


def test_collect_incremental(spark, data_dir):
    expected = [
        row[2:6]
        for row in plain.deduplicate_readings(
            plain.extract_landed_readings(data_dir)[1]
        )
    ]
    assert collect_multiset(
        collection.collect_incremental(spark, data_dir)
    ) == collect_multiset(expected)


def test_union_batches(spark, data_dir):
    expected = [
        (*row[:6], get_landing_type(row)) for row in expected_landed_readings(data_dir)
    ]
    assert collect_multiset(steps.union_batches(spark, data_dir)) == collect_multiset(
        expected
    )


def test_backfill_history(spark, data_dir):
    deduplicated = plain.deduplicate_readings(expected_landed_readings(data_dir))
    expected = [(*row[2:6], *row[:2], get_landing_type(row)) for row in deduplicated]
    assert collect_multiset(
        collection.backfill_history(spark, data_dir)
    ) == collect_multiset(expected)


def test_ingest_saved_pages(spark, data_dir):
    saved_pages = [page for page in read_rows(data_dir, "raw_pages") if page[5] is None]
    statuses, readings = plain.extract_readings(
        saved_pages, read_rows(data_dir, "stations")
    )
    timestamps_by_unit = defaultdict(list)
    for reading in readings:
        timestamps_by_unit[reading[:2]].append(reading.observed_at)
    expected = []
    for run_id, _, station_id in plain.get_planned_units(data_dir, "pages"):
        status = statuses.get((run_id, station_id), "missing_page")
        timestamps = timestamps_by_unit[run_id, station_id]
        time_range = min(timestamps, default=None), max(timestamps, default=None)
        expected.append((run_id, station_id, status, len(timestamps), *time_range))
    assert collect_multiset(
        collection.ingest_saved_pages(spark, data_dir)
    ) == collect_multiset(expected)


def test_refetch_plan(spark, data_dir):
    statuses, _ = plain.extract_landed_readings(data_dir)
    units = plain.get_planned_units(data_dir, "pages")
    date_by_run = {
        run_id: as_of.date() - timedelta(days=1) for run_id, as_of, _ in units
    }
    covered_station_days = {
        (id_, date_by_run[run])
        for run, _, id_ in units
        if statuses.get((run, id_)) == "ok"
    }
    start_date = min(date_by_run.values())
    end_date = max(date_by_run.values())
    date_range = [
        start_date + timedelta(days=i) for i in range((end_date - start_date).days + 1)
    ]
    expected = []
    for station_id, _, _ in read_rows(data_dir, "stations"):
        for is_covered, days in groupby(
            date_range, lambda day: (station_id, day) in covered_station_days
        ):
            if not is_covered:
                days = list(days)
                expected.append((station_id, days[0], days[-1], len(days)))
    assert collect_multiset(audits.refetch_plan(spark, data_dir)) == collect_multiset(
        expected
    )


def test_page_layout_changes(spark, data_dir):
    layouts = sorted(
        (
            station_id,
            metric,
            run_id,
            table[0],
            "|".join(table[1][-1] if table[1] else []),
        )
        for run_id, station_id, metric, _, html, _ in set(
            read_rows(data_dir, "raw_pages")
        )
        if (table := plain.parse_table(html))
    )
    expected = [
        (*current, *previous[2:])
        for previous, current in pairwise(layouts)
        if previous[:2] == current[:2] and previous[3:] != current[3:]
    ]
    assert collect_multiset(
        audits.page_layout_changes(spark, data_dir)
    ) == collect_multiset(expected)


def test_broken_markup_rows(spark, data_dir):
    expected = [
        (*page[:3], row_no, cells, "cut_off", row_no == len(table[2]) - 1)
        for page in set(read_rows(data_dir, "raw_pages"))
        if (table := plain.parse_table(page[4])) and "</table>" not in page[4].lower()
        for row_no, cells in enumerate(table[2])
    ]
    assert expected
    assert collect_multiset(
        audits.broken_markup_rows(spark, data_dir)
    ) == collect_multiset(expected)


def test_unusual_valid_markup_preserves_values(spark, tmp_path):
    cells = [
        "<td>2.5" + "<b>" * 260 + "<i style='display:none'>9</i>",
        "<td background=img/>2.5</td>",
        '<td>2.5<i style="display&#58;none">9</i>',
    ]
    pages = [
        (run_id, "a", metric, 200, f"<table><tr><td>a<td>{TIME}{cell}</table>", None)
        for run_id, cell in enumerate(cells)
        for metric in ("nivel", "chuva")
    ]
    input_dir = write_tables(tmp_path, raw_pages=pages, stations=[("a", "A", 0)])
    assert (
        collect_tuples(collection.station_readings(spark, input_dir), "level_m")
        == [(2.5,)] * 3
    )


def test_wide_rows_are_complete_and_ordered(spark, tmp_path):
    html = "<table>" + "".join(f"<tr><td colspan=1500>{i}" for i in range(100))
    input_dir = write_tables(
        tmp_path, raw_pages=[(1, "a", "nivel", 200, html, None)] * 3
    )
    expected = [(i, [str(i)] * 1500) for i in range(100)]
    assert collect_multiset(
        steps.html_table_rows(spark, input_dir), "row_no", "cells"
    ) == collect_multiset(expected)


def test_huge_spans_are_measured_but_not_expanded(spark, tmp_path):
    huge_spans_html = (
        "<table>" + "<tr><td colspan=10000000 rowspan=999>a" * 200 + "</table>"
    )
    pages = [(1, "a", "nivel", 200, "<table><td>a</table>", None)]
    pages += [
        (2, "a", metric, 200, huge_spans_html, None) for metric in ("nivel", "chuva")
    ]
    input_dir = write_tables(tmp_path, raw_pages=pages, stations=[("a", "A", 0)])
    assert collect_tuples(audits.page_layout_changes(spark, input_dir), "n_cols") == [
        (2_000_000_000,)
    ]
    for plan in (
        steps.bind_columns,
        audits.broken_markup_rows,
        collection.station_readings,
    ):
        assert collect_tuples(plan(spark, input_dir)) == []
