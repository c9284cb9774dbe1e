"""Tests for streaming results with late data, restarts and replayed batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_same_rows,
    parse_ts,
    collect_multiset,
    create_df,
    run_sql,
    collect_tuples,
)
from weirline import schemas
from weirline.jobs.collection import Target
from weirline.operators.pruning import run_ids
from weirline.plans import sql
from weirline.plans.collection import collect_incremental
from weirline.sinks.history import History
from weirline.sources.tables import ParquetTableSource
from weirline.storage.tables import Table
from weirline.streaming.landed import AlignedSeries, FeedOutages, load_landed_pages
from weirline.streaming.readings import (
    HeavyRainAlerts,
    HourlySummary,
    RainEvents,
    StationStatusView,
)
from weirline.streaming.replay import replay_as_stream
from weirline.streaming.views import start_foreach_batch_query


def crash_after_writing(monkeypatch, table_name: str, version: int):
    """Patch ``Table.append`` to raise immediately after committing the given table version."""
    original_append = Table.append

    def append_then_crash(table, *args):
        committed_version = original_append(table, *args)
        if table.folder.path.endswith(table_name) and committed_version == version:
            raise RuntimeError("pretend crash")
        return committed_version

    monkeypatch.setattr(Table, "append", append_then_crash)


def run_micro_batches(spark, view, schema, batches):
    landing_table = Table(spark, f"{view.folder}/landing", schema)
    for rows in batches:
        landing_table.append(create_df(spark, rows, schema))
        yield collect_multiset(view.catch_up(landing_table.read_stream()))


@pytest.mark.parametrize(
    ("view_type", "table", "statement"),
    [
        (HourlySummary, "readings", "stream_hourly_summary"),
        (RainEvents, "readings", "stream_rain_events"),
        (HeavyRainAlerts, "readings", "stream_heavy_rain_alerts"),
        (StationStatusView, "readings", "stream_station_board"),
        (FeedOutages, "raw_pages", "stream_feed_outages"),
        (AlignedSeries, "series_rows", "stream_align_series"),
    ],
)
def test_views_recover_from_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, view_type, table, statement
):
    def run():
        path = ParquetTableSource(spark, awkward_dir).path(table)
        schema = schemas.INPUT_TABLES[table]
        stream_df = replay_as_stream(
            spark, path, schema, str(tmp_path / "replay"), batches=4
        )
        return view_type(spark, str(tmp_path / "view")).catch_up(stream_df)

    crash_points = (
        [("results", 2)]
        if view_type is StationStatusView
        else [("facts", 1), ("results", 2)]
    )
    for crash_point in crash_points:
        crash_after_writing(monkeypatch, *crash_point)
        with pytest.raises(StreamingQueryException, match="pretend crash"):
            run()
    assert_same_rows(run(), run_sql(awkward_dir, sql.get_statement(statement)))


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path):
    path, batch_sizes = str(tmp_path / "table"), []
    spark.range(60, numPartitions=6).write.parquet(path)
    stream_df = replay_as_stream(
        spark, path, "id bigint", str(tmp_path / "copy"), batches=3
    )
    start_foreach_batch_query(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{path}-seen",
    ).awaitTermination()
    assert batch_sizes == [20, 20, 20]
    assert not (tmp_path / "copy").exists()


def test_running_view_processes_appends_to_initially_empty_history(spark, tmp_path):
    history = History(spark, tmp_path / "history")
    view = RainEvents(spark, str(tmp_path / "events"))
    timestamps = parse_ts("2024-01-31 22:00"), parse_ts("2024-02-01 01:00")
    query = view.start(history.read_stream(), every="100 milliseconds")
    try:
        for ts in timestamps:
            history.append(create_df(spark, [("a", ts, 1.0, 2.0)], schemas.READINGS))
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(view.read()) == [("a", *timestamps, 2, 4.0, 2.0)]


def test_late_reading_merges_two_rain_events(spark, tmp_path):
    t0, t6, t12 = (parse_ts(f"2024-02-01 {hour:02d}:00") for hour in (0, 6, 12))
    batches = [
        [("a", t0, 1.0, 1.0), ("a", t12, 1.0, 2.0), ("a", t6, 1.0, None)],
        [("a", t6, 1.0, 4.0), ("a", t12, 1.0, 2.0)],
        [("a", t0, 1.0, 8.0)],
    ]
    view = RainEvents(spark, str(tmp_path))
    assert list(run_micro_batches(spark, view, schemas.READINGS, batches)) == [
        collect_multiset([("a", t0, t0, 1, 1.0, 1.0), ("a", t12, t12, 1, 2.0, 2.0)]),
        collect_multiset([("a", t0, t12, 3, 7.0, 4.0)]),
        collect_multiset([("a", t0, t12, 3, 14.0, 8.0)]),
    ]


def test_late_successful_page_retracts_outage(spark, tmp_path):
    failed_batch = [(run_id, "a", "nivel", 500, None, None) for run_id in (1, 3)]
    successful_batches = [[(run_id, "a", "nivel", 200, "x", None)] for run_id in (4, 2)]
    view = FeedOutages(spark, str(tmp_path))
    assert list(
        run_micro_batches(
            spark, view, schemas.RAW_PAGES, [failed_batch, *successful_batches]
        )
    ) == [
        collect_multiset([("a", "nivel", 1, 3, 2, None)]),
        collect_multiset([("a", "nivel", 1, 3, 2, 4)]),
        collect_multiset([]),
    ]


def test_late_failed_page_backdates_start_of_long_outage(spark, tmp_path):
    def build_pages(status, *runs):
        return [(run_id, "a", "nivel", status, "x", None) for run_id in runs]

    batches = [
        build_pages(200, 0, 1) + build_pages(500, *range(3, 15)),
        build_pages(500, 15),
        build_pages(500, 2),
    ]
    view = FeedOutages(spark, str(tmp_path))
    assert list(run_micro_batches(spark, view, schemas.RAW_PAGES, batches)) == [
        collect_multiset([("a", "nivel", 3, 14, 12, None)]),
        collect_multiset([("a", "nivel", 3, 15, 13, None)]),
        collect_multiset([("a", "nivel", 2, 15, 14, None)]),
    ]


def test_late_rain_rows_replace_unmatched_level_row(spark, tmp_path):
    raw_ts = "01/02/2024 00:00:00"
    ts = parse_ts("2024-02-01")
    level_row = (1, "a", "nivel", 0, "a", raw_ts, "2.5")
    rain_rows = [(1, "a", "chuva", row_no, "a", raw_ts, "0.5") for row_no in (7, 8)]
    view = AlignedSeries(spark, str(tmp_path))
    assert list(
        run_micro_batches(spark, view, schemas.SERIES_ROWS, [[level_row], rain_rows])
    ) == [
        collect_multiset([(1, "a", 0, None, ts, 2.5, None)]),
        collect_multiset([(1, "a", 0, row_no, ts, 2.5, 0.5) for row_no in (7, 8)]),
    ]


def test_incremental_load_skips_completed_runs_and_is_idempotent_on_replay(
    spark, small_dir, tmp_path, monkeypatch
):
    tables = ParquetTableSource(spark, small_dir)
    target = Target(spark, str(tmp_path))
    runs = run_ids(tables.raw_pages)
    crash_after_writing(monkeypatch, "history", 1)
    for batch_index, batch_runs in enumerate([runs[:1], runs[1:2], runs[2:]]):
        for run_id in batch_runs:
            target.landing.append(tables.raw_pages.filter(F.col("run_id") == run_id))
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="pretend crash"):
                load_landed_pages(target, tables.stations).awaitTermination()
        load_landed_pages(target, tables.stations).awaitTermination()

    statuses, readings = plain.extract_landed_readings(small_dir)
    assert collect_multiset(target.history.readings()) == collect_multiset(
        row[2:6] for row in plain.deduplicate_readings(readings)
    )
    assert collect_tuples(target.history.readings([2])) == []
    report_rows = collect_multiset(target.report.read(), *schemas.UNIT_KEY, "status")
    assert report_rows == collect_multiset(
        (*unit_key, status) for unit_key, status in statuses.items()
    )


def test_pending_landed_pages_are_loaded_on_resume(spark, small_dir, tmp_path):
    Target(spark, str(tmp_path)).landing.append(
        ParquetTableSource(spark, small_dir).raw_pages
    )
    history_df = collect_incremental(spark, small_dir, folder=str(tmp_path))
    _, readings = plain.extract_landed_readings(small_dir)
    assert collect_multiset(history_df) == collect_multiset(
        row[2:6] for row in plain.deduplicate_readings(readings)
    )
