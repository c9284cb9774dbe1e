"""Resumed plans pick up new input, and small-batch cost does not grow with table size."""

from datetime import timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_arrow_table,
    parse_ts,
    collect_multiset,
    create_df,
    count_scanned_rows,
)
from weirline import schemas
from weirline.operators.keys import LOAD_ORDER
from weirline.plans.analytics import approx_distinct_observations
from weirline.plans.streams import stream_station_board
from weirline.sinks.history import History
from weirline.storage import tables
from weirline.storage.folders import Folder
from weirline.streaming.landed import FeedOutages
from weirline.streaming.readings import HeavyRainAlerts, HourlySummary, RainEvents

NOON = parse_ts("2024-02-28 12:00")
RESUMABLE_PLANS = [stream_station_board, approx_distinct_observations]


def write_readings(path, indices):
    rows = [(f"s{i}", NOON + timedelta(hours=i), float(i), 1.0) for i in indices]
    pq.write_table(create_arrow_table(rows, schemas.READINGS), path)


def create_rainy_history(spark, n_stations, n_days):
    """Create three readings with rain per station per day, ending on 2024-02-29."""
    return spark.range(n_stations * n_days * 3, numPartitions=1).selectExpr(
        f"concat('s', id % {n_stations}) AS station_name",
        f"TIMESTAMP_NTZ '2024-02-29 16:00' - INTERVAL 8 HOURS * (id DIV {n_stations}) observed_at",
        "1d AS level_m",
        "1d AS rain_mm",
    )


@pytest.mark.parametrize("plan", RESUMABLE_PLANS)
def test_resumed_plan_reads_new_files(spark, tmp_path, plan):
    (tmp_path / "readings.parquet").mkdir()
    for i in range(4):
        write_readings(tmp_path / "readings.parquet" / f"part {i}.parquet", [i])
        resumed_df = plan(spark, str(tmp_path), folder=str(tmp_path / "kept"))
        assert not i or collect_multiset(resumed_df) == collect_multiset(
            plan(spark, str(tmp_path))
        )


@pytest.mark.parametrize("plan", RESUMABLE_PLANS)
def test_resumed_plan_reads_overwritten_file(spark, tmp_path, plan):
    for indices in ([0], [0, 1]):
        write_readings(tmp_path / "readings.parquet", indices)
        resumed_df = plan(spark, str(tmp_path), folder=str(tmp_path / "kept"))
    assert collect_multiset(resumed_df) == collect_multiset(plan(spark, str(tmp_path)))


def test_single_day_load_scans_about_one_day_of_history(spark, tmp_path):
    history = History(spark, tmp_path)
    rows_per_day = 3 * 4000
    history.adopt(create_rainy_history(spark, 4000, 28))
    batch_df = create_df(spark, [("s1", NOON, 2.0, None)], schemas.READINGS)
    batch_df = batch_df.withColumns(dict.fromkeys(LOAD_ORDER, F.lit(0)))
    assert (
        rows_per_day
        <= count_scanned_rows(spark, lambda: history.append_new(batch_df))
        < 2 * rows_per_day
    )


@pytest.mark.parametrize(
    "view_type", [HourlySummary, RainEvents, HeavyRainAlerts, FeedOutages]
)
def test_small_batch_scan_does_not_grow_with_history(spark, tmp_path, view_type):
    def measure_scanned_rows(n_days):
        if view_type is FeedOutages:
            units = product(range(-n_days, 0), range(99))
            pages = [(run_id, f"s{i}", "nivel", 200, "x", None) for run_id, i in units]
            history_df = create_df(spark, pages, schemas.RAW_PAGES)
            batch_df = create_df(
                spark, [(1, "s1", "nivel", 500, None, None)], schemas.RAW_PAGES
            )
        else:
            history_df = create_rainy_history(spark, 700, n_days)
            clock_reset_row = ("s2", parse_ts("2000-01-01"), 1.0, 1.0)
            batch_df = create_df(
                spark, [("s1", NOON, 1.0, 1.0), clock_reset_row], schemas.READINGS
            )
        view = view_type(spark, str(tmp_path / str(n_days)))
        view.absorb(history_df, 0)
        return count_scanned_rows(spark, lambda: view.absorb(batch_df, 1))

    assert 0 < measure_scanned_rows(70) < 1.5 * measure_scanned_rows(7)


def test_compaction_limits_directories_read_and_survives_interruption(
    spark, tmp_path, monkeypatch
):
    # A compaction fan-in of three reaches the third level with few writes.
    monkeypatch.setattr(tables, "FOLD", 3)
    table = tables.KeyedTable(
        spark, tmp_path, schemas.READINGS, ["station_name"], "observed_at"
    )
    rows = [(f"s{i % 5}", NOON, float(i), None) for i in range(32)]
    original_move_to = Folder.move_to

    def failing_move_to(staging_dir, target_dir):
        if target_dir.path.endswith("fold=1to9") and table.next_version() == 10:
            raise InterruptedError
        original_move_to(staging_dir, target_dir)

    monkeypatch.setattr(Folder, "move_to", failing_move_to)
    for i, row in enumerate(rows):
        if i == 9:
            pytest.raises(
                InterruptedError,
                table.upsert,
                create_df(spark, [row], schemas.READINGS),
            )
            assert collect_multiset(
                table.current(), *schemas.READING_COLUMNS
            ) == collect_multiset(rows[5:10])
        else:
            table.upsert(create_df(spark, [row], schemas.READINGS))
    assert collect_multiset(table.read(), "level_m", "version") == collect_multiset(
        (float(i), i) for i in range(32)
    )
    assert collect_multiset(
        table.current(), *schemas.READING_COLUMNS
    ) == collect_multiset(rows[-5:])
    input_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert input_dirs == {"version=0", "fold=1to27", "fold=28to30", "version=31"}
    assert spark.read.parquet(str(tmp_path)).count() == len(rows)
