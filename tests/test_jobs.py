"""Jobs are idempotent and resume after a crash without losing or duplicating rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_multiset, collect_tuples
from weirline.jobs.backfill import Backfill
from weirline.jobs.collection import collect
from weirline.jobs.corrections import CorrectedHistory, compact_history
from weirline.jobs.daily_totals import DailyTotals
from weirline.operators.pruning import run_ids
from weirline.plans import collection
from weirline.schemas import READING_COLUMNS, READING_KEY
from weirline.sinks.history import History
from weirline.sources.tables import ParquetTableSource
from weirline.storage.tables import KeyedTable, Table


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*args):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return ParquetTableSource(spark, small_dir)


@pytest.fixture(scope="module")
def batch(tables):
    return collection.build_cell_batch(tables)


def test_incremental_loads_match_single_load(spark, tables, batch, tmp_path):
    history = History(spark, tmp_path)
    history.adopt(tables.readings)
    for run_id in run_ids(batch):
        history.append_new(batch.filter(F.col("run_id") == run_id))
    assert collect_multiset(history.readings()) == collect_multiset(
        collection.append_new(spark, tables.folder)
    )


def test_backfill_resumes_from_unrecorded_runs(spark, tables, tmp_path):
    def run_backfill(job):
        return job.run(
            tables.raw_pages, tables.series_rows, tables.stations, runs_per_load=5
        )

    failing_job = Backfill(spark, str(tmp_path))
    ledger = failing_job.ledger
    ledger.append = lambda runs_df: (
        stop() if ledger.versions() else Table.append(ledger, runs_df)
    )
    with pytest.raises(SimulatedCrash):
        run_backfill(failing_job)
    assert len(run_ids(ledger.read())) == 5

    resumed_job = Backfill(spark, str(tmp_path))
    assert collect_multiset(run_backfill(resumed_job)) == collect_multiset(
        collection.backfill_history(spark, tables.folder)
    )
    versions = resumed_job.history.versions()
    run_backfill(resumed_job)
    assert resumed_job.history.versions() == versions


def test_compaction_is_idempotent_and_never_overwrites(tables, tmp_path):
    compacted_df = compact_history(tables.readings, str(tmp_path / "once"))
    recompacted_df = compact_history(compacted_df, str(tmp_path / "twice"))
    assert collect_multiset(recompacted_df, *READING_COLUMNS) == collect_multiset(
        compacted_df, *READING_COLUMNS
    )
    with pytest.raises(FileExistsError):
        compact_history(recompacted_df, str(tmp_path / "once"))


@pytest.mark.parametrize(
    "merge", [CorrectedHistory.fill_late_rain, CorrectedHistory.apply_corrections]
)
def test_merge_preserves_other_rows_and_is_idempotent(
    spark, tables, batch, tmp_path, merge
):
    history = CorrectedHistory(spark, str(tmp_path))
    history.adopt(tables.readings)
    original_df = history.readings()
    merge(history, batch)
    amended_df = history.amendments().select(READING_COLUMNS)
    unchanged_df = original_df.join(amended_df, READING_KEY, "left_anti")
    expected = collect_multiset(unchanged_df.unionByName(amended_df), *READING_COLUMNS)
    assert amended_df.count() > 0
    assert collect_multiset(history.readings()) == expected

    history.adopt(tables.readings)
    merge(history, batch)
    assert history.corrections.read(history.corrections.versions()[-1:]).count() == 0
    assert collect_multiset(history.readings()) == expected


def test_incremental_totals_match_full_recompute(spark, tables, batch, tmp_path):
    history = History(spark, tmp_path / "history")
    totals = DailyTotals(spark, tmp_path / "totals")
    history.adopt(tables.readings)
    totals.refresh(history)
    for max_run_id in run_ids(batch)[-3::2]:
        history.append_new(batch.filter(F.col("run_id") <= max_run_id))
    assert 0 < totals.refresh(history).count() < totals.current().count() / 2
    assert collect_tuples(totals.refresh(history)) == []
    recomputed_df = DailyTotals(spark, tmp_path / "fresh").refresh(history)
    assert_same_rows(
        totals.current().drop("n_added"), recomputed_df.drop("n_added").toArrow()
    )
