"""Maintenance plans for the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirline.functions.clock import date_of
from weirline.jobs.backfill import Backfill
from weirline.jobs.checked_levels import CheckedLevels
from weirline.jobs.collection import Source
from weirline.jobs.corrections import CorrectedHistory, compact_history
from weirline.jobs.daily_totals import DailyTotals
from weirline.jobs.repair import Repair
from weirline.plans.collection import (
    RECORDED_ADDRESS,
    build_cell_batch,
    collect_incremental,
)
from weirline.schemas import READING_COLUMNS
from weirline.sinks.history import History
from weirline.sources.tables import ParquetTableSource
from weirline.sources.transports import RecordedExchanges
from weirline.storage.scratch import create_scratch_folder


def history_compact(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the history to one clean row per station name and timestamp, and return it."""
    return compact_history(
        ParquetTableSource(spark, data_dir).readings,
        folder or create_scratch_folder(spark, "compacted"),
    )


def fill_late_rain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fill a copy of the history with late rain from the landed cells, and return updated rows."""
    tables = ParquetTableSource(spark, data_dir)
    history = CorrectedHistory(
        spark, folder or create_scratch_folder(spark, "corrected")
    )
    history.adopt(tables.readings)
    history.fill_late_rain(build_cell_batch(tables))
    return history.amendments().select(*READING_COLUMNS, "run_id")


def upsert_corrections(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the source's latest values into a copy of the history, and return the changes."""
    tables = ParquetTableSource(spark, data_dir)
    history = CorrectedHistory(
        spark, folder or create_scratch_folder(spark, "corrected")
    )
    history.adopt(tables.readings)
    history.apply_corrections(build_cell_batch(tables, first_rain=True))
    return history.amendments().select(
        "station_name",
        "observed_at",
        "action",
        "level_m",
        "rain_mm",
        "old_level_m",
        "old_rain_mm",
    )


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Summarise a copy of the history, load the landed cells, and return the refreshed days."""
    tables = ParquetTableSource(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "daily-totals")
    history = History(spark, f"{folder}/history")
    totals = DailyTotals(spark, f"{folder}/totals")
    history.adopt(tables.readings)
    totals.refresh(history)
    history.append_new(build_cell_batch(tables, first_rain=True))
    return totals.refresh(history)


def repair_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the landed pages, refetch incomplete days, and summarise the result by day."""
    tables = ParquetTableSource(spark, data_dir)
    repair = Repair(spark, folder or create_scratch_folder(spark, "repaired"))
    collect_incremental(spark, data_dir, deliveries=1, folder=repair.folder)
    source = Source(RECORDED_ADDRESS, RecordedExchanges(tables.http_exchanges))
    repair.refetch(tables.runs("pages"), tables.stations, source)
    return repair.summarise()


def retract_runs(
    spark: SparkSession,
    data_dir: str,
    bad_date: date = date(2024, 2, 26),
    folder: str | None = None,
) -> DataFrame:
    """Retract one day's runs from a backfilled history, and return the outcome per reading."""
    tables = ParquetTableSource(spark, data_dir)
    backfill = Backfill(spark, folder or create_scratch_folder(spark, "backfill"))
    inputs = tables.raw_pages, tables.series_rows, tables.stations
    bad_runs = tables.collection_runs.filter(date_of("as_of") == bad_date)
    backfill.run(*inputs)
    backfill.retract(bad_runs, *inputs)
    return backfill.retractions(bad_runs)


def publish_checked_levels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish levels with canonical station names and quality flags, imputing short faults."""
    tables = ParquetTableSource(spark, data_dir)
    checked_levels = CheckedLevels(
        spark, folder or create_scratch_folder(spark, "checked-levels")
    )
    return checked_levels.publish(tables.readings, tables.stations)
