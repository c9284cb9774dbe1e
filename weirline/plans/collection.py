"""Plans that collect and load readings."""

import math
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.jobs.backfill import Backfill
from weirline.jobs.collection import Source, Target, collect, ingest_folder
from weirline.operators.pruning import run_ids, run_id_predicate
from weirline.operators.readings import extract_readings, readings_from_cells
from weirline.schemas import PAGE_KEY, READING_COLUMNS, UNIT_KEY
from weirline.sinks import csv_export
from weirline.sinks.database import Database, embedded_database
from weirline.sinks.history import History
from weirline.sources.fetching import fetch_and_land, get_landing_table
from weirline.sources.requests import plan_requests, plan_units
from weirline.sources.saved_pages import save_pages
from weirline.sources.tables import ParquetTableSource
from weirline.sources.transports import RecordedSource
from weirline.storage.scratch import create_scratch_folder
from weirline.streaming.landed import load_landed_pages

# Base URL used when recording the responses in the source_responses table.
RECORDED_ADDRESS = "https://gauges.invalid/export"


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request window and URL for each run, station and metric."""
    tables = ParquetTableSource(spark, data_dir)
    return plan_requests(tables.collection_runs, tables.stations, RECORDED_ADDRESS)


def fetch_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fetch, decode and land the pages of the due runs from the recorded source."""
    tables = ParquetTableSource(spark, data_dir)
    requests = plan_requests(tables.runs("due"), tables.stations, RECORDED_ADDRESS)
    landing_table = get_landing_table(
        spark, folder or create_scratch_folder(spark, "landing")
    )
    pages = fetch_and_land(
        requests, RecordedSource(tables.source_responses), landing_table
    )
    failed = F.col("fetch_error").isNotNull().alias("failed")
    return pages.select(*PAGE_KEY, "http_status", "html", failed, "fetch_error")


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readings from the landed pages, excluding failed units."""
    tables = ParquetTableSource(spark, data_dir)
    extraction = extract_readings(tables.raw_pages, tables.stations)
    return extraction.readings.select(*UNIT_KEY, *READING_COLUMNS)


def series_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract readings from the landed cells, excluding failed units."""
    return build_cell_batch(ParquetTableSource(spark, data_dir)).select(
        *UNIT_KEY, *READING_COLUMNS
    )


def run_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the status and reading count per station for each run that landed pages."""
    tables = ParquetTableSource(spark, data_dir)
    runs = tables.runs("pages")
    landed_pages = tables.raw_pages.filter(run_id_predicate(runs))
    extraction = extract_readings(landed_pages, tables.stations, first_rain=True)
    report = Target(spark, folder or create_scratch_folder(spark, "report")).report
    report.upsert(extraction.report(plan_units(runs, tables.stations)))
    return report.current().select(*UNIT_KEY, "status", "n_rows")


def collect_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Collect the due runs into a copy of the history, and return the inserted readings."""
    tables = ParquetTableSource(spark, data_dir)
    source = Source(RECORDED_ADDRESS, RecordedSource(tables.source_responses))
    target = Target(spark, folder or create_scratch_folder(spark, "collection"))
    target.history.adopt(tables.readings)
    return collect(tables.runs("due"), tables.stations, source, target)


def collect_incremental(
    spark: SparkSession, data_dir: str, deliveries: int = 3, folder: str | None = None
) -> DataFrame:
    """Build a history incrementally from batches of runs, restarting the stream for each batch."""
    tables = ParquetTableSource(spark, data_dir)
    target = Target(spark, folder or create_scratch_folder(spark, "incremental"))
    landed_run_ids = set(run_ids(target.landing.read()))
    if landed_run_ids:
        load_landed_pages(target, tables.stations).awaitTermination()
    pending_run_ids = [
        run_id for run_id in run_ids(tables.raw_pages) if run_id not in landed_run_ids
    ]
    for run_batch in batched(
        pending_run_ids, max(math.ceil(len(pending_run_ids) / deliveries), 1)
    ):
        target.landing.append(tables.raw_pages.filter(F.col("run_id").isin(*run_batch)))
        load_landed_pages(target, tables.stations).awaitTermination()
    return target.history.readings()


def append_new(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the landed cells into a copy of the history, and return the full table."""
    tables = ParquetTableSource(spark, data_dir)
    history = History(spark, folder or create_scratch_folder(spark, "history"))
    history.adopt(tables.readings)
    history.append_new(build_cell_batch(tables, first_rain=True))
    return history.readings()


def jdbc_append_new(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the landed cells into a database (embedded by default), and return the table."""
    database = database or embedded_database(spark, "readings")
    database.append_new(build_cell_batch(ParquetTableSource(spark, data_dir)))
    return database.read(spark)


def backfill_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rebuild the history from all landed pages and cells, with lineage for each reading."""
    tables = ParquetTableSource(spark, data_dir)
    backfill = Backfill(spark, folder or create_scratch_folder(spark, "backfill"))
    return backfill.run(tables.raw_pages, tables.series_rows, tables.stations)


def ingest_saved_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the landed pages as HTML files, ingest them, and return a per-unit report."""
    tables = ParquetTableSource(spark, data_dir)
    folder = folder or create_scratch_folder(spark, "saved-pages")
    save_pages(tables.raw_pages, f"{folder}/pages")
    return ingest_folder(
        f"{folder}/pages", tables.runs("pages"), tables.stations, f"{folder}/readings"
    )


def export_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 2, 25),
    folder: str | None = None,
) -> DataFrame:
    """Export readings for ``as_of`` and the previous day as CSV, and read the export back."""
    readings = ParquetTableSource(spark, data_dir).readings
    path = csv_export.export_window(
        readings, as_of, folder or create_scratch_folder(spark, "export")
    )
    return csv_export.read_export(spark, path)


def build_cell_batch(tables: ParquetTableSource, first_rain: bool = False) -> DataFrame:
    """Build the batch of readings to load from the landed cells, including their load order."""
    return readings_from_cells(
        tables.series_rows, tables.stations, first_rain=first_rain
    )
