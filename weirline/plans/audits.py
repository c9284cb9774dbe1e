"""Data quality audits of the source, the landed data and the station registry."""

from pyspark.sql import DataFrame, SparkSession

from weirline.audits import identity, loads, losses, pages, revisions
from weirline.operators.pruning import run_id_predicate
from weirline.operators.readings import extract_readings
from weirline.plans.collection import build_cell_batch
from weirline.schemas import READING_COLUMNS, UNIT_KEY
from weirline.sources.tables import ParquetTableSource
from weirline.storage.scratch import create_scratch_folder


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch outcomes per run: errors, empty pages and bytes received."""
    return pages.summarise_outcomes(ParquetTableSource(spark, data_dir).raw_pages)


def frozen_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a stale level page, unchanged for at least 12 hours."""
    tables = ParquetTableSource(spark, data_dir)
    return pages.find_stale_pages(tables.raw_pages, tables.collection_runs)


def page_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose header or column count changed since the previous run."""
    return pages.find_layout_changes(ParquetTableSource(spark, data_dir).raw_pages)


def broken_markup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows from pages with truncated or misnested HTML."""
    return pages.recover_damaged_rows(ParquetTableSource(spark, data_dir).raw_pages)


def damaged_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable rows from the damaged page archive, with any defects detected."""
    return pages.recover_damaged_rows(
        ParquetTableSource(spark, data_dir).damaged_pages, only_damaged=False
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days to refetch per station because no successful run fully covered them."""
    tables = ParquetTableSource(spark, data_dir)
    runs = tables.runs("pages")
    landed_pages = tables.raw_pages.filter(run_id_predicate(runs))
    extraction = extract_readings(landed_pages, tables.stations, first_rain=True)
    return pages.plan_refetches(extraction.units, runs, tables.stations)


def quarantine_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine landed rows that produce no reading, with the reason, and return the table."""
    tables = ParquetTableSource(spark, data_dir)
    path = folder or create_scratch_folder(spark, "quarantine")
    return losses.quarantine(tables.series_rows, tables.stations, path)


def lost_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the unmatched rain dropped by the join on timestamp text, per station."""
    return losses.measure_unmatched_rain(
        ParquetTableSource(spark, data_dir).series_rows
    )


def decimal_comma_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correctly parsed readings for stations that use a comma as the decimal separator."""
    tables = ParquetTableSource(spark, data_dir)
    readings = losses.recover_decimal_commas(tables.series_rows, tables.stations)
    return readings.select(*UNIT_KEY, *READING_COLUMNS)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collection latency and count late-arriving observations per feed."""
    tables = ParquetTableSource(spark, data_dir)
    return revisions.measure_arrival_latency(tables.series_rows, tables.collection_runs)


def run_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export with the previous one and report inserts, deletes and updates."""
    tables = ParquetTableSource(spark, data_dir)
    return revisions.compare_exports(tables.series_rows, tables.collection_runs)


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full revision history of observations that the source corrected."""
    return revisions.build_revision_history(
        ParquetTableSource(spark, data_dir).series_rows
    )


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the landed cells and report inserts and skips per unit."""
    tables = ParquetTableSource(spark, data_dir)
    return loads.preview_load(build_cell_batch(tables), tables.readings)


def implausible_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels in the landed cells far outside their station's plausible historical range."""
    tables = ParquetTableSource(spark, data_dir)
    return loads.find_implausible_levels(build_cell_batch(tables), tables.readings)


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest source values that are missing or differ in the history, by station-day."""
    tables = ParquetTableSource(spark, data_dir)
    return loads.reconcile(build_cell_batch(tables), tables.readings)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit station names for duplicates, spelling variants, and retired or unused entries."""
    tables = ParquetTableSource(spark, data_dir)
    return identity.audit_names(tables.stations, tables.readings)


def history_by_registry_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with spelling variants merged under the canonical registry name."""
    tables = ParquetTableSource(spark, data_dir)
    return identity.canonicalize_station_names(tables.stations, tables.readings)


def station_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose pages contain another station's code."""
    tables = ParquetTableSource(spark, data_dir)
    return identity.find_mismatched_codes(tables.series_rows, tables.stations)


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations linked by shared names or reported codes."""
    tables = ParquetTableSource(spark, data_dir)
    return identity.group_linked_stations(tables.stations, tables.series_rows)


def mirrored_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which different stations have identical level series."""
    return identity.find_duplicate_series(ParquetTableSource(spark, data_dir).readings)
