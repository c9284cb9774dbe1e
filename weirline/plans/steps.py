"""Individual collection steps exposed as queries, for tracing where rows change or are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.clock import date_of, start_of_day
from weirline.jobs.backfill import union_landed_readings
from weirline.operators import cleaning, html_tables, keys, pairing, units
from weirline.operators.precision import narrow_to_float
from weirline.operators.pruning import prune_to_batch_dates, filter_to_station_days
from weirline.plans.collection import build_cell_batch
from weirline.schemas import CELL_COLUMNS, PAGE_KEY, READING_COLUMNS, UNIT_KEY
from weirline.sources.requests import add_collection_windows
from weirline.sources.tables import ParquetTableSource
from weirline.storage.scratch import materialize

_ROW_KEY = [*PAGE_KEY, "row_no"]
_PAIR_COLUMNS = [
    *UNIT_KEY,
    "level_row_no",
    "rain_row_no",
    "observed_at",
    "level_m",
    "rain_mm",
]


def station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations to collect, with IDs as strings."""
    return ParquetTableSource(spark, data_dir).stations


def collection_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's two-day request window and the number of history rows within it."""
    tables = ParquetTableSource(spark, data_dir)
    windows = add_collection_windows(tables.collection_runs)
    run_days = windows.withColumn("day", F.explode(F.array("start_date", "end_date")))
    requested_days = run_days.withColumn("observed_at", start_of_day(F.col("day")))
    daily_counts = (
        prune_to_batch_dates(tables.readings, requested_days)
        .groupBy(date_of().alias("day"))
        .count()
    )
    return (
        run_days.join(daily_counts, "day", "left")
        .groupBy("run_id", "start_date", "end_date")
        .agg(F.zeroifnull(F.sum("count")).alias("n_stored"))
    )


def require_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page keys and sizes for units whose level and rain pages were both fetched."""
    pages = units.require_all_feeds(ParquetTableSource(spark, data_dir).raw_pages)
    return pages.select(*PAGE_KEY, F.octet_length("html").alias("n_bytes")).distinct()


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract data rows from each landed page's first visible table, regardless of column count."""
    return html_tables.distinct_table_rows(
        ParquetTableSource(spark, data_dir).raw_pages
    )


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the cells of three-column tables to the code, timestamp and value columns."""
    rows = html_tables.distinct_table_rows(
        ParquetTableSource(spark, data_dir).raw_pages, len(CELL_COLUMNS)
    )
    return html_tables.bind_columns(rows)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct landed rows with no missing cells."""
    return cleaning.distinct_rows(
        cleaning.drop_incomplete(ParquetTableSource(spark, data_dir).series_rows)
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct timestamp string with its row count and parsed timestamp, if valid."""
    grouped = ParquetTableSource(spark, data_dir).series_rows.groupBy("ts_text")
    return cleaning.with_time(grouped.agg(F.count("*").alias("n_rows")))


def parse_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value string with its row count and parsed number, if valid."""
    grouped = ParquetTableSource(spark, data_dir).series_rows.groupBy("value_text")
    return cleaning.with_measure(grouped.agg(F.count("*").alias("n_rows")))


def drop_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct landed rows with a valid timestamp."""
    rows = cleaning.drop_bad_timestamps(ParquetTableSource(spark, data_dir).series_rows)
    return cleaning.distinct_rows(rows.select(*_ROW_KEY, "observed_at"))


def typed_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed row with its parsed timestamp, parsed value and validity flag."""
    return cleaning.typed_rows(ParquetTableSource(spark, data_dir).series_rows)


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join level rows to rain rows on timestamp text, before dropping failed units."""
    return pairing.align_series(ParquetTableSource(spark, data_dir).series_rows).select(
        *_PAIR_COLUMNS, "bad_number"
    )


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows, excluding units that contain an invalid number."""
    pairs = pairing.materialize_pairs(ParquetTableSource(spark, data_dir).series_rows)
    unit_statuses = materialize(units.pair_statuses(pairs), "units")
    return units.isolate_failures(pairs, unit_statuses).select(_PAIR_COLUMNS)


def label_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows of registered stations, with the station name from the registry."""
    tables = ParquetTableSource(spark, data_dir)
    rows = cleaning.distinct_rows(tables.series_rows.select(_ROW_KEY))
    return pairing.label_station(rows, tables.stations).select(
        *_ROW_KEY, "station_name"
    )


def narrow_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast readings from the landed cells to single precision for units within tolerance."""
    return narrow_to_float(
        build_cell_batch(ParquetTableSource(spark, data_dir))
    ).select(
        *UNIT_KEY,
        "observed_at",
        "level_m",
        "rain_mm",
        "level_narrowed",
        "rain_narrowed"
    )


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project readings from the landed cells to the four stored columns."""
    return pairing.project_readings(
        build_cell_batch(ParquetTableSource(spark, data_dir))
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings from all landed pages and cells."""
    tables = ParquetTableSource(spark, data_dir)
    readings = union_landed_readings(
        tables.raw_pages, tables.series_rows, tables.stations
    )
    return readings.select(*UNIT_KEY, *READING_COLUMNS, "landed_as")


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed cell readings, keeping the first per station name and timestamp."""
    batch = build_cell_batch(ParquetTableSource(spark, data_dir), first_rain=True)
    return keys.first_per_key(batch).select(*UNIT_KEY, *READING_COLUMNS)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed cell readings whose key (station name, timestamp) is not in the history."""
    tables = ParquetTableSource(spark, data_dir)
    batch = build_cell_batch(tables)
    existing_readings = filter_to_station_days(tables.readings, batch)
    return keys.new_rows(batch, existing_readings).select(*UNIT_KEY, *READING_COLUMNS)
