"""Cleaned, deduplicated views of the reading history, shared by all analytics.

The history has no enforced unique key and contains infinite levels and sentinel rain values. Every
view drops rows without a finite level and deduplicates on station name and timestamp, taking the
maximum level and maximum valid rain. The views differ in their output partitioning, so that the
next step can reuse the deduplication shuffle. If the skew check detects a hot key, they aggregate
first instead, which costs an extra shuffle but combines duplicates map-side.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.clock import date_of, epoch_micros
from weirline.functions.numbers import is_finite, valid_rain_or_null, array_median
from weirline.operators.partitioning import (
    repartition_by_row_count,
    has_hot_key,
    estimate_skew,
    task_count,
)
from weirline.operators.timeline import BLOCK_KEY, assign_time_blocks, peak
from weirline.schemas import READING_KEY, STATION_DAY_KEY
from weirline.storage.scratch import materialize_bucketed

# Grouping keys for the output of deduplicate_by_day. The leading hash makes sorting much cheaper.
DAY_KEYS = ["day_hash", *STATION_DAY_KEY]
_STORED_LEVEL_COLUMNS = [*BLOCK_KEY, "observed_at", "level_m", "n_merged", "at_us"]


def filter_usable_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a finite level and set invalid rain to null. Does not deduplicate."""
    finite_readings = readings.filter(is_finite(F.col("level_m")))
    return finite_readings.withColumn("rain_mm", valid_rain_or_null(F.col("rain_mm")))


def merge_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate on station name and timestamp; ``n_merged`` counts the source rows."""
    passthrough = {
        name: F.any_value(name) for name in readings.drop(*READING_KEY).columns
    }
    aggregates = (
        expr.alias(name) for name, expr in (passthrough | _merge_aggregates()).items()
    )
    return filter_usable_readings(readings).groupBy(READING_KEY).agg(*aggregates)


def deduplicate_by_day(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and prepare them for grouping by ``DAY_KEYS``."""
    day_columns = {
        "observed_date": date_of(),
        "day_hash": F.xxhash64("station_name", date_of()),
    }
    is_skewed, n_rows = estimate_skew(readings.withColumns(day_columns), ["day_hash"])
    if is_skewed:
        return merge_duplicate_readings(readings).withColumns(day_columns)
    partitioned = repartition_by_row_count(
        filter_usable_readings(readings).withColumns(day_columns), DAY_KEYS, n_rows
    )
    return deduplicate_sorted(partitioned, DAY_KEYS, "observed_at")


def deduplicate_in_blocks(
    readings: DataFrame, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Deduplicate readings into time blocks, each with copies of the preceding ``margin`` of rows.

    The output of :func:`materialize_levels` is already deduplicated and split into blocks, so it is
    returned unchanged unless a margin is requested.
    """
    if readings.columns == _STORED_LEVEL_COLUMNS and not margin:
        return readings
    is_skewed, n_rows = estimate_skew(assign_time_blocks(readings), ["block"])
    if is_skewed:
        return repartition_by_row_count(
            assign_time_blocks(merge_duplicate_readings(readings), margin),
            BLOCK_KEY,
            n_rows,
        )
    blocks = repartition_by_row_count(
        assign_time_blocks(filter_usable_readings(readings), margin), BLOCK_KEY, n_rows
    )
    return deduplicate_sorted(blocks, BLOCK_KEY, "at_us")


def materialize_levels(readings: DataFrame) -> DataFrame:
    """Materialize deduplicated levels, bucketed by block so downstream steps share one shuffle."""
    n_buckets = task_count(readings.sparkSession, readings.count())
    if has_hot_key(assign_time_blocks(readings), ["block"]):
        deduplicated = assign_time_blocks(
            merge_duplicate_readings(readings)
        ).repartition(n_buckets, "block")
    else:
        blocks = assign_time_blocks(filter_usable_readings(readings)).drop("at_us")
        deduplicated = deduplicate_sorted(
            blocks.repartition(n_buckets, "block"), BLOCK_KEY, "observed_at"
        )
    bucketed = materialize_bucketed(
        deduplicated.select(_STORED_LEVEL_COLUMNS[:-1]), "block", "levels", n_buckets
    )
    return bucketed.withColumn("at_us", epoch_micros(F.col("observed_at")))


def deduplicate_sorted(
    usable_readings: DataFrame, partition_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Merge duplicates using a window ordered by time. ``partition_cols`` must have no hot keys."""
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    same_time_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    columns = {
        name: aggregate.over(same_time_window)
        for name, aggregate in _merge_aggregates().items()
    }
    is_duplicate = F.col(time_col).eqNullSafe(F.lag(time_col).over(window))
    return (
        usable_readings.withColumns({**columns, "repeat": is_duplicate})
        .filter("NOT repeat")
        .drop("repeat")
    )


def get_wet_readings(readings: DataFrame) -> DataFrame:
    """Return the station name, timestamp and rain of deduplicated readings with positive rain."""
    wet_readings = readings.filter(valid_rain_or_null(F.col("rain_mm")) > 0)
    return merge_duplicate_readings(wet_readings).select(*READING_KEY, "rain_mm")


def aggregate_daily_rain(readings: DataFrame, **max_columns: Column) -> DataFrame:
    """Compute total ``rain_mm`` and the maximum of each of ``max_columns`` per station-day.

    The total is null for days with no valid rain value. Only wet readings need deduplicating by
    timestamp. The rest are aggregated to one row per day before the shuffle, which makes this much
    cheaper than :func:`compute_daily_summaries`.
    """
    wet_at = F.when(F.col("rain_mm") > 0, F.col("observed_at"))
    return (
        filter_usable_readings(readings)
        .groupBy("station_name", date_of().alias("observed_date"), wet_at)
        .agg(
            F.max("rain_mm").alias("rain_mm"),
            *(F.max(expr).alias(name) for name, expr in max_columns.items()),
        )
        .groupBy(STATION_DAY_KEY)
        .agg(
            F.sum("rain_mm").alias("rain_mm"),
            *(F.max(name).alias(name) for name in max_columns),
        )
    )


def compute_daily_summaries(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute each station-day's first, last, min, max and median level, peak time and total rain.

    Pass additional aggregates as keyword arguments. Spark prunes any that are not selected.
    """
    level = F.col("level_m")
    observed_at = F.col("observed_at")
    return (
        deduplicate_by_day(readings)
        .groupBy(DAY_KEYS)
        .agg(
            F.count("*").alias("n_readings"),
            F.min_by(level, observed_at).alias("first_level_m"),
            F.max_by(level, observed_at).alias("last_level_m"),
            F.min(level).alias("min_level_m"),
            F.max(level).alias("max_level_m"),
            F.min(peak(level, observed_at))["observed_at"].alias("max_at"),
            array_median(F.collect_list(level)).alias("median_level_m"),
            F.sum("rain_mm").alias("rain_mm"),
            F.count("rain_mm").alias("n_rain"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("day_hash")
    )


def _merge_aggregates() -> dict[str, Column]:
    return {
        "level_m": F.max("level_m"),
        "rain_mm": F.max("rain_mm"),
        "n_merged": F.count("*"),
    }
