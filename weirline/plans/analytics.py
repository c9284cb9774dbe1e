"""Analytics plans over the readings history and the landed series."""

from pyspark.sql import DataFrame, SparkSession

from weirline.analytics import alignment, coverage, levels, rain, response, sketches
from weirline.analytics.change_points import segment_levels
from weirline.analytics.plausible_range import compute_plausible_ranges
from weirline.analytics.series import compute_daily_summaries
from weirline.analytics.thinning import downsample_levels
from weirline.sources.tables import ParquetTableSource
from weirline.storage.scratch import create_scratch_folder


def align_both_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per station from all runs, keeping level without rain and rain without level."""
    return alignment.pivot_series(ParquetTableSource(spark, data_dir).series_rows)


def align_nearest_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each level reading to the nearest rain reading within five minutes."""
    return alignment.attach_nearest_rain(
        ParquetTableSource(spark, data_dir).series_rows
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first, last, min, max and median level, peak time and rain per station-day."""
    return compute_daily_summaries(ParquetTableSource(spark, data_dir).readings)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's readings relative to its own reporting interval."""
    return coverage.find_gaps(ParquetTableSource(spark, data_dir).readings)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days and hours covered, conflicts and missing rain per station and month."""
    return coverage.compute_monthly_coverage(
        ParquetTableSource(spark, data_dir).readings
    )


def hourly_level_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's level to whole hours, interpolating gaps of up to six hours."""
    return levels.resample_hourly(ParquetTableSource(spark, data_dir).readings)


def stuck_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 12 hours in which a sensor reported a constant value."""
    return levels.find_stuck_levels(ParquetTableSource(spark, data_dir).readings)


def level_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-reading level spikes and compute a replacement value for each."""
    return levels.find_spikes(ParquetTableSource(spark, data_dir).readings)


def rapid_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that differ by more than 0.5 m from the level about a day earlier."""
    return levels.find_rapid_changes(ParquetTableSource(spark, data_dir).readings)


def high_water_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes above each station's 95th percentile level, with their peaks."""
    return levels.find_high_water(ParquetTableSource(spark, data_dir).readings)


def level_plausible_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's level range after removing all outliers."""
    return compute_plausible_ranges(ParquetTableSource(spark, data_dir).readings)


def level_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each station's history at change points (sustained level shifts)."""
    return segment_levels(ParquetTableSource(spark, data_dir).readings)


def thin_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each level series, preserving its shape within a 5 cm tolerance."""
    return downsample_levels(ParquetTableSource(spark, data_dir).readings)


def rain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rain by month, year and all time, per station and network-wide."""
    return rain.roll_up_rain(ParquetTableSource(spark, data_dir).readings)


def rolling_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling one-hour, one-day and three-day rain totals at every reading."""
    return rain.compute_rolling_totals(ParquetTableSource(spark, data_dir).readings)


def wettest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by rainfall for each day."""
    return rain.rank_wettest(ParquetTableSource(spark, data_dir).readings)


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive dry days, with their start and end levels."""
    return rain.find_dry_spells(ParquetTableSource(spark, data_dir).readings)


def antecedent_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily antecedent precipitation index that decays by 10% per day."""
    return rain.compute_wetness_index(ParquetTableSource(spark, data_dir).readings)


def storm_level_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size and lag of the level rise after each storm."""
    return response.measure_storms(ParquetTableSource(spark, data_dir).readings)


def rain_level_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly rain with level change at lags of up to 12 hours."""
    return response.correlate_lags(ParquetTableSource(spark, data_dir).readings)


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each station's level duration curve with a quantile sketch."""
    return sketches.compute_duration_curves(
        ParquetTableSource(spark, data_dir).readings
    )


def approx_distinct_observations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct stations and observations by day, month and overall from daily sketches."""
    daily_sketches = sketches.DailySketches(
        spark, folder or create_scratch_folder(spark, "sketches")
    )
    return daily_sketches.estimates(
        daily_sketches.catch_up(ParquetTableSource(spark, data_dir).path("readings"))
    )
