"""Resample water levels and detect high-water episodes, rapid changes and sensor faults."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analytics.series import (
    deduplicate_in_blocks,
    merge_duplicate_readings,
    filter_usable_readings,
)
from weirline.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    interval,
    time_bucket,
    time_bucket_from_micros,
    time_bucket_start,
)
from weirline.operators.ranks import exact_percentile
from weirline.operators.timeline import (
    block_window,
    assign_time_blocks,
    with_neighbouring_levels,
    find_segments,
)
from weirline.storage.scratch import materialize

_LEVEL_COLUMNS = ["station_name", "observed_at", "level_m"]


def resample_hourly(readings: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Resample levels to whole hours, interpolating linearly across gaps of up to ``max_gap``."""
    at_us, level = F.col("at_us"), F.col("level_m")
    prev_us = F.col("before_us")
    prev_level = F.col("before_m")
    # Each reading emits the whole hours since the previous one. If there is none within max_gap,
    # it covers only its own timestamp.
    since_us = F.when(at_us - prev_us <= max_gap // MICROSECOND, prev_us).otherwise(
        at_us - 1
    )
    first_hour = time_bucket_from_micros(since_us, HOUR) + 1
    last_hour = time_bucket_from_micros(at_us, HOUR)

    hour_us = F.col("hour") * (HOUR // MICROSECOND)
    is_interpolated = hour_us != at_us
    interpolated_level = prev_level + (level - prev_level) * (
        (hour_us - prev_us) / (at_us - prev_us)
    )
    window = block_window()
    return (
        deduplicate_in_blocks(readings, margin=max_gap + MICROSECOND)
        .withColumns(
            {
                "before_us": F.lag(at_us).over(window),
                "before_m": F.lag(level).over(window),
            }
        )
        .filter(F.col("is_own") & (first_hour <= last_hour))
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(
            "station_name",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_at"),
            F.when(is_interpolated, interpolated_level)
            .otherwise(level)
            .alias("level_m"),
            is_interpolated.alias("interpolated"),
        )
    )


def find_stuck_levels(
    readings: DataFrame, min_readings: int = 6, min_duration: timedelta = 12 * HOUR
) -> DataFrame:
    """Find long periods in which a sensor reported exactly the same level."""
    meets_min_duration = F.col("end_at") - F.col("start_at") >= interval(min_duration)
    return (
        find_segments(deduplicate_in_blocks(readings), F.col("level_m"))
        .filter((F.col("n_readings") >= min_readings) & meets_min_duration)
        .select(
            "station_name",
            "start_at",
            "end_at",
            F.col("label").alias("level_m"),
            "n_readings",
        )
    )


def find_spikes(
    readings: DataFrame,
    reach: int = 3,
    min_jump_m: float = 0.3,
    mad_factor: float = 6.0,
) -> DataFrame:
    """Detect spikes with a Hampel filter over ``reach`` readings on each side.

    A reading is flagged when its distance from the window median exceeds both ``min_jump_m`` and
    ``mad_factor`` times the window's median absolute deviation (MAD). ``median_m`` can be used as a
    replacement value. Readings at either end of a series lack a full window and are never flagged.
    """

    def deviates_from_median(window_levels: list[Column]) -> Column:
        """Check for a jump of over ``min_jump_m`` from the median, without computing the median.

        The median is that far below or above the centre reading if most of the levels are.
        """
        n_below, n_above = (
            sum(
                (sign * (window_levels[reach] - level) > min_jump_m).cast("int")
                for level in window_levels
            )
            for sign in (1, -1)
        )
        return (n_below > reach) | (n_above > reach)

    window_levels = F.col("around")
    median = F.col("median_m")
    deviations = F.array(
        [F.abs(window_levels[i] - median) for i in range(2 * reach + 1)]
    )
    return (
        with_neighbouring_levels(
            deduplicate_in_blocks(readings), reach, deviates_from_median
        )
        .withColumn("median_m", F.sort_array(window_levels)[reach])
        .withColumn("spread_m", F.sort_array(deviations)[reach])
        .filter(F.abs(F.col("level_m") - median) > mad_factor * F.col("spread_m"))
        .select(*_LEVEL_COLUMNS, "median_m", "spread_m")
    )


def find_rapid_changes(
    readings: DataFrame,
    min_change_m: float = 0.5,
    min_age: timedelta = 24 * HOUR,
    max_age: timedelta = 30 * HOUR,
) -> DataFrame:
    """Find readings that differ from their baseline by more than ``min_change_m``.

    The baseline is the latest reading taken between ``min_age`` and ``max_age`` earlier.
    """
    # An expanding frame is updated incrementally, whereas a sliding frame is rescanned for every row.
    baseline_window = block_window().rangeBetween(
        Window.unboundedPreceding, -(min_age // MICROSECOND)
    )
    change = F.col("level_m") - F.col("earlier_level_m")
    return (
        deduplicate_in_blocks(readings, margin=max_age)
        .withColumns(
            {
                "earlier_at": F.last("observed_at").over(baseline_window),
                "earlier_level_m": F.last("level_m").over(baseline_window),
            }
        )
        .filter((F.abs(change) > min_change_m - 0.001) & F.col("is_own"))
        .filter(F.col("observed_at") - F.col("earlier_at") <= interval(max_age))
        .withColumn("change_m", F.round(change, 3))
        .filter(F.abs("change_m") > min_change_m)
        .select(*_LEVEL_COLUMNS, "earlier_at", "earlier_level_m", "change_m")
    )


def find_high_water(
    readings: DataFrame, percent: int = 95, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Find episodes of two or more consecutive readings above the station's exact percentile."""
    percentiles = exact_percentile(
        deduplicate_in_blocks(readings), ["station_name"], "level_m", percent
    )
    # Drop days that never exceed the threshold before the shuffle. Each leaves a gap that ends an episode.
    readings_with_day = filter_usable_readings(readings).withColumn(
        "day", time_bucket(F.col("observed_at"), max(DAY, max_gap))
    )
    high_days = (
        readings_with_day.groupBy("station_name", "day")
        .agg(F.max("level_m").alias("highest_m"))
        .join(percentiles, "station_name")
        .filter(F.col("highest_m") > F.col("lower"))
        .select("station_name", "day", F.col("lower").alias("threshold_m"))
    )
    high_day_readings = readings_with_day.join(
        materialize(high_days, "high-days"), ["station_name", "day"]
    )
    levels = assign_time_blocks(merge_duplicate_readings(high_day_readings))
    exceeded_threshold = F.when(
        F.col("level_m") > F.col("threshold_m"), F.col("threshold_m")
    )
    return find_segments(levels, exceeded_threshold, max_gap).select(
        "station_name",
        "start_at",
        "end_at",
        "n_readings",
        F.col("label").alias("threshold_m"),
        F.col("peak.level_m").alias("peak_level_m"),
        F.col("peak.observed_at").alias("peak_at"),
    )
