"""Gap detection and data completeness metrics per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.analytics.series import deduplicate_in_blocks
from weirline.functions.clock import date_of, elapsed, start_of_month
from weirline.functions.numbers import is_finite, valid_rain_or_null
from weirline.operators.partitioning import repartition_by_key
from weirline.operators.timeline import block_window
from weirline.schemas import DATE, STATION_DAY_KEY


def find_gaps(
    readings: DataFrame, min_gap_s: int = 3600, cadence_factor: int = 2
) -> DataFrame:
    """Find gaps longer than both ``min_gap_s`` and ``cadence_factor`` times the station's cadence.

    The cadence is the most frequent interval between readings, the smallest on a tie. Within a
    block, short intervals are pre-aggregated into counts per length, so the size of a station's
    window partition is bounded by its date range rather than by its reporting frequency.
    """
    observed_at = F.col("observed_at")
    gap_s = F.col("gap_s")
    intervals = (
        deduplicate_in_blocks(readings)
        .withColumn("gap_start", F.lag(observed_at).over(block_window()))
        .withColumn("gap_s", elapsed(F.col("gap_start"), observed_at))
        .groupBy(
            "station_name", "block", "gap_s", F.when(gap_s > min_gap_s, observed_at)
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.max("gap_start").alias("gap_start"),
            F.max(observed_at).alias("gap_end"),
        )
    )
    station_window = Window.partitionBy("station_name")
    # A block's first reading has no gap_start. Take it from the preceding row, which ends the previous block.
    gap_start = F.coalesce(
        "gap_start", F.lag("gap_end").over(station_window.orderBy("gap_end"))
    )
    frequency = F.sum("n_steps").over(Window.partitionBy("station_name", "gap_s"))
    return (
        intervals.withColumn("gap_start", gap_start)
        .withColumn("gap_s", elapsed(F.col("gap_start"), F.col("gap_end")))
        .filter(gap_s.isNotNull())
        .withColumn("frequency", frequency)
        .withColumn(
            "cadence_s",
            F.max_by(gap_s, F.struct("frequency", -gap_s)).over(station_window),
        )
        .filter((gap_s > min_gap_s) & (gap_s > cadence_factor * F.col("cadence_s")))
        .select("station_name", "gap_start", "gap_end", "gap_s", "cadence_s")
    )


def compute_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count total and unusable rows, and covered timestamps, days and hours, per station-month."""
    is_usable = is_finite(F.col("level_m"))
    level = F.when(is_usable, F.col("level_m"))
    partitioned = repartition_by_key(
        readings.withColumn(DATE, date_of()), STATION_DAY_KEY
    )
    timestamp_stats = partitioned.groupBy(*STATION_DAY_KEY, "observed_at").agg(
        F.count("*").alias("n_rows"),
        F.count(level).alias("n_usable"),
        (F.min(level) != F.max(level)).alias("conflict"),
        F.count(F.when(is_usable, valid_rain_or_null(F.col("rain_mm")))).alias(
            "n_rain"
        ),
    )
    has_level = F.col("n_usable") > 0
    hour_bit = F.when(
        has_level, F.call_function("shiftleft", F.lit(1), F.hour("observed_at"))
    )
    daily_stats = timestamp_stats.groupBy(STATION_DAY_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_usable")).alias("n_bad_level"),
        F.count_if(has_level).alias("n_times"),
        F.count_if("conflict").alias("n_conflicts"),
        F.count_if(has_level & (F.col("n_rain") == 0)).alias("n_no_rain"),
        F.bool_or(has_level).cast("int").alias("n_days"),
        F.bit_count(F.bit_or(hour_bit.otherwise(0))).alias("n_hours"),
    )
    days_in_month = F.dayofmonth(F.last_day("month_start"))
    return (
        daily_stats.groupBy(
            "station_name", start_of_month("observed_date").alias("month_start")
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in daily_stats.columns
                if name.startswith("n_")
            )
        )
        .withColumn("day_coverage", F.col("n_days") / days_in_month)
    )
