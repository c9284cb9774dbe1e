"""Rainfall totals, rankings, dry spells and the wetness index.

Station-wide windows are only applied to daily rows, so their size is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analytics.series import aggregate_daily_rain, deduplicate_in_blocks
from weirline.functions.clock import HOUR, MICROSECOND, epoch_micros
from weirline.operators.timeline import block_window
from weirline.schemas import STATION_DAY_KEY

WET_DAY_MM = 1.0

# Values this large are error codes stored as rain, not real measurements.
_RAIN_CAP_MM = 1e6
# The wetness index is rescaled after this many days, long before its weights could underflow.
_ERA_DAYS = 256
_NEGLIGIBLE_MM = 1e-6


def rounded_daily_rain(readings: DataFrame, **max_columns: Column) -> DataFrame:
    """Return station-days with non-null rain, rounded to 0.01 mm to remove float32 noise."""
    daily_rain = aggregate_daily_rain(readings, **max_columns).filter(
        F.col("rain_mm").isNotNull()
    )
    return daily_rain.withColumn("rain_mm", F.round("rain_mm", 2))


def roll_up_rain(readings: DataFrame) -> DataFrame:
    """Roll up rain by month, year and all time, per station and network-wide (null station name)."""
    day = F.col("observed_date").cast("string")
    rain = F.col("rain_mm")
    monthly_rain = (
        rounded_daily_rain(readings)
        .groupBy("station_name", F.substring_index(day, "-", 2).alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(rain >= WET_DAY_MM).alias("n_wet_days"),
            F.sum(rain).alias("rain_mm"),
            F.max(rain).alias("max_day_mm"),
        )
    )
    aggregates = [
        F.sum(name).alias(name) for name in ("n_days", "n_wet_days", "rain_mm")
    ]
    aggregates.append(F.max("max_day_mm").alias("max_day_mm"))
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        monthly_rain.withColumn("period_label", F.explode(periods))
        .groupBy("station_name", "period_label")
        .agg(*aggregates)
        .groupingSets(
            [["station_name", "period_label"], ["period_label"]],
            "station_name",
            "period_label",
        )
        .agg(F.count("*").alias("n_stations"), *aggregates)
    )


def compute_rolling_totals(
    readings: DataFrame, hours: Sequence[int] = (1, 24, 72)
) -> DataFrame:
    """Compute trailing rain totals at every reading, for each window length in ``hours``.

    A total is null if all rain in its window is null. It is the difference of two running sums, so
    its cost does not depend on reporting frequency. Out-of-range values are summed separately so
    that they do not cause precision loss in later totals.
    """
    rain = F.col("rain_mm")
    rain_parts = (F.when(rain < _RAIN_CAP_MM, rain), F.when(rain >= _RAIN_CAP_MM, rain))
    running_window = block_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def rolling_total(span_hours: int) -> Column:
        span_us = span_hours * HOUR // MICROSECOND
        lagged_window = block_window().rangeBetween(Window.unboundedPreceding, -span_us)
        in_range_sum, out_of_range_sum = (
            F.zeroifnull(F.sum(part).over(running_window))
            - F.zeroifnull(F.sum(part).over(lagged_window))
            for part in rain_parts
        )
        has_rain_data = F.count(rain).over(running_window) > F.count(rain).over(
            lagged_window
        )
        return F.when(has_rain_data, in_range_sum + out_of_range_sum)

    totals = {f"rain_{span}h_mm": rolling_total(span) for span in hours}
    return (
        deduplicate_in_blocks(readings, margin=max(hours) * HOUR)
        .withColumns(totals)
        .filter("is_own")
        .select("station_name", "observed_at", *totals)
    )


def rank_wettest(readings: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` stations by rainfall and the number of stations with any rain.

    Ties are broken by name. Spark applies the rank limit within each task before the shuffle, so
    a day's partition never has to hold every station.
    """
    wet_days = rounded_daily_rain(readings.filter(F.col("rain_mm") > 0)).filter(
        F.col("rain_mm") > 0
    )
    day_window = Window.partitionBy("observed_date").orderBy(
        F.desc("rain_mm"), "station_name"
    )
    ranked = wet_days.withColumn("rank_no", F.row_number().over(day_window)).filter(
        F.col("rank_no") <= top
    )
    station_counts = wet_days.groupBy("observed_date").agg(
        F.count("*").alias("n_wet_stations")
    )
    return ranked.join(station_counts, "observed_date").select(
        "observed_date", "rank_no", "station_name", "rain_mm", "n_wet_stations"
    )


def find_dry_spells(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive days with under 1 mm of rain, with their first and last level.

    A day with no rain data does not count as dry and ends the spell.
    """
    at_us = epoch_micros(F.col("observed_at"))
    daily_rain = rounded_daily_rain(
        readings,
        opening=F.struct(-at_us, "level_m"),
        closing=F.struct(at_us, "level_m"),
    )
    station_window = Window.partitionBy("station_name").orderBy("observed_date")
    return (
        daily_rain.filter(F.col("rain_mm") < WET_DAY_MM)
        .withColumn(
            "spell", F.unix_date("observed_date") - F.row_number().over(station_window)
        )
        .groupBy("station_name", "spell")
        .agg(
            F.min("observed_date").alias("start_date"),
            F.max("observed_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.min_by("opening.level_m", "observed_date").alias("start_level_m"),
            F.max_by("closing.level_m", "observed_date").alias("end_level_m"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("spell")
    )


def compute_wetness_index(readings: DataFrame, retention: float = 0.9) -> DataFrame:
    """Compute the antecedent precipitation index: cumulative rain, decayed daily by ``retention``.

    Decaying each amount to the end of its era (a period of ``_ERA_DAYS`` days) turns the recurrence
    into a running sum. The final totals of earlier eras are decayed and added to it, so the history
    is never truncated.
    """
    if not 0.1 <= retention <= 1:
        raise ValueError("retention must lie between 0.1 and 1")
    day = F.unix_date("observed_date")
    era_end = F.col("era_end")
    station_window = Window.partitionBy("station_name").orderBy(
        "era_end", "observed_date"
    )
    era_window = Window.partitionBy("station_name", "era_end").orderBy("observed_date")
    decay = F.pow(retention, era_end - day)

    is_last_in_era = F.lead("era_end").over(station_window) > era_end
    era_totals = F.collect_list(
        F.when(F.col("closes_era"), F.struct("era_end", "era_total"))
    )
    carryover = F.aggregate(
        "earlier_eras",
        F.lit(0.0),
        lambda acc, era: acc
        + era["era_total"] * F.pow(retention, day - era["era_end"]),
    )
    wetness = F.col("wetness_mm")
    return (
        aggregate_daily_rain(readings)
        .filter(F.col("rain_mm").isNotNull())
        .withColumn("era_end", F.ceil(day / _ERA_DAYS) * _ERA_DAYS)
        .withColumn("closes_era", is_last_in_era)
        .withColumn("era_total", F.sum(F.col("rain_mm") * decay).over(era_window))
        .withColumn(
            "earlier_eras",
            era_totals.over(station_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            *STATION_DAY_KEY,
            "rain_mm",
            (F.col("era_total") / decay + carryover).alias("wetness_mm"),
        )
        .withColumn(
            "wetness_mm", F.when(wetness < _NEGLIGIBLE_MM, 0.0).otherwise(wetness)
        )
    )
