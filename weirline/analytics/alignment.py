"""Join level and rain on parsed timestamps across all runs, recovering rows the load join drops."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.clock import HOUR, MICROSECOND
from weirline.operators.cleaning import valid_rows
from weirline.operators.timeline import block_window, assign_time_blocks
from weirline.schemas import LEVEL, METRICS, RAIN


def pivot_series(df: DataFrame) -> DataFrame:
    """Pivot to one row per station and timestamp with the latest level and rain, where present."""

    def latest_record(metric: str) -> Column:
        candidate = F.struct("run_id", F.bitwise_not("row_no"), "measure")
        return F.max(F.when(F.col("metric") == metric, candidate))

    return (
        valid_rows(df.filter(F.col("metric").isin(*METRICS)))
        .groupBy("station_id", "observed_at")
        .agg(
            latest_record(LEVEL)["measure"].alias("level_m"),
            latest_record(LEVEL)["run_id"].alias("level_run_id"),
            latest_record(RAIN)["measure"].alias("rain_mm"),
            latest_record(RAIN)["run_id"].alias("rain_run_id"),
        )
    )


def attach_nearest_rain(
    df: DataFrame, tolerance: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Match rain to the nearest level reading within ``tolerance``, allowing for clock skew.

    Each rain reading matches at most one level, the earlier on a tie. Negative rain is ignored.
    """
    # Rain that may match a level in this block must also be compared with the level on its other side.
    margin = 2 * tolerance + MICROSECOND
    series = assign_time_blocks(
        pivot_series(df), margin, margin, length=6 * HOUR, station="station_id"
    )
    window = block_window("station_id")
    at_us = F.col("at_us")
    earlier_us = F.col("earlier_us")
    later_us = F.col("later_us")
    has_level = F.col("level_m").isNotNull()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearest_us = F.when(later_us - at_us < at_us - earlier_us, later_us).otherwise(
        F.coalesce(earlier_us, later_us)
    )
    rain = F.when(F.col("rain_mm") >= 0, F.col("rain_mm"))
    return (
        series.withColumn("level_us", F.when(has_level, at_us))
        .withColumns(
            {
                "earlier_us": F.max("level_us").over(running_window),
                "later_us": F.expr("lead(level_us) IGNORE NULLS").over(window),
            }
        )
        .filter(F.abs(nearest_us - at_us) <= tolerance // MICROSECOND)
        .groupBy("station_id", "block", nearest_us.alias("at_us"))
        .agg(
            F.max(F.when(has_level, F.col("observed_at"))).alias("observed_at"),
            F.max("level_m").alias("level_m"),
            F.count(rain).alias("n_rain"),
            F.sum(rain).alias("rain_mm"),
            F.bool_or(has_level & F.col("is_own")).alias("is_own"),
        )
        .filter("is_own")
        .drop("block", "at_us", "is_own")
    )
