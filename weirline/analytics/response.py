"""Measure how the water level responds to rain."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.analytics.series import (
    deduplicate_in_blocks,
    filter_usable_readings,
    get_wet_readings,
)
from weirline.functions.clock import (
    HOUR,
    date_of,
    interval,
    time_bucket,
    time_bucket_from_micros,
)
from weirline.functions.numbers import quantize
from weirline.operators.timeline import assign_group_ids, peak
from weirline.schemas import STATION_DAY_KEY
from weirline.storage.scratch import materialize

# Wet readings at most this far apart belong to the same rain event.
EVENT_GAP = 6 * HOUR


def aggregate_rain_bursts(wet_readings: DataFrame) -> DataFrame:
    """Pre-aggregate wet readings into six-hour buckets, each of which belongs to a single event.

    ``wet_readings`` must have ``n_wet``, ``rain_mm`` and ``max_rain_mm`` columns holding each
    reading's contribution to its event.
    """
    bucket = time_bucket(F.col("observed_at"), EVENT_GAP).alias("event")
    spans = wet_readings.withColumns(
        {"start_at": F.col("observed_at"), "end_at": F.col("observed_at")}
    )
    return aggregate_events(spans.select("*", bucket))


def assign_event_ids(spans: DataFrame) -> DataFrame:
    """Sessionize spans of wet readings, assigning each an ``event`` ID. Spans may overlap.

    A station has at most four bursts or events a day, so the number of days bounds the window size.
    """
    station_window = Window.partitionBy("station_name").orderBy("start_at", "end_at")
    prev_max_end = F.max("end_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_event = F.col("start_at") <= prev_max_end + interval(EVENT_GAP)
    return assign_group_ids(spans, station_window, is_same_event, "event")


def aggregate_events(spans: DataFrame) -> DataFrame:
    """Aggregate spans into one row per station and ``event``."""
    return (
        spans.groupBy("station_name", "event")
        .agg(
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("n_wet").alias("n_wet"),
            F.sum("rain_mm").alias("rain_mm"),
            F.max("max_rain_mm").alias("max_rain_mm"),
        )
        .drop("event")
    )


def find_rain_events(readings: DataFrame) -> DataFrame:
    """Group wet readings into rain events, starting a new event after a gap of over six hours."""
    wet_readings = get_wet_readings(readings).withColumns(
        {"n_wet": F.lit(1), "max_rain_mm": F.col("rain_mm")}
    )
    return aggregate_events(assign_event_ids(aggregate_rain_bursts(wet_readings)))


def measure_storms(
    readings: DataFrame,
    min_rain_mm: float = 10.0,
    base_lookback: timedelta = 6 * HOUR,
    peak_lookahead: timedelta = 24 * HOUR,
) -> DataFrame:
    """Return the level just before each large rain event and the peak up to ``peak_lookahead`` after.

    Storms are joined to readings on station and date. Storms are more than six hours apart, which
    limits the join fan-out to a dozen rows per reading.
    """
    storms = (
        find_rain_events(readings)
        .select(
            "station_name", "start_at", "end_at", F.round("rain_mm", 2).alias("rain_mm")
        )
        .filter(F.col("rain_mm") >= min_rain_mm)
    )
    storm_days = (
        storms.withColumn("from_at", F.col("start_at") - interval(base_lookback))
        .withColumn("until_at", F.col("end_at") + interval(peak_lookahead))
        .withColumn(
            "observed_date",
            F.explode(F.sequence(date_of("from_at"), date_of("until_at"))),
        )
    )
    observed_at = F.col("observed_at")
    level = F.col("level_m")
    levels = (
        filter_usable_readings(readings)
        .drop("rain_mm")
        .withColumn("observed_date", date_of())
    )
    is_before_storm = observed_at < F.col("start_at")
    peak_reading = F.min(F.when(~is_before_storm, peak(level, observed_at)))
    return (
        levels.join(materialize(storm_days, "storms"), STATION_DAY_KEY)
        .filter(observed_at.between(F.col("from_at"), F.col("until_at")))
        .groupBy(storms.columns)
        .agg(
            F.max(F.when(is_before_storm, F.struct(observed_at, level)))[
                "level_m"
            ].alias("base_level_m"),
            peak_reading["level_m"].alias("peak_level_m"),
            peak_reading["observed_at"].alias("peak_at"),
        )
        .withColumn("rise_m", F.col("peak_level_m") - F.col("base_level_m"))
    )


def correlate_lags(
    readings: DataFrame,
    max_lag_hours: int = 12,
    min_pairs: int = 48,
    max_change_m: float = 1.0,
) -> DataFrame:
    """Cross-correlate hourly rain with the later change in level, per station and lag.

    An hourly change of more than ``max_change_m`` is treated as a sensor fault and excluded.
    """
    hourly = (
        deduplicate_in_blocks(readings, margin=(max_lag_hours + 1) * HOUR)
        .groupBy(
            "block",
            "station_name",
            time_bucket_from_micros(F.col("at_us"), HOUR).alias("hour"),
        )
        .agg(
            F.sum("rain_mm").alias("rain"),
            F.max_by("level_m", "at_us").alias("level"),
            F.bool_or("is_own").alias("is_own"),
        )
    )
    window = Window.partitionBy("block", "station_name").orderBy("hour")
    rain = F.col("rain")
    change = F.col("change")
    hour = F.col("hour")
    level_diff = F.when(
        F.lag(hour).over(window) == hour - 1,
        F.col("level") - F.lag("level").over(window),
    )
    lags = range(max_lag_hours + 1)
    pairs = (
        hourly.withColumn("rain", quantize(rain, 0.01))
        .withColumn("change", level_diff)
        .withColumns(
            {f"rain_{n}": F.max(rain).over(window.rangeBetween(-n, -n)) for n in lags}
        )
        .withColumn("change", quantize(change, 0.001))
        .filter(F.col("is_own") & (F.abs(change) <= round(max_change_m / 0.001)))
    )
    # Aggregate all lags as columns in one pass, which is far cheaper than a row per pair and lag.
    correlations = F.array([_pearson(F.col(f"rain_{n}"), change) for n in lags])
    return (
        pairs.groupBy("station_name")
        .agg(correlations.alias("by_lag"))
        .select("station_name", F.posexplode("by_lag").alias("lag_hours", "fit"))
        .select("station_name", "lag_hours", "fit.*")
        .filter(F.col("n_pairs") >= min_pairs)
    )


def _pearson(x: Column, y: Column) -> Column:
    """Return a struct of ``n_pairs`` and Pearson ``correlation`` over rows with non-null ``x``.

    Both inputs hold whole numbers, so the sums are exact and a constant input has zero variance.
    """
    y = F.when(x.isNotNull(), y)

    def scaled_covariance(a: Column, b: Column) -> Column:
        return F.count(x) * F.sum(a * b) - F.sum(a) * F.sum(b)

    correlation = F.try_divide(
        scaled_covariance(x, y),
        F.sqrt(scaled_covariance(x, x) * scaled_covariance(y, y)),
    )
    return F.struct(F.count(x).alias("n_pairs"), correlation.alias("correlation"))
