"""Models of the day-to-day relationship between a station's water level and rainfall.

Features use windows over a station's daily rows, so partition size is bounded by the date range.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.analytics.series import compute_daily_summaries
from weirline.functions.numbers import clamp
from weirline.models.linear import fit_linear
from weirline.schemas import STATION_DAY_KEY
from weirline.storage.scratch import materialize

# A larger change within a day or two indicates a fault or a relocated gauge, not a real change.
_MAX_LEVEL_CHANGE_M = 1.5
_MAX_DAILY_RAIN_MM = 500.0


def fit_rain_response(readings: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit a per-station least-squares regression of daily level change on trailing two-day rain."""
    rain = F.col("rain_mm")
    level = F.col("median_level_m")
    samples = compute_daily_summaries(readings).select(
        "station_name",
        F.round(rain + _adjacent_day_value("rain_mm", -1), 2).alias("x"),
        F.round(level - _adjacent_day_value("median_level_m", -1), 4).alias("y"),
    )
    covariance = F.covar_pop("x", "y")
    slope = F.try_divide(covariance, F.var_pop("x"))
    r_squared = F.try_divide(slope * covariance, F.var_pop("y"))
    return (
        samples.filter(F.col("x").isNotNull())
        .groupBy("station_name")
        .agg(
            F.count("*").alias("n_samples"),
            slope.alias("slope_m_per_mm"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept_m"),
            F.when(F.min("y") < F.max("y"), r_squared).alias("r_squared"),
            (F.min("x") < F.max("x")).alias("rain_varies"),
        )
        .filter((F.col("n_samples") >= min_samples) & F.col("rain_varies"))
        .drop("rain_varies")
    )


def forecast_levels(readings: DataFrame, test_from: date) -> DataFrame:
    """Train on days before ``test_from`` and forecast the next-day median level for the rest.

    All stations share one model, because it uses only level changes and rain. The strongest
    predictor is the gap between a day's closing and median levels, relative to the gap expected
    from the station's daily cycle.
    """
    median = F.col("median_level_m")
    closing = F.col("last_level_m")
    closing_offset = F.zeroifnull(_null_if_implausible(closing - median))
    late_rain = F.sum(F.col("rain_mm") * F.hour("observed_at") / 24)
    features = {
        "closing_lead": closing_offset,
        "usual_lead": F.avg(closing_offset).over(_daily_window().rowsBetween(-13, 0)),
        "median_move": F.zeroifnull(
            _null_if_implausible(median - _adjacent_day_value("median_level_m", -1))
        ),
        "closing_move": F.zeroifnull(
            _null_if_implausible(closing - _adjacent_day_value("last_level_m", -1))
        ),
        "rain": F.zeroifnull(clamp(F.col("rain_mm"), _MAX_DAILY_RAIN_MM)),
        "late_rain": F.zeroifnull(clamp(F.col("late_rain_mm"), _MAX_DAILY_RAIN_MM)),
    }
    samples = compute_daily_summaries(readings, late_rain_mm=late_rain).select(
        "station_name",
        F.date_add("observed_date", 1).alias("observed_date"),
        _adjacent_day_value("median_level_m", 1).alias("actual_m"),
        median.alias("previous_m"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    samples = materialize(
        samples.filter(F.col("actual_m").isNotNull()), "forecast-samples"
    )

    change = F.col("actual_m") - F.col("previous_m")
    train_df = samples.filter(
        (F.col("observed_date") < test_from) & (F.abs(change) < 1)
    )
    initial_prediction = fit_linear(train_df, list(features), change)
    # Weight by inverse residuals so that the second fit approximates least absolute deviations.
    weight = 1 / F.greatest(F.abs(change - initial_prediction), F.lit(0.02))
    forecast = F.col("previous_m") + F.round(
        fit_linear(train_df, list(features), change, weight), 6
    )
    return samples.filter(F.col("observed_date") >= test_from).select(
        *STATION_DAY_KEY, "actual_m", "previous_m", forecast.alias("forecast_m")
    )


def estimate_missing_rain(readings: DataFrame, test_from: date) -> DataFrame:
    """Estimate rain from level changes, for days with missing rain and from ``test_from`` on.

    Level changes are normalised per station, so all stations share one model, including those
    without a rain gauge. Rain from ``test_from`` on is excluded from training.
    """
    median = F.col("median_level_m")
    closing = F.col("last_level_m")
    prev_median, next_median = (
        _adjacent_day_value("median_level_m", days) for days in (-1, 1)
    )
    prev_closing, next_closing = (
        _adjacent_day_value("last_level_m", days) for days in (-1, 1)
    )
    level_changes = {
        "into_day": median - prev_median,
        "out_of_day": next_median - median,
        "within_day": closing - F.col("first_level_m"),
        "evening_before": prev_closing - prev_median,
        "morning": median - prev_closing,
        "evening": closing - median,
        "morning_after": next_median - closing,
        "evening_after": next_closing - next_median,
    }
    station_window = Window.partitionBy("station_name")
    mean_abs_change = F.greatest(
        F.avg(clamp(F.abs("into_day"), 0.5)).over(station_window), F.lit(0.005)
    )
    features = {}
    for name in level_changes:
        normalised = (F.col(name) - F.avg(name).over(station_window)) / mean_abs_change
        features[f"{name}_move"] = F.asinh(F.zeroifnull(clamp(normalised, 10.0)) / 2)
        features[f"{name}_rise"] = F.greatest(features[f"{name}_move"], F.lit(0.0))
    samples = materialize(
        compute_daily_summaries(readings)
        .withColumns(
            {
                name: _null_if_implausible(change)
                for name, change in level_changes.items()
            }
        )
        .withColumns(features)
        .select(*STATION_DAY_KEY, F.col("rain_mm").alias("actual_mm"), *features),
        "rain-samples",
    )

    is_training = (F.col("observed_date") < test_from) & F.col("actual_mm").isNotNull()
    label = clamp(F.col("actual_mm"), _MAX_DAILY_RAIN_MM)
    estimate = F.greatest(
        fit_linear(samples.filter(is_training), list(features), label), F.lit(0.0)
    )
    return samples.filter(~is_training).select(
        *STATION_DAY_KEY, "actual_mm", estimate.alias("estimate_mm")
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("station_name").orderBy("observed_date")


def _adjacent_day_value(column: str, days: int) -> Column:
    """Return the value on the previous (-1) or next (1) day, or null if it has no readings."""
    day, value = (
        F.lead(name, days).over(_daily_window()) for name in ("observed_date", column)
    )
    return F.when(day == F.date_add("observed_date", days), value)


def _null_if_implausible(change: Column) -> Column:
    return F.when(F.abs(change) <= _MAX_LEVEL_CHANGE_M, change)
