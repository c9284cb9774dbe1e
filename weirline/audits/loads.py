"""Compare a batch of readings with the stored history, without writing anything."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analytics.plausible_range import compute_plausible_ranges
from weirline.analytics.series import merge_duplicate_readings
from weirline.functions.clock import date_of
from weirline.functions.numbers import differs
from weirline.operators.keys import first_per_key, latest_source_readings, new_rows
from weirline.operators.pruning import filter_to_station_days
from weirline.schemas import READING_KEY, UNIT_KEY
from weirline.storage.scratch import materialize


def preview_load(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the readings per unit that are already stored, new, or duplicates within the batch."""
    stored_keys = filter_to_station_days(stored, batch).select(READING_KEY).distinct()
    flagged_batch = batch.join(
        stored_keys.withColumn("stored", F.lit(True)), READING_KEY, "left"
    )
    batch_counts = flagged_batch.groupBy(UNIT_KEY).agg(
        F.count("*").alias("n_offered"), F.count("stored").alias("n_stored")
    )
    insert_counts = (
        new_rows(first_per_key(batch), stored_keys)
        .groupBy(UNIT_KEY)
        .agg(F.count("*").alias("n_new"))
    )
    n_duplicates = F.col("n_offered") - F.col("n_stored") - F.col("n_new")
    return (
        batch_counts.join(insert_counts, UNIT_KEY, "left")
        .fillna({"n_new": 0})
        .withColumn("n_repeated", n_duplicates)
    )


def find_implausible_levels(
    batch: DataFrame, stored: DataFrame, margin_m: float = 1.0
) -> DataFrame:
    """Find levels in the batch more than ``margin_m`` outside their station's plausible range.

    Most are sentinel values or misparsed decimal commas. Stations without history are skipped.
    """
    ranges = compute_plausible_ranges(stored).select("station_name", "low_m", "high_m")
    is_plausible = F.col("level_m").between(
        F.col("low_m") - margin_m, F.col("high_m") + margin_m
    )
    return (
        batch.join(materialize(ranges, "ranges"), "station_name")
        .filter(~is_plausible)
        .select(*UNIT_KEY, "station_name", "observed_at", "level_m", "low_m", "high_m")
    )


def reconcile(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the latest source values that are missing or differ in the history, per station-day."""
    level, rain = F.col("level_m"), F.col("rain_mm")
    stored_level = F.col("stored_level")
    stored_rain = F.col("stored_rain")
    merged_history = merge_duplicate_readings(
        filter_to_station_days(stored, batch)
    ).select(*READING_KEY, level.alias("stored_level"), rain.alias("stored_rain"))
    is_rain_missing = stored_level.isNotNull() & stored_rain.isNull() & rain.isNotNull()
    return (
        latest_source_readings(batch)
        .join(merged_history, READING_KEY, "left")
        .groupBy("station_name", date_of().alias("observed_date"))
        .agg(
            F.count("*").alias("n_source"),
            F.count_if(stored_level.isNull()).alias("n_absent"),
            F.count_if(differs(level, stored_level)).alias("n_level_differs"),
            F.count_if(differs(rain, stored_rain)).alias("n_rain_differs"),
            F.count_if(is_rain_missing).alias("n_rain_unstored"),
        )
    )
