"""Diagnose and recover data that the load rejects or misparses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.cells import matches_timestamp_format
from weirline.operators.cleaning import valid_rows, with_validation_status
from weirline.operators.pairing import PAIR_KEY
from weirline.operators.partitioning import broadcast_if_small, repartition_by_key
from weirline.operators.readings import readings_from_cells
from weirline.schemas import (
    CELL_COLUMNS,
    LEVEL,
    METRICS,
    PAGE_KEY,
    RAIN,
    SERIES_ROWS,
    UNIT_KEY,
)
from weirline.storage.scratch import materialize, scratch_scope
from weirline.storage.tables import KeyedTable


def quarantine(rows: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Upsert :func:`find_rejected_rows` output into a table keyed by row; return the full table."""
    table = KeyedTable(
        rows.sparkSession, path, f"{SERIES_ROWS}, reason string", [*PAGE_KEY, "row_no"]
    )
    with scratch_scope():
        table.upsert(find_rejected_rows(rows, stations))
    return table.current()


def find_rejected_rows(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Return landed rows that contribute to no reading, with the first applicable ``reason``."""
    metric = F.col("metric")
    validation_status = F.col("verdict")
    pairable_rows = with_validation_status(rows).filter(
        metric.isin(*METRICS) & validation_status.isin("ok", "bad_number")
    )
    raw_keys = rows.filter(matches_timestamp_format(F.col("ts_text"))).select(PAIR_KEY)
    # Keep only keys with unmatched rain or an invalid number, so the joins below have a small side.
    invalid_keys = materialize(
        repartition_by_key(pairable_rows, PAIR_KEY, like=raw_keys)
        .groupBy(PAIR_KEY)
        .agg(
            F.bool_and(metric == RAIN).alias("unmatched"),
            F.bool_or(F.col("measure").isNull()).alias("has_bad_number"),
        )
        .filter(F.col("unmatched") | F.col("has_bad_number")),
        "troubled-times",
    )
    failed_units = invalid_keys.filter(~F.col("unmatched")).select(
        *UNIT_KEY, F.lit(True).alias("failed")
    )
    reason = (
        F.when(F.col("station_order").isNull() | ~metric.isin(*METRICS), "unplanned")
        .when(validation_status.isin("incomplete", "bad_time"), validation_status)
        .when(F.col("unmatched"), "unmatched_rain")
        .when(validation_status == "bad_number", validation_status)
        .when(F.col("failed"), "unit_failed")
    )
    # Deduplicate first so that duplicates cannot skew the joins. The first join reuses this shuffle.
    return (
        with_validation_status(repartition_by_key(rows, PAIR_KEY).distinct())
        .join(invalid_keys.filter("unmatched"), PAIR_KEY, "left")
        .join(broadcast_if_small(stations), "station_id", "left")
        .join(
            broadcast_if_small(materialize(failed_units.distinct(), "failed-units")),
            UNIT_KEY,
            "left",
        )
        .select(*PAGE_KEY, "row_no", *CELL_COLUMNS, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def measure_unmatched_rain(rows: DataFrame) -> DataFrame:
    """Aggregate, per station, the rain that matches no level on raw timestamp text in any run.

    ``n_spelling`` counts the unmatched observations that a join on parsed timestamps would match.
    """
    is_level = F.col("metric") == LEVEL
    is_rain = (F.col("metric") == RAIN) & (F.col("measure") >= 0)
    rain_row_no = F.when(is_rain, F.col("row_no"))
    has_rain = F.col("amount").isNotNull()
    raw_keys = rows.filter(matches_timestamp_format(F.col("ts_text"))).select(
        "station_id", "ts_text"
    )
    observations = (
        repartition_by_key(
            valid_rows(rows), ["station_id", "observed_at"], like=raw_keys
        )
        .groupBy("station_id", "observed_at", "run_id", "ts_text")
        .agg(
            F.bool_or(is_level).alias("has_level"),
            F.min(rain_row_no).alias("row_no"),
            F.min_by("measure", rain_row_no).alias("amount"),
        )
        .groupBy("station_id", "observed_at", "run_id")
        .agg(
            F.bool_or(has_rain & F.col("has_level")).alias("by_text"),
            (F.bool_or(has_rain) & F.bool_or("has_level")).alias("by_time"),
            F.min_by("amount", "row_no").alias("amount"),
        )
        .filter(has_rain)
        .groupBy("station_id", "observed_at")
        .agg(
            F.bool_or("by_text").alias("by_text"),
            F.bool_or("by_time").alias("by_time"),
            F.min_by("amount", "run_id").alias("amount"),
        )
    )
    is_unmatched = ~F.col("by_text")
    return observations.groupBy("station_id").agg(
        F.count("*").alias("n_observations"),
        F.sum("amount").alias("total_mm"),
        F.count_if(is_unmatched).alias("n_lost"),
        F.sum(F.when(is_unmatched, F.col("amount")).otherwise(0.0)).alias("lost_mm"),
        F.count_if(is_unmatched & F.col("by_time")).alias("n_spelling"),
    )


def find_decimal_comma_stations(rows: DataFrame) -> DataFrame:
    """Find stations where more values use a decimal comma (``12,5``) than a point (``12.5``)."""
    suffix = F.right(F.col("value_text"), F.lit(4))
    comma_score = F.when(suffix.rlike(r"\d\.\d\d?\z"), -1).when(
        suffix.rlike(r"\d,\d\d?\z"), 1
    )
    # Track row numbers in 64-bit bitmaps to count distinct rows without shuffling every row.
    row_bit = F.expr("shiftleft(1L, int(row_no & 63))")
    return (
        rows.groupBy(*PAGE_KEY, F.shiftright("row_no", 6), comma_score.alias("vote"))
        .agg(F.bit_count(F.bit_or(row_bit)).alias("n_rows"))
        .groupBy("station_id")
        .agg(F.sum(F.col("vote") * F.col("n_rows")).alias("lead"))
        .filter(F.col("lead") > 0)
        .select("station_id")
    )


def recover_decimal_commas(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Return correctly parsed readings for the stations that use decimal commas."""
    affected_stations = materialize(find_decimal_comma_stations(rows), "comma-stations")
    return readings_from_cells(
        rows.join(affected_stations, "station_id"), stations, decimal_comma=True
    )
