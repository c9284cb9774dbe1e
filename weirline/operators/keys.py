"""Deduplicate rows by key and find keys that are not stored yet."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.numbers import is_finite, valid_rain_or_null
from weirline.schemas import READING_KEY

# The order in which readings are loaded into a sink, which determines the first of any duplicates.
LOAD_ORDER = ("run_id", "station_order", "level_row_no", "rain_row_no")


def first_per_key(
    rows: DataFrame,
    key: Sequence[str] = READING_KEY,
    order: Sequence[str | Column] = LOAD_ORDER,
) -> DataFrame:
    """Keep the first row per key by ``order``; ``dropDuplicates`` would keep an arbitrary one.

    Spark applies this limit within each task before the shuffle (``WindowGroupLimit``), so a
    hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("position", row_number)
        .filter(F.col("position") == 1)
        .drop("position")
    )


def latest_source_readings(
    readings: DataFrame, order: Sequence[str] | None = None
) -> DataFrame:
    """Return each reading's latest source version: its first row with a finite level, by ``order``.

    The default order selects the first such row of the most recent run.
    """
    valid_readings = readings.filter(is_finite(F.col("level_m")))
    latest = first_per_key(
        valid_readings, order=order or (F.desc("run_id"), *LOAD_ORDER[1:])
    )
    return latest.withColumn("rain_mm", valid_rain_or_null(F.col("rain_mm")))


def new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``."""
    return batch.join(existing.select(*key).distinct(), list(key), "left_anti")


def union_batches(batches: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union all batches, recording each row's batch name in ``label_column``."""
    labelled_batches = (
        batch.withColumn(label_column, F.lit(name)) for name, batch in batches.items()
    )
    return reduce(DataFrame.unionByName, labelled_batches)
