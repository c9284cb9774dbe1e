"""Row-level cleaning and type conversion of raw text cells."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.cells import is_missing, parse_measure, parse_timestamp
from weirline.functions.numbers import is_finite
from weirline.operators.partitioning import repartition_by_key
from weirline.schemas import CELL_COLUMNS, PAGE_KEY


def is_incomplete() -> Column:
    """Return whether the row's code, timestamp or value is missing."""
    return reduce(or_, (is_missing(F.col(name)) for name in CELL_COLUMNS))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing code, timestamp or value."""
    return df.filter(~is_incomplete())


def with_time(df: DataFrame) -> DataFrame:
    """Add ``observed_at``, which is null unless ``ts_text`` is a valid timestamp."""
    return _with_column_evaluated_once(
        df, "observed_at", parse_timestamp(F.col("ts_text"))
    )


def with_measure(df: DataFrame, decimal_comma: bool = False) -> DataFrame:
    """Add ``measure``, which is null unless ``value_text`` is a valid number."""
    return _with_column_evaluated_once(
        df, "measure", parse_measure(F.col("value_text"), decimal_comma)
    )


def drop_bad_timestamps(df: DataFrame) -> DataFrame:
    """Add ``observed_at`` and drop rows where it is null, including stray headers and footers."""
    return with_time(df).filter(F.col("observed_at").isNotNull())


def valid_rows(df: DataFrame) -> DataFrame:
    """Return complete rows with a valid timestamp and a finite measure, without deduplicating."""
    parsed_df = with_measure(drop_bad_timestamps(drop_incomplete(df)))
    return parsed_df.filter(is_finite(F.col("measure")))


def with_validation_status(df: DataFrame) -> DataFrame:
    """Add ``observed_at``, ``measure`` and ``verdict`` (the first failed check, or ``ok``)."""
    status = (
        F.when(is_incomplete(), "incomplete")
        .when(F.col("observed_at").isNull(), "bad_time")
        .when(F.col("measure").isNull(), "bad_number")
        .otherwise("ok")
    )
    return with_measure(with_time(df)).withColumn("verdict", status)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate the landed rows."""
    return _repartition_by_page_chunk(df).distinct().drop("sheet")


def typed_rows(df: DataFrame) -> DataFrame:
    """Return the deduplicated landed rows with their parsed values and validation status."""
    columns = [*PAGE_KEY, "row_no", "observed_at", "measure", "verdict"]
    return (
        with_validation_status(_repartition_by_page_chunk(df))
        .select(*columns, "sheet")
        .distinct()
        .drop("sheet")
    )


def _repartition_by_page_chunk(df: DataFrame) -> DataFrame:
    """Repartition by 1,024-row page chunk (``sheet``) to colocate duplicates without page skew."""
    return repartition_by_key(
        df.withColumn("sheet", F.shiftright("row_no", 10)), [*PAGE_KEY, "sheet"]
    )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so Spark does not recompute it in later filters."""
    return df.withColumn(name, F.explode_outer(F.array(value)))
