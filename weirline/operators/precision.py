"""Downcast readings to single precision to match older historical data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.numbers import differs, is_finite
from weirline.schemas import UNIT_KEY
from weirline.storage.scratch import materialize

_NARROWED_FLAG_COLUMNS = {"level_m": "level_narrowed", "rain_mm": "rain_narrowed"}


def narrow_to_float(readings: DataFrame) -> DataFrame:
    """Round each unit's level and rain to 32-bit floats if all values stay within tolerance.

    The two columns are checked independently, with the results added as ``level_narrowed`` and
    ``rain_narrowed``. Nulls and infinities never prevent the downcast.
    """

    def round_to_float32(name: str) -> Column:
        return F.col(name).cast("float").cast("double")

    def exceeds_tolerance(name: str) -> Column:
        return differs(round_to_float32(name), F.col(name)) & is_finite(F.col(name))

    # Readings come from a join on the unit key. Spark splits a skewed unit in that join only if the
    # next step does not reuse its partitioning. A separate struct key prevents that reuse.
    keyed = readings.withColumn("unit", F.struct(UNIT_KEY))
    unit_flags = keyed.groupBy("unit").agg(
        *(
            F.bool_and(~exceeds_tolerance(name)).alias(flag)
            for name, flag in _NARROWED_FLAG_COLUMNS.items()
        )
    )
    value_columns = {
        name: F.when(F.col(flag), round_to_float32(name)).otherwise(F.col(name))
        for name, flag in _NARROWED_FLAG_COLUMNS.items()
    }
    return (
        keyed.join(materialize(unit_flags, "narrowing"), "unit")
        .withColumns(value_columns)
        .drop("unit")
    )
