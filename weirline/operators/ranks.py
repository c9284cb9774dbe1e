"""Compute exact percentiles for groups that are too large for one task.

Spark's exact ``percentile`` collects all distinct values of a group in a single task. This module
counts the values and range-partitions them into slices, so a large group can span many tasks.
The slice sizes then identify the slice containing the percentile, and only that one is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.storage.scratch import materialize


def exact_percentile(
    rows: DataFrame, key: Sequence[str], value_column: str, percent: int
) -> DataFrame:
    """Return the two values that bound the ``percent``-th percentile for each key.

    For n values in ascending order, ``lower`` is at position ``percent * n / 100``, rounded up.
    ``upper`` is the next value if no rounding was needed and equals ``lower`` otherwise, so at
    50 percent their mean is the median.
    """
    counts = (
        rows.groupBy(*key, value_column).count().repartitionByRange(*key, value_column)
    )
    counts = materialize(
        counts.withColumn("slice", F.spark_partition_id()), "value-counts"
    )

    # Scale positions by 100 to keep the arithmetic in integers.
    key_window = Window.partitionBy(*key)
    size, start, end, target = (
        F.col(name) for name in ("size", "start", "end", "target")
    )
    target_slices = (
        counts.groupBy(*key, "slice")
        .agg(F.sum("count").alias("size"))
        .withColumn("target", F.sum(size).over(key_window) * percent)
        .withColumn("end", F.sum(size).over(key_window.orderBy("slice")) * 100)
        .withColumn("start", end - size * 100)
        .filter(target.between(start, end))
    )
    slice_window = Window.partitionBy(*key, "slice").orderBy(value_column)
    return (
        counts.join(target_slices, [*key, "slice"])
        .withColumn("reached", start + F.sum("count").over(slice_window) * 100)
        .filter(F.col("reached") >= target)
        .groupBy(*key)
        .agg(
            F.min(value_column).alias("lower"),
            F.min(F.when(F.col("reached") > target, F.col(value_column))).alias(
                "upper"
            ),
        )
    )
