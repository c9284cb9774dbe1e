"""Detect change points where a station's level shifts permanently, e.g. when a gauge is moved."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weirline.analytics.series import compute_daily_summaries
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

# Split gains within this relative tolerance are treated as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-12
_SEGMENTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "mean_level_m": pa.float64()})
)


def segment_levels(
    readings: DataFrame, min_shift_m: float = 0.5, min_days: int = 3
) -> DataFrame:
    """Find segments of stable level by binary segmentation of each station's daily medians.

    A segment is split at the point that minimises squared error, provided the two sides' means
    differ by more than ``min_shift_m``. A task processes one row per station-day, so its work is
    bounded by the number of days.
    """
    daily_medians = F.sort_array(
        F.collect_list(F.struct("observed_date", "median_level_m"))
    )

    def segment_batch(batch: pa.Array) -> pa.Array:
        results = (
            _run_binary_segmentation(series.values.to_numpy(), min_shift_m, min_days)
            for series in batch
        )
        return pa.array(map(list, results), _SEGMENTS_TYPE)

    segments = F.arrow_udf(segment_batch, from_arrow_type(_SEGMENTS_TYPE))(
        "days.median_level_m"
    )
    dates = F.col("dates")
    start = F.col("start")
    end = F.col("end")
    return (
        compute_daily_summaries(readings)
        .groupBy("station_name")
        .agg(daily_medians.alias("days"))
        .select(
            "station_name",
            F.col("days.observed_date").alias("dates"),
            F.inline(segments),
        )
        .select(
            "station_name",
            F.get(dates, start).alias("start_date"),
            F.get(dates, end - 1).alias("end_date"),
            (end - start).cast("bigint").alias("n_days"),
            "mean_level_m",
        )
    )


def _run_binary_segmentation(
    levels: np.ndarray, min_shift: float, min_days: int
) -> Iterator[tuple[int, int, float]]:
    stack = [(0, len(levels))]
    while stack:
        start, end = stack.pop()
        size = end - start
        n_left = np.arange(min_days, size - min_days + 1)
        if len(n_left):
            prefix_sums = np.cumsum(levels[start:end] - levels[start])
            left_sums = prefix_sums[n_left - 1]
            shifts = (prefix_sums[-1] - left_sums) / (
                size - n_left
            ) - left_sums / n_left
            gains = shifts**2 * n_left * (size - n_left)
            best_idx = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
            if abs(shifts[best_idx]) > min_shift:
                stack += [
                    (start, start + n_left[best_idx]),
                    (start + n_left[best_idx], end),
                ]
                continue
        yield start, end, levels[start:end].mean()
