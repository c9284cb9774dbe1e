"""Downsample level series for charts and archives while preserving their shape."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analytics.series import DAY_KEYS, deduplicate_by_day
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

_DOWNSAMPLED_SCHEMA = "station_name string, observed_at timestamp_ntz, level_m double"


def downsample_levels(readings: DataFrame, tolerance_m: float = 0.05) -> DataFrame:
    """Downsample readings, keeping the linear interpolation error within ``tolerance_m``.

    Uses Douglas-Peucker simplification with vertical distance. Each station-day is simplified
    independently and keeps its first and last reading, so no group holds more than a day of data.
    """
    daily_series = (
        deduplicate_by_day(readings)
        .groupBy(DAY_KEYS)
        .agg(F.collect_list(F.struct("observed_at", "level_m")).alias("series"))
        .select("station_name", "series")
    )
    return daily_series.mapInArrow(
        partial(_downsample_batches, tolerance=tolerance_m), _DOWNSAMPLED_SCHEMA
    )


def _downsample_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series_ids = batch["series"].value_parent_indices().to_numpy()
        times, levels = (
            column.to_numpy() for column in batch["series"].flatten().flatten()
        )
        order = np.lexsort((times, series_ids))
        series_ids = series_ids[order]
        times = times[order]
        levels = levels[order]
        keep_mask = _douglas_peucker_mask(series_ids, times, levels, tolerance)
        yield pa.record_batch(
            {
                "station_name": batch["station_name"].take(series_ids[keep_mask]),
                "observed_at": times[keep_mask],
                "level_m": levels[keep_mask],
            }
        )


def _douglas_peucker_mask(
    series_ids: np.ndarray, times: np.ndarray, levels: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep, splitting all series in a batch together, breadth-first."""
    keep_mask = (np.diff(series_ids, prepend=-1) != 0) | (
        np.diff(series_ids, append=-1) != 0
    )
    endpoints = np.flatnonzero(keep_mask)
    candidates = np.flatnonzero(~keep_mask)
    next_endpoint_idx = np.searchsorted(endpoints, candidates)
    left = endpoints[next_endpoint_idx - 1]
    right = endpoints[next_endpoint_idx]
    while len(candidates):
        weight = (times[candidates] - times[left]) / (times[right] - times[left])
        errors = np.abs(
            levels[candidates] - (levels[left] * (1 - weight) + levels[right] * weight)
        )

        is_segment_start = np.diff(left, prepend=-1) != 0
        starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_errors = np.maximum.reduceat(errors, starts)[segment_ids]
        split = np.minimum.reduceat(
            np.where(errors == max_errors, candidates, len(keep_mask)), starts
        )[segment_ids]

        keep_mask[split[max_errors > tolerance]] = True
        left = np.where(candidates > split, split, left)
        right = np.where(candidates < split, split, right)
        is_pending = (max_errors > tolerance) & (candidates != split)
        candidates = candidates[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return keep_mask
