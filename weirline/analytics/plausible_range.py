"""Compute each station's plausible level range by sigma clipping until no outliers remain.

Clipping operates on counts per distinct level. A station with few distinct levels, as is typical
of gauges with centimetre resolution, is processed within a single task. High-cardinality stations
are clipped by iterative distributed aggregation, which gives the same result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weirline.analytics.series import deduplicate_in_blocks
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize

ship_with_tasks(__name__)

MAX_LOCAL_LEVELS = 1_000_000

# A level is an outlier if its distance from the mean exceeds both thresholds. The epsilon stops
# floating-point error from clipping a level exactly three standard deviations from the mean.
_CLIP_SIGMAS = 3 * (1 + 1e-10)
_MIN_DISTANCE_M = 0.01
_N_SALT_BUCKETS = 64
_RANGE_TYPE = pa.struct(
    {
        "n_kept": pa.int64(),
        "n_discarded": pa.int64(),
        "n_rounds": pa.int32(),
        "low_m": pa.float64(),
        "high_m": pa.float64(),
        "mean_m": pa.float64(),
    }
)


def compute_plausible_ranges(
    readings: DataFrame, max_local_levels: int = MAX_LOCAL_LEVELS
) -> DataFrame:
    """Return each station's clipped range, kept and discarded counts, and number of iterations."""
    counts = deduplicate_in_blocks(readings).groupBy("station_name", "level_m").count()
    counts = materialize(counts, "level-counts")
    large_stations = (
        counts.groupBy("station_name")
        .agg(F.count("*").alias("n_levels"), F.sum("count").alias("n_readings"))
        .where(F.col("n_levels") > max_local_levels)
        .drop("n_levels")
    )
    if large_stations.isEmpty():
        return _clip_in_tasks(counts)
    small_station_counts = counts.join(large_stations, "station_name", "left_anti")
    return _clip_in_tasks(small_station_counts).unionByName(
        _clip_distributed(counts, large_stations)
    )


def _clip_in_tasks(counts: DataFrame) -> DataFrame:
    histogram = F.sort_array(F.collect_list(F.struct("level_m", "count")))
    clip_udf = F.arrow_udf(_clip_histograms, from_arrow_type(_RANGE_TYPE))
    ranges = counts.groupBy("station_name").agg(clip_udf(histogram).alias("range"))
    return ranges.select("station_name", "range.*")


def _clip_histograms(histograms: pa.Array) -> pa.Array:
    columns = (map(np.asarray, histogram.values.flatten()) for histogram in histograms)
    return pa.array(
        [_sigma_clip(levels, counts) for levels, counts in columns], _RANGE_TYPE
    )


def _sigma_clip(levels: np.ndarray, counts: np.ndarray) -> tuple:
    n_readings, n_rounds = counts.sum(), 0
    while True:
        n_kept = counts.sum()
        mean = levels[0] + (levels - levels[0]) @ counts / n_kept
        distances = np.abs(levels - mean)
        stddev = math.sqrt(distances**2 @ counts / n_kept)
        is_outlier = distances > max(_CLIP_SIGMAS * stddev, _MIN_DISTANCE_M)
        if not is_outlier.any():
            return n_kept, n_readings - n_kept, n_rounds, levels[0], levels[-1], mean
        levels = levels[~is_outlier]
        counts = counts[~is_outlier]
        n_rounds = n_rounds + 1


def _clip_distributed(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Sigma-clip all given stations together, repeating the aggregations until convergence."""
    level, count = F.col("level_m"), F.col("count")
    salted = counts.withColumn("salt", F.pmod(F.hash(level), F.lit(_N_SALT_BUCKETS)))

    def get_counts_in_range(state: DataFrame) -> DataFrame:
        replicated = state.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALT_BUCKETS - 1)))
        )
        in_range = level.between(F.col("low_m"), F.col("high_m"))
        return salted.join(replicated, ["station_name", "salt"]).where(in_range)

    def compute_state(df: DataFrame) -> DataFrame:
        count_decreased = F.sum(count) < F.max("n_kept")
        summary = df.groupBy("station_name", "n_readings").agg(
            F.sum(count).alias("n_kept"),
            (F.max("n_rounds") + count_decreased.cast("int")).alias("n_rounds"),
            F.min(level).alias("low_m"),
            F.max(level).alias("high_m"),
            (F.sum(level * count) / F.sum(count)).alias("mean_m"),
            count_decreased.alias("shrank"),
        )
        return materialize(summary, "level-ranges")

    initial_columns = {
        "n_rounds": F.lit(0),
        "low_m": F.lit(-math.inf),
        "high_m": F.lit(math.inf),
    }
    state = compute_state(
        get_counts_in_range(
            stations.withColumns({"n_kept": F.col("n_readings"), **initial_columns})
        )
    )
    distance = F.abs(level - F.col("mean_m"))
    stddev = F.sqrt(F.sum(distance * distance * count) / F.sum(count))
    threshold = F.greatest(_CLIP_SIGMAS * stddev, F.lit(_MIN_DISTANCE_M))
    while True:
        thresholds = (
            get_counts_in_range(state)
            .groupBy(state.columns)
            .agg(threshold.alias("limit"))
        )
        state = compute_state(
            get_counts_in_range(thresholds).where(distance <= F.col("limit"))
        )
        if state.where("shrank").isEmpty():
            n_discarded = F.col("n_readings") - F.col("n_kept")
            return state.withColumn("n_discarded", n_discarded).drop(
                "n_readings", "shrank"
            )
