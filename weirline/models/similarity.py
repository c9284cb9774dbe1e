"""Find each station's approximate nearest neighbours by cosine similarity of daily rainfall.

Stations are sorted by a weighted MinHash of their rainy days, so those that share their wettest
days sort close together, and each is compared only within a sliding window. One sort order gives
partial recall, and further independent orders find the remaining neighbours. Sorting avoids the
skew of hash buckets: the work is linear in stations even if a third of them are duplicates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.analytics.rain import WET_DAY_MM, rounded_daily_rain
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize

ship_with_tasks(__name__)

_ORDERS_PER_PASS = 16
_HASHES_PER_ORDER = 6
# Stopping criterion: if few neighbours were found by only one sort order, even fewer were missed.
_MAX_FRACTION_FOUND_ONCE = 0.04
_VECTOR_SCHEMA = "station_name string, days array<int>, weights array<double>"
_PAIR_SCHEMA = "station_name string, neighbour_name string, similarity double"


def similar_stations(
    readings: DataFrame,
    top: int = 3,
    min_similarity: float = 0.8,
    min_wet_days: int = 5,
    reach: int = 128,
) -> DataFrame:
    """Return up to ``top`` neighbours per station, each with its exact cosine similarity.

    Each sort order compares a station with at least ``reach`` others on either side, except at
    batch or partition boundaries. Sort orders are added until nearly all of the top neighbours
    have been found more than once, so the number of passes adapts to the data.
    """
    vectors = materialize(_unit_vectors(readings, min_wet_days), "rain-vectors")
    compare = partial(
        _compare_neighbours, top=top, min_similarity=min_similarity, reach=reach
    )
    rank_window = Window.partitionBy("station_name").orderBy(
        F.desc("similarity"), "neighbour_name"
    )
    top_neighbours = None
    for seed in count():
        keyed = vectors.mapInArrow(
            partial(_sort_keys, seed=seed), f"{_VECTOR_SCHEMA}, order int, key binary"
        )
        candidates = keyed.sort("order", "key", "station_name").mapInArrow(
            compare, _PAIR_SCHEMA
        )
        candidates = candidates.withColumn("n_found", F.lit(1))
        top_neighbours = materialize(
            (
                candidates
                if top_neighbours is None
                else top_neighbours.unionByName(candidates)
            )
            .groupBy("station_name", "neighbour_name")
            .agg(
                F.max("similarity").alias("similarity"),
                F.sum("n_found").alias("n_found"),
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= top)
            .drop("rank"),
            "neighbours",
        )
        fraction_found_once = top_neighbours.agg(
            F.avg((F.col("n_found") == 1).cast("int"))
        ).first()[0]
        if (fraction_found_once or 0) <= _MAX_FRACTION_FOUND_ONCE:
            break
    return top_neighbours.drop("n_found")


def _unit_vectors(readings: DataFrame, min_wet_days: int) -> DataFrame:
    """Build a sparse, L2-normalised vector of daily rainfall for each station."""
    rain = F.col("rain_mm")
    return (
        rounded_daily_rain(readings.filter(rain > 0))
        .filter(rain > 0)
        .groupBy("station_name")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("observed_date").alias("day"), rain)
            ).alias("wet"),
            F.sqrt(F.sum(rain * rain)).alias("length"),
            F.count_if(rain >= WET_DAY_MM).alias("n_wet_days"),
        )
        .filter(F.col("n_wet_days") >= min_wet_days)
        .select(
            "station_name",
            F.col("wet.day").alias("days"),
            F.transform("wet.rain_mm", lambda amount: amount / F.col("length")).alias(
                "weights"
            ),
        )
    )


def _sort_keys(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once per sort order, with its sort key for that order.

    Each hash samples one of the station's days with probability equal to its squared weight. The
    key ends with a random projection, which breaks ties between stations with identical hashes.
    """
    shape = (_ORDERS_PER_PASS, _HASHES_PER_ORDER + 1)
    draws_by_day: dict[int, np.ndarray] = {}

    def compute_keys(days: list[int], weights: list[float]) -> Iterator[bytes]:
        for day in set(days) - draws_by_day.keys():
            draws_by_day[day] = np.random.default_rng(
                [seed, day % 2**32]
            ).exponential(size=shape)
        random_draws = np.stack([draws_by_day[day] for day in days], axis=-1)
        sampled_days = np.array(days)[
            np.argmax(np.square(weights) / random_draws[:, :-1], axis=-1)
        ]
        projections = (random_draws[:, -1] @ weights * 1e6)[:, None]
        return (
            key.tobytes()
            for key in np.hstack([sampled_days, projections]).astype(">i4")
        )

    for batch in batches:
        vectors = zip(batch["days"].to_pylist(), batch["weights"].to_pylist())
        row_indices, orders = np.divmod(
            np.arange(len(batch) * _ORDERS_PER_PASS), _ORDERS_PER_PASS
        )
        yield (
            batch.take(row_indices)
            .append_column("order", pa.array(orders, pa.int32()))
            .append_column(
                "key",
                pa.array(
                    [key for v in vectors for key in compute_keys(*v)], pa.binary()
                ),
            )
        )


def _compare_neighbours(
    batches: Iterator[pa.RecordBatch], top: int, min_similarity: float, reach: int
) -> Iterator[pa.RecordBatch]:
    """Emit each station's top matches within a sliding window over the same sort order."""
    for batch in batches:
        for start in range(0, len(batch), reach):
            window_start = max(start - reach, 0)
            window = batch[window_start : start + 2 * reach]
            query_indices = (
                np.arange(start, min(start + reach, len(batch))) - window_start
            )
            vectors = _to_dense_matrix(window)
            orders = window["order"].to_numpy()

            similarities = vectors[query_indices] @ vectors.T
            similarities[orders[query_indices, None] != orders] = -1
            similarities[np.arange(len(query_indices)), query_indices] = -1
            k = min(top, len(window))
            top_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
            scores = np.take_along_axis(similarities, top_indices, axis=1)
            rows, columns = np.nonzero(scores >= min_similarity)
            yield pa.record_batch(
                {
                    "station_name": window["station_name"].take(query_indices[rows]),
                    "neighbour_name": window["station_name"].take(
                        top_indices[rows, columns]
                    ),
                    "similarity": np.minimum(scores[rows, columns], 1.0),
                }
            )


def _to_dense_matrix(vectors: pa.RecordBatch) -> np.ndarray:
    """Convert sparse vectors to matrix rows, with a column for each day present in any vector."""
    days, columns = np.unique(vectors["days"].flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(
        np.arange(len(vectors)), vectors["days"].value_lengths().to_numpy()
    )
    matrix = np.zeros((len(vectors), len(days)))
    matrix[rows, columns] = vectors["weights"].flatten().to_numpy()
    return matrix
