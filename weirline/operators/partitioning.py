"""Partitioning and join helpers that mitigate data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.session import shuffle_partitions

_PROBE_SHARE = 0.001
_HOT_KEY_ROW_FLOOR = 10_000
_ALWAYS_HOT_ROWS = 2_000_000
_MAX_HOT_KEYS = 1000
_NUM_BUCKETS = 256
_TASK_ROWS = 400_000
_MAX_TASK_ROWS = 4_000_000
MAX_BROADCAST_BYTES = 16 << 20


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses all cores.

    A small file may be a single row group regardless of its split count. Large tables have enough
    splits and are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = is_small(rows) or rows.rdd.getNumPartitions() < n_cores
    return rows.repartition(n_cores) if needs_repartition else rows


def is_small(table: DataFrame) -> bool:
    """Return whether a stored table's size on disk is at most ``MAX_BROADCAST_BYTES``.

    This bounds its in-memory size only if it compresses poorly, as distinct ids and hashes do.
    """
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` :func:`is_small`, so that a join avoids a shuffle."""
    return F.broadcast(table) if is_small(table) else table


def split_by_hash(
    rows: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key_hash`` may be in the stored table ``hashes``, and the rest.

    No rows are shuffled. If ``hashes`` is too large to broadcast, every row is a candidate.
    """
    if not is_small(hashes):
        return rows, rows.filter(F.lit(False))
    lookup = F.broadcast(hashes)
    join_condition = key_hash == F.col("key_hash")
    return rows.join(lookup, join_condition, "left_semi"), rows.join(
        lookup, join_condition, "left_anti"
    )


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task.

    Counts are estimated from a sample. They affect only the choice of plan, not the result.
    """
    return bool(estimate_skew(rows, key)[0])


def estimate_skew(rows: DataFrame, key: Sequence[str]) -> tuple[list[int], float]:
    """Return the hot key hashes and the total row count, both estimated from a sample."""
    sample = rows.select(*key).sample(_PROBE_SHARE, seed=0)
    return _find_hot_keys(sample, key, F.count("*") / _PROBE_SHARE)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counted_by: str | None = None,
) -> DataFrame:
    """Broadcast-join a stored ``table`` if it :func:`is_small`, else use :func:`salted_join`."""
    if is_small(table):
        return rows.join(F.broadcast(table), list(key), how)
    return salted_join(rows, table, key, how, counted_by)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counted_by: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows`` to avoid skew.

    Hot keys are salted with their input partition id, and the matching ``table`` rows are
    replicated for every salt. Spark's own skew handling relies on shuffle bytes, so it misses
    heavily duplicated rows, which compress to almost nothing.

    Hot keys are detected by sampling ``rows``. That scan is skipped if ``counted_by`` names a
    column of ``table`` with the row count per key. Both sides must have the same key types.
    """
    if rows.select(*key).dtypes != table.select(*key).dtypes:
        raise TypeError(f"The two sides differ in the types of {list(key)}")
    if is_small(rows):
        hot_key_hashes = []
    elif counted_by:
        hot_key_hashes, _ = _find_hot_keys(table, key, F.sum(counted_by))
    else:
        hot_key_hashes, _ = estimate_skew(rows, key)
    if not hot_key_hashes:
        return rows.join(table, list(key), how)
    is_hot_key = F.xxhash64(*key).isin(hot_key_hashes)
    n_salts = shuffle_partitions(rows.sparkSession)
    salt = F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    replicated = table.withColumn("salt", F.explode(all_salts))
    return (
        rows.withColumn("salt", salt).join(replicated, [*key, "salt"], how).drop("salt")
    )


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the number of tasks needed to sort or aggregate ``n_rows`` rows in memory.

    Above the bypass merge threshold, Spark buffers and spills shuffle rows before writing them.
    The count therefore exceeds that threshold only if tasks would get over ``_MAX_TASK_ROWS``.
    """
    n_cores = spark.sparkContext.defaultParallelism
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    n_waves = max(math.ceil(n_rows / _TASK_ROWS / n_cores), 1)
    return max(
        min(n_waves * n_cores, bypass_threshold),
        n_cores,
        math.ceil(n_rows / _MAX_TASK_ROWS),
    )


def repartition_by_row_count(
    rows: DataFrame, key: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition by ``key``, using the estimated ``n_rows`` to bound the partition size.

    Spark relies on a fixed partition count and compressed sizes, both poor guides for gauge data.
    """
    if n_rows <= _TASK_ROWS:
        return rows.repartition(*key)
    return rows.repartition(task_count(rows.sparkSession, n_rows), *key)


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` once for all downstream aggregations and joins that include it.

    This skips map-side aggregation, which is wasted on nearly unique rows but essential for
    heavily duplicated ones. Input with a hot key is therefore returned unchanged, so that Spark
    pre-aggregates it within each task.

    If the key is expensive to compute, pass its source columns as ``like`` to sample those
    instead.
    """
    hot_key_hashes, n_rows = (
        estimate_skew(rows, key) if like is None else estimate_skew(like, like.columns)
    )
    return rows if hot_key_hashes else repartition_by_row_count(rows, key, n_rows)


def cross_join_schedule(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Cross-join rows with a schedule, for example every station with every run.

    Rows are hashed into buckets and the schedule is replicated per bucket. This gives an evenly
    distributed equi-join in which neither side has to fit in memory.
    """
    bucketed = rows.withColumn(
        "slot", F.pmod(F.hash(*rows.columns), F.lit(_NUM_BUCKETS))
    )
    replicated = schedule.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(_NUM_BUCKETS - 1)))
    )
    return bucketed.join(replicated, "slot").drop("slot")


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], size: Column
) -> tuple[list[int], float]:
    """Return the hashes of keys whose aggregate ``size`` is too large for one task, and the total.

    Only the ``_MAX_HOT_KEYS`` largest keys are checked. Any other key accounts for less than
    ``1 / _MAX_HOT_KEYS`` of the total.
    """
    grouped = rows.select("*", F.xxhash64(*key).alias("key_hash")).rollup("key_hash")
    top_key_sizes = dict(
        grouped.agg(size.alias("size")).orderBy(F.desc("size")).take(_MAX_HOT_KEYS + 1)
    )
    total_rows = top_key_sizes.pop(None, 0)
    rows_per_core = total_rows / rows.sparkSession.sparkContext.defaultParallelism
    threshold = min(max(rows_per_core / 4, _HOT_KEY_ROW_FLOOR), _ALWAYS_HOT_ROWS)
    return [
        key_hash for key_hash, n_rows in top_key_sizes.items() if n_rows > threshold
    ], total_rows
