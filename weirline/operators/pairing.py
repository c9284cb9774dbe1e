"""Join rain readings to level readings and add station metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.functions.cells import matches_timestamp_format
from weirline.operators.cleaning import (
    drop_bad_timestamps,
    drop_incomplete,
    with_measure,
)
from weirline.operators.keys import first_per_key
from weirline.operators.partitioning import (
    repartition_by_row_count,
    repartition_by_key,
    estimate_skew,
)
from weirline.schemas import LEVEL, PUBLISHED_NAMES, RAIN, READING_COLUMNS, UNIT_KEY
from weirline.storage.scratch import enable_bucketed_joins, materialize

PAIR_KEY = [*UNIT_KEY, "ts_text"]
JOIN_KEY = ["pair_hash", *PAIR_KEY]


def align_series(
    rows: DataFrame, decimal_comma: bool = False, first_rain: bool = False
) -> DataFrame:
    """Parse landed rows into typed values and join them as described in :func:`pair_rows`.

    Incomplete rows and invalid timestamps are dropped before the join, where a placeholder would
    become a hot key. Pairs with an invalid number are kept and flagged as ``bad_number``.

    With ``first_rain``, a level row joins only the first rain row with its timestamp, so duplicate
    timestamps do not fan out. ``n_pairs`` and ``bad_number`` still reflect all matching pairs.
    """
    return _align_partitioned(
        repartition_by_join_key(rows), decimal_comma, first_rain, has_copies=True
    )


def materialize_pairs(
    rows: DataFrame,
    decimal_comma: bool = False,
    first_rain: bool = False,
    has_copies: bool = True,
) -> DataFrame:
    """Materialize the result of :func:`align_series` in a scratch table, clustered by unit.

    Pass ``has_copies=False`` to skip deduplication when the input is known to have no duplicates.
    """
    pairs = _align_partitioned(
        _repartition_by_unit(rows), decimal_comma, first_rain, has_copies
    )
    with enable_bucketed_joins(rows.sparkSession):
        return materialize(pairs, "pairs")


def with_pair_hash(rows: DataFrame) -> DataFrame:
    """Add ``pair_hash``, the leading ``JOIN_KEY`` column, so that sorts rarely compare strings."""
    return rows.withColumn("pair_hash", F.xxhash64(*PAIR_KEY))


def repartition_by_join_key(rows: DataFrame) -> DataFrame:
    """Repartition for :func:`pair_rows`. The key includes the timestamp, so large units split."""
    return repartition_by_key(with_pair_hash(rows), JOIN_KEY)


def pair_rows(level_source: DataFrame, rain_source: DataFrame) -> DataFrame:
    """Left-join each level row to every rain row with the same unit and timestamp text.

    Timestamps are compared as strings, so different formats of the same time do not match.
    Unmatched level rows get a null ``rain_mm``, unmatched rain rows are dropped, and duplicate
    timestamps fan out. Rows that landed more than once are deduplicated.
    """
    return _join_rain_to_level(level_source, _select_rain(rain_source))


def label_station(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station name and order from the registry, dropping rows of unregistered stations."""
    return rows.join(stations, "station_id")


def project_readings(readings: DataFrame, published_names: bool = False) -> DataFrame:
    """Select station name, timestamp, level and rain, optionally using published column names."""
    projected = readings.select(READING_COLUMNS)
    return (
        projected.withColumnsRenamed(PUBLISHED_NAMES) if published_names else projected
    )


def _repartition_by_unit(rows: DataFrame) -> DataFrame:
    """Like :func:`repartition_by_join_key`, but split only skewed units across partitions.

    Every other unit stays in one partition, so its rows reach the sort nearly ordered, compress
    well, and are pre-aggregated into the unit's status and days before the next shuffle.
    """
    hot_key_hashes, n_rows = estimate_skew(rows, UNIT_KEY)
    unit_hash = F.xxhash64(*UNIT_KEY)
    if not hot_key_hashes:
        return repartition_by_row_count(
            rows.withColumn("pair_hash", unit_hash), ["pair_hash"], n_rows
        )
    pair_hash = F.when(unit_hash.isin(hot_key_hashes), F.xxhash64(*PAIR_KEY)).otherwise(
        unit_hash
    )
    return repartition_by_key(rows.withColumn("pair_hash", pair_hash), ["pair_hash"])


def _align_partitioned(
    partitioned_rows: DataFrame, decimal_comma: bool, first_rain: bool, has_copies: bool
) -> DataFrame:
    typed_rows = with_measure(drop_incomplete(partitioned_rows), decimal_comma)
    # first_rain needs no filter: each placeholder collapses to one row that matches no level row.
    rain_source = (
        typed_rows
        if first_rain
        else typed_rows.filter(matches_timestamp_format(F.col("ts_text")))
    )
    rain = _select_rain(rain_source, has_copies).withColumns(
        {"n_pairs": F.lit(1), "bad_rain": F.col("rain_mm").isNull()}
    )
    if first_rain:
        rain = _first_rain_per_timestamp(rain)
    return (
        _join_rain_to_level(drop_bad_timestamps(typed_rows), rain, has_copies)
        .fillna({"n_pairs": 1, "bad_rain": False})
        .withColumn("bad_number", F.col("level_m").isNull() | F.col("bad_rain"))
        .drop("pair_hash", "ts_text", "bad_rain")
    )


def _join_rain_to_level(
    typed_rows: DataFrame, rain: DataFrame, has_copies: bool = True
) -> DataFrame:
    level = _select_metric(
        typed_rows, has_copies, LEVEL, "level_row_no", "level_m", "observed_at"
    )
    # Force a sort-merge join: both sides scale together, though compression hides their real size.
    return level.join(rain.hint("merge"), JOIN_KEY, "left")


def _select_rain(typed_rows: DataFrame, has_copies: bool = True) -> DataFrame:
    return _select_metric(typed_rows, has_copies, RAIN, "rain_row_no", "rain_mm")


def _first_rain_per_timestamp(rain: DataFrame) -> DataFrame:
    return rain.groupBy(JOIN_KEY).agg(
        F.min("rain_row_no").alias("rain_row_no"),
        F.min_by("rain_mm", "rain_row_no").alias("rain_mm"),
        F.sum("n_pairs").alias("n_pairs"),
        F.bool_or("bad_rain").alias("bad_rain"),
    )


def _select_metric(
    typed_rows: DataFrame,
    has_copies: bool,
    metric: str,
    row_no_alias: str,
    measure_alias: str,
    *extra_columns: str
) -> DataFrame:
    rows = typed_rows.filter(F.col("metric") == metric)
    if has_copies:
        rows = first_per_key(rows, [*JOIN_KEY, "row_no"], ["row_no"])
    return rows.select(
        *JOIN_KEY,
        *extra_columns,
        F.col("row_no").alias(row_no_alias),
        F.col("measure").alias(measure_alias)
    )
