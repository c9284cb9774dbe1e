"""Apply window operations to a station's time series without loading it all into one task.

One station can hold a third of all readings, so a window over ``station_name`` would not scale.
Each series is instead partitioned into 16-day blocks. At the source's finest resolution of one
reading per second, a block has 1.4 million distinct timestamps. Block boundaries are handled either
by replicating rows into overlapping margins or by a second pass over the few boundary rows.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weirline.functions.clock import (
    MICROSECOND,
    interval,
    epoch_micros,
    time_bucket_from_micros,
)

BLOCK_DURATION = timedelta(days=16)
BLOCK_KEY = ["block", "station_name"]
_ZERO_DURATION = timedelta(0)


def assign_time_blocks(
    rows: DataFrame,
    before: timedelta = _ZERO_DURATION,
    after: timedelta = _ZERO_DURATION,
    length: timedelta = BLOCK_DURATION,
    station: str = "station_name",
) -> DataFrame:
    """Add ``at_us``, the timestamp in epoch microseconds, and ``block``, the id of its time block.

    With margins, the rows just ``before`` and ``after`` a block are also replicated into it. The
    added ``is_own`` column is false for those copies.
    """
    at_us, block = F.col("at_us"), F.col("block")
    primary_block = time_bucket_from_micros(at_us, length)
    bucketed = rows.withColumn("at_us", epoch_micros(F.col("observed_at"))).withColumn(
        "block", primary_block
    )
    if before or after:
        first_block = time_bucket_from_micros(at_us - after // MICROSECOND, length)
        last_block = time_bucket_from_micros(at_us + before // MICROSECOND, length)
        replicated = bucketed.withColumn(
            "block", F.explode(F.sequence(first_block, last_block))
        )
        bucketed = replicated.withColumn("is_own", block == primary_block)
    # Spark sorts on an 8-byte key prefix, which distinguishes hashes but rarely station names.
    return bucketed.withColumn("block", F.xxhash64(station, block))


def block_window(station: str = "station_name") -> WindowSpec:
    """Return a window partitioned by block and station, ordered by timestamp."""
    return Window.partitionBy("block", station).orderBy("at_us")


def assign_group_ids(
    rows: DataFrame, window: WindowSpec, continues_group: Column, id_column: str
) -> DataFrame:
    """Assign ids to groups of consecutive rows, starting a new group unless ``continues_group``."""
    start_flag = F.when(continues_group, 0).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(id_column, start_flag).withColumn(
        id_column, F.sum(id_column).over(running_window)
    )


def peak(level: Column, timestamp: Column) -> Column:
    """Build a struct whose minimum is the highest ``level_m`` with its earliest ``observed_at``."""
    return F.struct(
        (-level).alias("depth"), timestamp.alias("observed_at"), level.alias("level_m")
    )


def find_segments(
    levels: DataFrame, label: Column, max_gap: timedelta | None = None
) -> DataFrame:
    """Find maximal sequences of two or more consecutive readings with the same non-null ``label``.

    ``levels`` must have time blocks assigned. A gap over ``max_gap`` also ends a segment. Returns
    ``station_name``, ``label``, ``start_at``, ``end_at``, ``n_readings`` and the :func:`peak`.
    """
    segments = _segments_within_blocks(levels.withColumn("label", label), max_gap)
    # Only boundary segments share a per-station window; the others stay partitioned by block.
    segments = segments.withColumn("block", F.when(~F.col("at_edge"), F.col("block")))
    merge_window = Window.partitionBy("station_name", "block").orderBy("start_at")
    continues_segment = F.col("opens_block") & _is_contiguous(
        F.lag("end_at").over(merge_window),
        F.col("start_at"),
        F.lag("label").over(merge_window),
        max_gap,
    )
    return (
        assign_group_ids(segments, merge_window, continues_segment, "stretch")
        .groupBy("station_name", "block", "stretch")
        .agg(
            F.max("label").alias("label"),
            F.min("start_at").alias("start_at"),
            F.max("end_at").alias("end_at"),
            F.sum("n_readings").alias("n_readings"),
            F.min("peak").alias("peak"),
        )
        .filter(F.col("n_readings") >= 2)
        .drop("block", "stretch")
    )


def _segments_within_blocks(
    labelled_levels: DataFrame, max_gap: timedelta | None
) -> DataFrame:
    """Find the segments within each block, including single readings at its boundaries."""
    timestamp = F.col("observed_at")
    window = block_window()
    prev_timestamp = F.lag(timestamp).over(window)
    next_timestamp = F.lead(timestamp).over(window)
    rows = labelled_levels.withColumns(
        {
            "joins_previous": _is_contiguous(
                prev_timestamp, timestamp, F.lag("label").over(window), max_gap
            ),
            "joins_next": _is_contiguous(
                timestamp, next_timestamp, F.lead("label").over(window), max_gap
            ),
            "opens_block": prev_timestamp.isNull(),
            "at_edge": prev_timestamp.isNull() | next_timestamp.isNull(),
        }
    ).filter("joins_previous OR joins_next OR at_edge")
    return (
        assign_group_ids(rows, window, F.col("joins_previous"), "piece")
        .groupBy("block", "station_name", "piece")
        .agg(
            F.max("label").alias("label"),
            F.min(timestamp).alias("start_at"),
            F.max(timestamp).alias("end_at"),
            F.count("*").alias("n_readings"),
            F.min(peak(F.col("level_m"), timestamp)).alias("peak"),
            F.bool_or("opens_block").alias("opens_block"),
            F.bool_or("at_edge").alias("at_edge"),
        )
    )


def _is_contiguous(
    start: Column, end: Column, other_label: Column, max_gap: timedelta | None
) -> Column:
    labels_match = F.col("label") == other_label
    return (
        labels_match
        if max_gap is None
        else labels_match & (end <= start + interval(max_gap))
    )


def with_neighbouring_levels(
    levels: DataFrame, reach: int, predicate: Callable[[list[Column]], Column]
) -> DataFrame:
    """Return readings that match ``predicate``, with neighbouring levels in the array ``around``.

    The array holds the ``reach`` preceding levels, the current level and the ``reach`` following
    levels, regardless of time gaps, with nulls past the ends of the series. ``predicate`` receives
    the same levels. It is applied early so that few rows besides boundary rows are shuffled again.
    """
    offsets = {f"level_{index}": index - reach for index in range(2 * reach + 1)}
    level_columns = [F.col(name) for name in offsets]

    def get_level_at(offset: int, window_spec: WindowSpec) -> Column:
        return (
            F.lead("level_m", offset).over(window_spec) if offset else F.col("level_m")
        )

    is_boundary = level_columns[0].isNull() | level_columns[-1].isNull()
    window = block_window()
    return (
        levels.withColumns(
            {name: get_level_at(offset, window) for name, offset in offsets.items()}
        )
        .filter(is_boundary | predicate(level_columns))
        # A station's boundary rows share one window, which contains all their missing neighbours.
        .withColumn("block", F.when(~is_boundary, F.col("block")))
        .withColumns(
            {
                name: F.coalesce(name, get_level_at(offset, window))
                for name, offset in offsets.items()
            }
        )
        .filter(predicate(level_columns))
        .withColumn("around", F.array(level_columns))
        .drop("at_us", "block", *offsets)
    )
