"""Publish level series with quality flags, interpolating faulty readings where possible."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.analytics.levels import find_spikes, find_stuck_levels
from weirline.analytics.plausible_range import compute_plausible_ranges
from weirline.audits.identity import canonicalize_station_names
from weirline.functions.clock import HOUR, MICROSECOND, date_of, start_of_day
from weirline.operators.timeline import BLOCK_KEY, block_window, assign_time_blocks
from weirline.schemas import READING_KEY
from weirline.storage.scratch import enable_bucketed_joins, materialize, scratch_scope
from weirline.storage.tables import VERSION, Table

_CHECKED_LEVELS_SCHEMA = (
    "station_name string, observed_at timestamp_ntz, level_m double, "
    "flag string, checked_level_m double"
)
_POSITION_COLUMNS = ["block", "at_us"]


class CheckedLevels:
    """The published series and its counts per flag. The latest version supersedes earlier ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.series = Table(spark, f"{folder}/series", _CHECKED_LEVELS_SCHEMA)
        counts_schema = "station_name string, flag string, n_readings bigint"
        self.counts = Table(spark, f"{folder}/flag_counts", counts_schema)

    @scratch_scope()
    def publish(self, readings: DataFrame, stations: DataFrame) -> DataFrame:
        """Quality-check ``readings``, atomically replace the published series, and return it."""
        series = canonicalize_station_names(stations, readings, store_levels=True)
        checked = interpolate_faults(flag_levels(series))
        with enable_bucketed_joins(readings.sparkSession):
            version = self.series.append(checked)
        published = self.series.read([version]).drop(VERSION)
        counts = published.groupBy("station_name", "flag").agg(
            F.count("*").alias("n_readings")
        )
        self.counts.append(counts, version)
        return published


def flag_levels(series: DataFrame) -> DataFrame:
    """Add a ``flag`` to a merged series, using the first match of spike, stuck, unusual and ok.

    Check results are joined on the block key to avoid shuffling the stored levels.
    """

    def prepare_lookup(df: DataFrame, label: str) -> DataFrame:
        return materialize(df.drop("at_us"), label).hint("shuffle_hash")

    spikes = find_spikes(series).select(*READING_KEY, F.lit(True).alias("spike"))
    # Stuck intervals last at least half a day, so at most three overlap any given day.
    days = F.explode(
        F.sequence(*(F.unix_date(date_of(name)) for name in ("start_at", "end_at")))
    )
    stuck = (
        find_stuck_levels(series)
        .withColumn("day", days)
        .groupBy("station_name", "day")
        .agg(F.collect_list(F.struct("start_at", "end_at")).alias("stuck"))
        .withColumn("observed_at", start_of_day(F.date_from_unix_date("day")))
    )
    blocks = _ensure_blocks(series)
    ranges = compute_plausible_ranges(series).select("station_name", "low_m", "high_m")
    ranges = blocks.select(BLOCK_KEY).distinct().join(ranges, "station_name")
    ts = F.col("observed_at")
    flag = (
        F.when(F.col("spike"), "spike")
        .when(
            F.exists("stuck", lambda span: ts.between(span.start_at, span.end_at)),
            "stuck",
        )
        .when(~F.col("level_m").between(F.col("low_m"), F.col("high_m")), "unusual")
        .otherwise("ok")
    )
    stuck = assign_time_blocks(stuck).drop("observed_at")
    position_columns = [name for name in _POSITION_COLUMNS if name in series.columns]
    return (
        blocks.withColumn("day", F.unix_date(date_of()))
        .join(prepare_lookup(ranges, "ranges"), BLOCK_KEY)
        .join(prepare_lookup(stuck, "stuck"), [*BLOCK_KEY, "day"], "left")
        .join(
            prepare_lookup(assign_time_blocks(spikes), "spikes"),
            [*BLOCK_KEY, "observed_at"],
            "left",
        )
        .select(*READING_KEY, "level_m", flag.alias("flag"), *position_columns)
    )


def interpolate_faults(flagged: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Add ``checked_level_m``, keeping valid levels and linearly interpolating faulty ones.

    Unusual levels count as valid, since they may be real floods. A faulty reading gets null if the
    valid readings around it are more than ``max_gap`` apart. Only faults, their neighbours and
    readings at block boundaries are shuffled to find the interpolation endpoints.
    """
    is_valid = F.col("flag").isin("ok", "unusual")
    last_valid = F.last(
        F.when(is_valid, F.struct("at_us", "level_m")), ignorenulls=True
    )
    window = Window.partitionBy("block", "station_name")
    before, after = F.col("before"), F.col("after")
    gap_us = after.at_us - before.at_us
    level_delta = after.level_m - before.level_m
    interpolated = before.level_m + level_delta * (
        (F.col("at_us") - before.at_us) / gap_us
    )
    level = F.when(is_valid, F.col("level_m")).when(
        gap_us <= max_gap // MICROSECOND, interpolated
    )
    neighbours_valid = F.lag(is_valid).over(block_window()) & F.lead(is_valid).over(
        block_window()
    )
    candidates = (
        _ensure_blocks(flagged)
        .withColumn("settled", F.coalesce(is_valid & neighbours_valid, F.lit(False)))
        .filter(~F.col("settled"))
    )
    faults = (
        assign_time_blocks(candidates, before=max_gap, after=max_gap)
        .withColumn("after", last_valid.over(window.orderBy(F.desc("at_us"))))
        .withColumn("before", last_valid.over(window.orderBy("at_us")))
        .filter(F.col("is_own") & ~is_valid.eqNullSafe(True))
        .select(*flagged.columns, level.alias("checked_level_m"))
    )
    valid = flagged.filter(is_valid & F.col("observed_at").isNotNull())
    return (
        valid.withColumn("checked_level_m", F.col("level_m"))
        .union(faults)
        .drop(*_POSITION_COLUMNS)
    )


def _ensure_blocks(series: DataFrame) -> DataFrame:
    return (
        series
        if set(_POSITION_COLUMNS) <= set(series.columns)
        else assign_time_blocks(series)
    )
