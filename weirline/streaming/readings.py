"""Streaming views over readings, independent of arrival order, duplicates and batch boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.analytics.response import (
    EVENT_GAP,
    assign_event_ids,
    aggregate_rain_bursts,
    aggregate_events,
)
from weirline.analytics.series import merge_duplicate_readings, filter_usable_readings
from weirline.functions.clock import (
    HOUR,
    date_of,
    elapsed,
    interval,
    start_of_month,
    time_bucket,
    time_bucket_start,
)
from weirline.operators.keys import first_per_key
from weirline.operators.partitioning import (
    repartition_by_row_count,
    has_hot_key,
    split_by_hash,
)
from weirline.operators.pruning import (
    day_ranges,
    matches_any_range,
    prune_to_batch_dates,
)
from weirline.schemas import DATE, MONTH, READING_KEY, STATION_DAY_KEY
from weirline.sinks.history import History
from weirline.storage.scratch import materialize, scratch_scope
from weirline.storage.tables import VERSION, WITHDRAWN, KeyedTable, Table
from weirline.streaming.views import RecomputedView, StreamView


class HourlySummary(RecomputedView):
    """Level and rain aggregates per station and clock hour.

    The ``replaces`` column flags rows that supersede an earlier row. These are rare, so reads
    deduplicate only the flagged keys and avoid shuffling the rest.
    """

    _KEY = ["hour_start", "station_name"]
    _SCHEMA = (
        "station_name string, hour_start timestamp_ntz, n_readings bigint, min_level_m double, "
        "max_level_m double, mean_level_m double, rain_mm double, replaces boolean"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.facts = History(spark, f"{folder}/facts")
        self.results = KeyedTable(spark, f"{folder}/results", self._SCHEMA, self._KEY)

    def read(self) -> DataFrame:
        df = self.results.read()
        key_hash = F.xxhash64(*self._KEY)
        updates_df = df.filter(~F.col("replaces").eqNullSafe(False))
        updated_keys_df = materialize(
            updates_df.select(key_hash.alias("key_hash")), "replaced-hours"
        )
        df, unchanged_df = split_by_hash(
            df.drop("replaces", WITHDRAWN), key_hash, updated_keys_df
        )
        partitioned_df = repartition_by_row_count(
            df.withColumn(DATE, date_of("hour_start")), STATION_DAY_KEY, df.count()
        )
        latest_df = first_per_key(partitioned_df, [*self._KEY, DATE], [F.desc(VERSION)])
        return unchanged_df.unionByName(latest_df.drop(DATE)).drop(VERSION)

    @scratch_scope()
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._write(batch_df, batch_id)

    def _facts_of(self, batch_df: DataFrame) -> DataFrame:
        """Return usable readings, deduplicating batches with a hot key to reduce later shuffles."""
        return (
            merge_duplicate_readings(batch_df)
            if has_hot_key(batch_df, READING_KEY)
            else filter_usable_readings(batch_df)
        )

    def _recompute(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        hour_start = time_bucket_start(time_bucket(F.col("observed_at"), HOUR), HOUR)
        readings_df = new_df
        if previous_versions := [
            version for version in self.facts.versions() if version != batch_id
        ]:
            readings_df = new_df.unionByName(
                self._sharing_days(self.facts.read(previous_versions), new_df)
            )
        return (
            repartition_by_row_count(
                readings_df.dropna(subset=READING_KEY),
                STATION_DAY_KEY,
                readings_df.count(),
            )
            .groupBy(*STATION_DAY_KEY, "observed_at")
            .agg(
                F.max("level_m").alias("level_m"),
                F.max("rain_mm").alias("rain_mm"),
                F.bool_or(F.col(VERSION) == batch_id).alias("touched"),
                F.bool_or(F.col(VERSION) != batch_id).alias("replaces"),
            )
            .groupBy(*STATION_DAY_KEY, hour_start.alias("hour_start"))
            .agg(
                F.count("*").alias("n_readings"),
                F.min("level_m").alias("min_level_m"),
                F.max("level_m").alias("max_level_m"),
                F.avg("level_m").alias("mean_level_m"),
                F.sum("rain_mm").alias("rain_mm"),
                F.bool_or("touched").alias("touched"),
                F.bool_or("replaces").alias("replaces"),
            )
            .filter("touched")
        )

    @staticmethod
    def _sharing_days(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return a superset of the existing rows that share a station-day with ``new_df``.

        Only the station-day hashes are shuffled.
        """
        pruned_df = prune_to_batch_dates(existing_df, new_df)
        day_hash = F.xxhash64(*STATION_DAY_KEY)
        day_hash_dfs = (
            df.select(day_hash.alias("key_hash")).distinct()
            for df in (pruned_df, new_df)
        )
        shared_days_df = materialize(
            DataFrame.join(*day_hash_dfs, "key_hash", "left_semi"), "shared-days"
        )
        return split_by_hash(pruned_df, day_hash, shared_days_df)[0]


class _WetReadingsView(RecomputedView):
    """Base class for views that only need readings with rainfall, a small part of the stream."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        facts_schema = "station_name string, observed_at timestamp_ntz, rain_mm double"
        self.facts = History(spark, f"{folder}/facts", facts_schema)

    def _facts_of(self, batch_df: DataFrame) -> DataFrame:
        return filter_usable_readings(batch_df).filter(F.col("rain_mm") > 0)


class HeavyRainAlerts(_WetReadingsView):
    """24-hour windows, sliding by 6 hours, in which a station recorded at least ``min_rain_mm``.

    A window's total rainfall never decreases, so alerts are updated but never deleted.
    """

    _SCHEMA = (
        "station_name string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "rain_mm double, n_wet bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, min_rain_mm: float = 50.0
    ) -> None:
        super().__init__(spark, folder)
        key = ["station_name", "window_start"]
        self.results = KeyedTable(spark, f"{folder}/results", self._SCHEMA, key)
        self.min_rain_mm = min_rain_mm

    def _recompute(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            self.facts.around(new_df, margin_days=1)
            .groupBy(READING_KEY)
            .agg(F.max("rain_mm").alias("rain_mm"), F.max(VERSION).alias(VERSION))
            .groupBy("station_name", F.window("observed_at", "24 hours", "6 hours"))
            .agg(
                F.round(F.sum("rain_mm"), 2).alias("rain_mm"),
                F.count("*").alias("n_wet"),
                F.max(VERSION).alias(VERSION),
            )
            .filter(
                (F.col(VERSION) == batch_id) & (F.col("rain_mm") >= self.min_rain_mm)
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )


class RainEvents(_WetReadingsView):
    """Rain events per station. A late reading can extend an event or merge two events."""

    _SCHEMA = (
        "station_name string, start_at timestamp_ntz, end_at timestamp_ntz, "
        "n_wet bigint, rain_mm double, max_rain_mm double, start_date date"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key = ["station_name", "start_at"]
        self.results = KeyedTable(
            spark, f"{folder}/results", self._SCHEMA, key, dated_by="end_at"
        )

    def read(self, key_filter: Column | None = None) -> DataFrame:
        return self.results.current(key_filter).drop("start_date", DATE, MONTH)

    def _recompute(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge the batch's rainfall deltas into the existing events without rebuilding them."""
        current_rain = F.max("rain_mm")
        previous_rain = F.max(F.when(F.col(VERSION) < batch_id, F.col("rain_mm")))
        deltas_df = (
            self.facts.around(new_df)
            .groupBy(READING_KEY)
            .agg(
                previous_rain.isNull().cast("int").alias("n_wet"),
                (current_rain - F.zeroifnull(previous_rain)).alias("rain_mm"),
                current_rain.alias("max_rain_mm"),
            )
            .filter(F.col("rain_mm") > 0)
        )
        existing_df = self._within_reach(new_df).withColumn("is_new", F.lit(False))
        intervals_df = (
            aggregate_rain_bursts(deltas_df)
            .withColumn("is_new", F.lit(True))
            .unionByName(existing_df)
        )

        by_event = Window.partitionBy("station_name", "event")
        changed_df = (
            assign_event_ids(intervals_df)
            .withColumn("changed", F.bool_or("is_new").over(by_event))
            .withColumn(WITHDRAWN, F.col("start_at") > F.min("start_at").over(by_event))
            .filter("changed")
        )
        merged_df = aggregate_events(changed_df).withColumn(WITHDRAWN, F.lit(False))
        tombstones_df = changed_df.filter(F.col(WITHDRAWN) & ~F.col("is_new"))
        events_df = merged_df.unionByName(tombstones_df.select(merged_df.columns))
        return events_df.withColumn("start_date", date_of("start_at"))

    def _within_reach(self, new_df: DataFrame) -> DataFrame:
        """Return the existing events that could merge with new readings from the same station.

        The date predicate is a valid ``key_filter`` because events only grow: if an event overlaps
        a day, so does any row that supersedes it.
        """
        date_ranges = day_ranges(new_df, margin_days=1)
        date_filter = matches_any_range(
            date_ranges, lambda start, _: F.col(MONTH) >= start_of_month(start)
        ) & matches_any_range(
            date_ranges,
            lambda start, end: (F.col(DATE) >= start) & (F.col("start_date") <= end),
        )
        bounds_df = new_df.groupBy("station_name").agg(
            (F.min("observed_at") - interval(EVENT_GAP)).alias("since"),
            (F.max("observed_at") + interval(EVENT_GAP)).alias("until"),
        )
        events_df = self.read(date_filter).join(bounds_df, "station_name")
        return events_df.filter("end_at >= since AND start_at <= until").drop(
            "since", "until"
        )


class StationStatusView(StreamView):
    """Each station's latest two levels, last rainfall time, and time since its last reading.

    The latest snapshot, with one row per station, is the only state, so no readings are retained.
    """

    _SCHEMA = (
        "station_name string, last_at timestamp_ntz, level_m double, prev_at timestamp_ntz, "
        "prev_level_m double, last_rain_at timestamp_ntz, silent_s bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.results = Table(spark, f"{folder}/results", self._SCHEMA)

    def read(self) -> DataFrame:
        return self.results.read(self.results.versions()[-1:]).drop(VERSION)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        observed_at = F.col("observed_at")
        snapshot_df = self.read()
        rain_at = F.when(F.col("rain_mm") > 0, observed_at).alias("last_rain_at")
        readings_df = (
            filter_usable_readings(batch_df)
            .select("station_name", "observed_at", "level_m", rain_at)
            .union(
                snapshot_df.select("station_name", "last_at", "level_m", "last_rain_at")
            )
            .union(
                snapshot_df.select(
                    "station_name", "prev_at", "prev_level_m", "last_rain_at"
                )
            )
        )
        newest_first = Window.partitionBy("station_name").orderBy(F.desc(observed_at))

        def get_nth_latest(rank: int, column: str) -> Column:
            return F.max(F.when(F.col("age") == rank, F.col(column)))

        # Spark applies the top-2 limit within each task before the shuffle, so no single task
        # receives all of a station's readings.
        latest_df = (
            readings_df.groupBy(READING_KEY)
            .agg(F.max("level_m").alias("level_m"))
            .withColumn("age", F.row_number().over(newest_first))
            .filter(F.col("age") <= 2)
            .groupBy("station_name")
            .agg(
                get_nth_latest(1, "observed_at").alias("last_at"),
                get_nth_latest(1, "level_m").alias("level_m"),
                get_nth_latest(2, "observed_at").alias("prev_at"),
                get_nth_latest(2, "level_m").alias("prev_level_m"),
            )
        )
        last_rain_df = readings_df.groupBy("station_name").agg(
            F.max("last_rain_at").alias("last_rain_at")
        )
        staleness_seconds = elapsed(
            F.col("last_at"), readings_df.agg(F.max(observed_at)).scalar()
        )
        self.results.append(
            latest_df.join(last_rain_df, "station_name").withColumn(
                "silent_s", staleness_seconds
            ),
            batch_id,
        )
