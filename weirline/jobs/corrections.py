"""Apply changes that insert-only loads cannot: deduplication, late-arriving rain, corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.analytics.series import (
    deduplicate_sorted,
    merge_duplicate_readings,
    filter_usable_readings,
)
from weirline.functions.clock import date_of, start_of_month
from weirline.functions.numbers import differs, valid_rain_or_null
from weirline.operators.keys import first_per_key, latest_source_readings
from weirline.operators.partitioning import has_hot_key
from weirline.operators.pruning import (
    day_ranges,
    date_range_predicate,
    filter_to_station_days,
)
from weirline.schemas import DATE, MONTH, READING_COLUMNS, READING_KEY, READINGS
from weirline.sinks.history import History
from weirline.sinks.target import CollectionTarget
from weirline.storage.scratch import scratch_scope
from weirline.storage.tables import VERSION


def compact_history(readings: DataFrame, path: str) -> DataFrame:
    """Deduplicate the history by station name and timestamp into a new table, and return it.

    The write is atomic and never overwrites an existing table.
    """
    compacted = History(readings.sparkSession, path, f"{READINGS}, n_merged bigint")
    if compacted.versions():
        raise FileExistsError(f"{path} already holds a table")
    compacted.append(_deduplicate_and_partition_by_date(readings), version=0)
    return compacted.readings()


class CorrectedHistory(CollectionTarget):
    """A target's history, deduplicated by station name and timestamp, with corrections applied.

    Only corrected readings are written, in one atomic commit, so an interrupted job is safe to
    rerun. Corrections do not modify the underlying history, which continues to receive appends.
    """

    def adopt(self, readings: DataFrame) -> None:
        """Seed the history with existing readings. No-op if it already contains data."""
        self.history.adopt(readings)

    @scratch_scope()
    def fill_late_rain(self, batch: DataFrame) -> None:
        """Fill null rain values in stored readings with the first valid value from the batch."""
        version = self.corrections.next_version()
        incoming = first_per_key(
            batch.filter(valid_rain_or_null(F.col("rain_mm")).isNotNull())
        )
        missing_rain = self._stored_around(batch).filter(F.col("old_rain_mm").isNull())
        filled = incoming.join(missing_rain, READING_KEY).withColumns(
            {"level_m": F.col("old_level_m"), "action": F.lit("update")}
        )
        self.corrections.upsert(filled, version)

    @scratch_scope()
    def apply_corrections(
        self, batch: DataFrame, order: Sequence[str] | None = None
    ) -> None:
        """Upsert the batch, inserting new readings and updating null or changed values.

        Duplicates are resolved by taking the first row by ``order``, by default the latest run's.
        Differences within tolerance are ignored, and null rain never overwrites a stored value.
        """

        def should_update(name: str) -> Column:
            new, old = F.col(name), F.col(f"old_{name}")
            return (new.isNotNull() & old.isNull()) | differs(new, old)

        def resolve(name: str) -> Column:
            return F.when(should_update(name), F.col(name)).otherwise(
                F.col(f"old_{name}")
            )

        version = self.corrections.next_version()
        action = F.when(F.col("old_level_m").isNull(), "insert").otherwise("update")
        changes = (
            latest_source_readings(batch, order)
            .join(self._stored_around(batch), READING_KEY, "left")
            .filter(should_update("level_m") | should_update("rain_mm"))
            .withColumns(
                {
                    "level_m": resolve("level_m"),
                    "rain_mm": resolve("rain_mm"),
                    "action": action,
                }
            )
        )
        self.corrections.upsert(changes, version)

    def readings(self) -> DataFrame:
        """Return all readings with corrections applied."""
        return self.corrections.over(merge_duplicate_readings(self.history.readings()))

    def amendments(self) -> DataFrame:
        """Return the current values and latest action for every corrected reading."""
        corrected = self.corrections.read().filter(F.col("action").isNotNull())
        return first_per_key(corrected, order=[F.desc(VERSION)])

    def _stored_around(self, batch: DataFrame) -> DataFrame:
        stored = filter_to_station_days(self.history.read(), batch).select(
            READING_COLUMNS
        )
        stored = merge_duplicate_readings(stored)
        if self.corrections.versions():
            stored = self.corrections.over(
                stored, date_range_predicate(day_ranges(batch))
            )
        return stored.select(
            *READING_KEY,
            F.col("level_m").alias("old_level_m"),
            F.col("rain_mm").alias("old_rain_mm"),
        )


def _deduplicate_and_partition_by_date(readings: DataFrame) -> DataFrame:
    """Deduplicate and range-partition by date, so each task writes to few month partitions."""
    date_columns = {MONTH: start_of_month(), DATE: date_of()}
    keys = [*date_columns, "station_name"]
    usable = filter_usable_readings(readings).withColumns(date_columns)
    if has_hot_key(usable, keys):
        merged = merge_duplicate_readings(readings).withColumns(date_columns)
        return merged.repartitionByRange(*keys).sortWithinPartitions(keys)
    return deduplicate_sorted(usable.repartitionByRange(*keys), keys, "observed_at")
