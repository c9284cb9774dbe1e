"""The append-only readings history and the corrections applied on top of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from weirline.operators.keys import LOAD_ORDER, first_per_key, new_rows
from weirline.operators.pruning import (
    prune_to_batch_dates,
    filter_to_station_days,
    station_days,
)
from weirline.schemas import (
    DATE,
    MONTH,
    READING_COLUMNS,
    READING_KEY,
    READINGS,
    STATION_DAY_KEY,
)
from weirline.storage.scratch import scratch_scope
from weirline.storage.tables import VERSION, KeyedTable, Table

_CORRECTION_SCHEMA = (
    "action string, run_id bigint, old_level_m double, old_rain_mm double"
)


class History(Table):
    """Parquet table of readings, organised by month and date.

    The first write wins for each station name and timestamp.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = READINGS) -> None:
        super().__init__(spark, path, schema, dated_by="observed_at")

    def adopt(self, readings: DataFrame) -> None:
        """Seed the table with an unmodified copy of ``readings``. No-op if any version exists."""
        if not self.versions():
            self.append(readings, version=0)

    def append_new(
        self, batch: DataFrame, order: Sequence[str | Column] = LOAD_ORDER
    ) -> DataFrame:
        """Insert the batch's first row for each key (station name, timestamp) not yet stored.

        Returns the inserted rows, read back from storage. Only station-days present in the batch
        are compared, so cost scales with batch size rather than history size. The load is
        idempotent: reloading a batch inserts nothing.
        """
        version = self.next_version()
        rows_to_insert = first_per_key(batch, order=order)
        with scratch_scope():
            if version:
                rows_to_insert = new_rows(
                    rows_to_insert, filter_to_station_days(self.read(), batch)
                )
            return self.readings([self.append(rows_to_insert, version)])

    def readings(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Return the stored readings for the given versions (all by default)."""
        return self.read(versions).drop(VERSION, DATE, MONTH)

    def around(self, batch: DataFrame, margin_days: int = 0) -> DataFrame:
        """Return rows within ``margin_days`` of the batch's station-days, including ``version``."""
        pruned_history = prune_to_batch_dates(self.read(), batch, margin_days)
        return pruned_history.join(
            station_days(batch, margin_days), STATION_DAY_KEY, "left_semi"
        )


class Corrections(KeyedTable):
    """Table of corrected readings, each with its ``action``, run ID and previous values."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{READINGS}, {_CORRECTION_SCHEMA}"
        super().__init__(spark, path, schema, READING_KEY, dated_by="observed_at")

    def over(self, readings: DataFrame, key_filter: Column | None = None) -> DataFrame:
        """Return ``readings`` merged with the corrections, which replace rows with the same key."""
        corrected = self.current(key_filter).select(READING_COLUMNS)
        unchanged = readings.join(corrected, READING_KEY, "left_anti")
        return unchanged.select(READING_COLUMNS).union(corrected)
