"""A daily summary table that is refreshed incrementally from the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.analytics.series import (
    DAY_KEYS,
    deduplicate_by_day,
    filter_usable_readings,
)
from weirline.operators.pruning import filter_to_station_days
from weirline.schemas import STATION_DAY_KEY
from weirline.sinks.history import History
from weirline.storage.scratch import scratch_scope
from weirline.storage.tables import VERSION, WITHDRAWN, KeyedTable

_SUMMARY_SCHEMA = (
    "station_name string, observed_date date, n_readings bigint, n_added bigint, "
    "min_level_m double, max_level_m double, mean_level_m double, rain_mm double"
)


class DailyTotals(KeyedTable):
    """One row per station-day. Version N of this table reflects version N of its history."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _SUMMARY_SCHEMA, STATION_DAY_KEY)

    @scratch_scope()
    def refresh(self, history: History) -> DataFrame:
        """Recompute and return the station-days with new readings since the last refresh.

        ``n_added`` counts the new readings. The refresh is idempotent: affected days are recomputed
        in full, and the table version acts as the checkpoint.
        """
        start_version = self.next_version()
        versions = history.versions()
        new_versions = [version for version in versions if version >= start_version]
        if not new_versions:
            return self.read([]).drop(VERSION, WITHDRAWN)
        readings = filter_usable_readings(history.read(new_versions))
        if start_version:
            readings = filter_to_station_days(history.read(versions), readings)
        totals = (
            deduplicate_by_day(readings)
            .groupBy(DAY_KEYS)
            .agg(
                F.count("*").alias("n_readings"),
                F.count_if(F.col(VERSION) >= start_version).alias("n_added"),
                F.min("level_m").alias("min_level_m"),
                F.max("level_m").alias("max_level_m"),
                F.avg("level_m").alias("mean_level_m"),
                F.sum("rain_mm").alias("rain_mm"),
            )
        )
        return self.read([self.upsert(totals, new_versions[-1])]).drop(
            VERSION, WITHDRAWN
        )
