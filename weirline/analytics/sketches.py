"""Approximate percentiles and distinct counts using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.analytics.series import filter_usable_readings
from weirline.functions.clock import date_of
from weirline.schemas import READING_KEY, READINGS
from weirline.storage.arrivals import FileLedger
from weirline.storage.tables import Table

DURATION_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Gives a relative rank error of 0.2 percent.
_QUANTILE_ACCURACY = 500
# 2^14 registers: 16 kB at most, and a standard error of 0.8 percent.
_REGISTER_BITS = 14


def compute_duration_curves(
    readings: DataFrame, percents: Sequence[int] = DURATION_PERCENTS
) -> DataFrame:
    """Compute approximate level percentiles per station, over all rows with a finite level."""
    quantiles = [percent / 100 for percent in percents]
    return (
        filter_usable_readings(readings)
        .groupBy("station_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("level_m", quantiles, _QUANTILE_ACCURACY).alias(
                "levels"
            ),
        )
        .select(
            "station_name",
            "n_rows",
            F.posexplode("levels").alias("position", "level_m"),
        )
        .withColumn("pct", F.get(F.lit(list(percents)), F.col("position")))
        .select("station_name", "pct", "n_rows", "level_m")
    )


class DailySketches(Table):
    """HyperLogLog sketches of each day's stations and observations.

    Sketches are mergeable, so each load is processed once and queries never rescan the history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "observed_date date, n_rows bigint, stations binary, observations binary"
        )
        super().__init__(spark, f"{folder}/sketches", schema)
        self.ledger = FileLedger(spark, f"{folder}/files")

    def catch_up(self, table_path: str) -> list[int]:
        """Build sketches for new readings files at ``table_path`` and return all load numbers."""
        loads = self.ledger.loads_of(table_path)
        for load_no in sorted(set(loads) - set(self.versions())):
            self._add(self.ledger.rows_of(load_no, READINGS), load_no)
        return loads

    def _add(self, readings: DataFrame, load_no: int) -> None:
        sketches = readings.groupBy(date_of().alias("observed_date")).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("station_name"), _REGISTER_BITS).alias(
                "stations"
            ),
            F.hll_sketch_agg(F.xxhash64(*READING_KEY), _REGISTER_BITS).alias(
                "observations"
            ),
        )
        self.append(sketches, load_no)

    def estimates(self, loads: Sequence[int]) -> DataFrame:
        """Return exact row counts and approximate distinct station and observation counts.

        Counts are rolled up by day, month and all time.
        """
        day = F.col("observed_date").cast("string")
        periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
        return (
            self.read(loads)
            .withColumn("period_label", F.explode(periods))
            .groupBy("period_label")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("n_stations"),
                F.hll_sketch_estimate(F.hll_union_agg("observations")).alias(
                    "n_observations"
                ),
            )
        )
