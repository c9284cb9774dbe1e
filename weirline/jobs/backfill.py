"""Backfill the history from all landed data, and retract bad runs."""

from collections.abc import Sequence
from itertools import batched, dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.operators.keys import union_batches
from weirline.operators.partitioning import broadcast_if_small
from weirline.operators.pruning import prune_to_batch_dates, run_ids, run_id_predicate
from weirline.operators.readings import extract_readings, readings_from_cells
from weirline.schemas import READING_KEY, READINGS
from weirline.sinks.history import History
from weirline.storage.scratch import materialize, scratch_scope
from weirline.storage.tables import VERSION, KeyedTable, Table

_LINEAGE_READINGS_SCHEMA = (
    f"{READINGS}, run_id bigint, station_id string, landed_as string"
)
_RUNS_PER_LOAD = 32


def union_landed_readings(
    pages: DataFrame, cells: DataFrame, stations: DataFrame, first_rain: bool = False
) -> DataFrame:
    """Union readings from landed pages and cells, recording the landing type in ``landed_as``."""
    batches = {
        "pages": extract_readings(pages, stations, first_rain).readings,
        "cells": readings_from_cells(cells, stations, first_rain=first_rain),
    }
    return union_batches(batches, "landed_as")


class LineageHistory(History):
    """A history that tracks each reading's source run and station, and excludes retracted runs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/history", _LINEAGE_READINGS_SCHEMA)
        self.retracted = Table(spark, f"{folder}/retracted_runs", "run_id bigint")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        df = super().read(versions)
        return (
            df.filter(~run_id_predicate(self.retracted.read()))
            if self.retracted.versions()
            else df
        )


class Backfill:
    """Manages a history with lineage, a ledger of loaded runs, and a table of removed readings."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.history = LineageHistory(spark, folder)
        self.ledger = Table(spark, f"{folder}/loaded_runs", "run_id bigint")
        key = [*READING_KEY, "run_id"]
        self.removed = KeyedTable(
            spark, f"{folder}/removed", _LINEAGE_READINGS_SCHEMA, key
        )

    def run(
        self,
        pages: DataFrame,
        cells: DataFrame,
        stations: DataFrame,
        runs_per_load: int = _RUNS_PER_LOAD,
    ) -> DataFrame:
        """Load the runs that are neither loaded nor retracted, oldest first; return the history.

        The ledger is written after the history. If the job fails between the two writes, the retry
        reprocesses one batch and skips its readings, which are already stored.
        """
        landed = run_ids(pages.select("run_id").union(cells.select("run_id")))
        processed = set(
            run_ids(self.ledger.read().union(self.history.retracted.read()))
        )
        for batch in batched(
            (run for run in landed if run not in processed), runs_per_load
        ):
            self._load(batch, pages, cells, stations)
            self.ledger.append(
                pages.sparkSession.tvf.explode(F.lit(list(batch))).toDF("run_id")
            )
        return self.history.readings()

    @scratch_scope()
    def retract(
        self, runs: DataFrame, pages: DataFrame, cells: DataFrame, stations: DataFrame
    ) -> None:
        """Retract the readings of ``runs`` and replace them from other landed runs where possible.

        The readings are archived in ``removed``, then soft-deleted atomically by marking the runs
        as retracted. Only runs loaded later are reprocessed, and only for the affected station
        names, since an earlier run would already have taken precedence. Each step is idempotent,
        so an interrupted call is safe to retry.
        """
        is_retracted = run_id_predicate(runs)
        if set(run_ids(runs)) - set(run_ids(self.history.retracted.read())):
            self.removed.upsert(self.history.readings().filter(is_retracted))
            self.history.retracted.append(runs)
        names = self.removed.current(is_retracted).select("station_name").distinct()
        affected = materialize(
            stations.join(names, "station_name", "left_semi"), "affected"
        )
        if affected.isEmpty():
            return
        retracted = set(run_ids(self.history.retracted.read()))
        loaded = [
            run
            for _, run in sorted(self.ledger.read().select(VERSION, "run_id").collect())
        ]
        cells = cells.join(broadcast_if_small(affected), "station_id", "left_semi")
        later_runs = dropwhile(lambda run: run not in retracted, loaded)
        for batch in batched(
            (run for run in later_runs if run not in retracted), _RUNS_PER_LOAD
        ):
            self._load(batch, pages, cells, affected)

    def retractions(self, runs: DataFrame) -> DataFrame:
        """Report whether each reading from the retracted ``runs`` was deleted or replaced."""
        columns = ("run_id", "level_m", "rain_mm")
        renames = {name: f"old_{name}" for name in columns}
        removed = self.removed.current(run_id_predicate(runs)).select(
            *READING_KEY, *columns
        )
        current = prune_to_batch_dates(self.history.read(), removed).select(
            *READING_KEY, *columns
        )
        action = (
            F.when(F.col("run_id").isNull(), "delete")
            .otherwise("replace")
            .alias("action")
        )
        joined = removed.withColumnsRenamed(renames).join(current, READING_KEY, "left")
        return joined.select(
            "station_name", "observed_at", action, *renames.values(), *columns
        )

    @scratch_scope()
    def _load(
        self,
        runs: Sequence[int],
        pages: DataFrame,
        cells: DataFrame,
        stations: DataFrame,
    ) -> None:
        in_batch = F.col("run_id").isin(*runs)
        pages_first = F.col("landed_as") != "pages"
        landed = pages.filter(in_batch), cells.filter(in_batch)
        batch = union_landed_readings(*landed, stations, first_rain=True)
        order = ("run_id", "station_order", pages_first, "level_row_no", "rain_row_no")
        self.history.append_new(batch, order)
