"""The collection job: fetch, land, clean, report and store."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.precision import narrow_to_float
from weirline.operators.pruning import run_ids, run_id_predicate
from weirline.operators.readings import extract_readings
from weirline.schemas import UNIT_KEY
from weirline.sinks.database import Database
from weirline.sinks.target import CollectionTarget
from weirline.sources.fetching import DEFAULT_CONCURRENCY, fetch_and_land
from weirline.sources.requests import (
    plan_requests,
    plan_units,
    create_single_run_schedule,
)
from weirline.sources.saved_pages import read_saved_pages
from weirline.sources.transports import Transport
from weirline.storage.scratch import scratch_scope
from weirline.storage.tables import KeyedTable

_UNIT_READINGS_SCHEMA = (
    "run_id bigint, station_id string, station_name string, "
    "observed_at timestamp_ntz, level_m double, rain_mm double"
)


@dataclass(frozen=True)
class Source:
    """The source URL, transport and concurrency limit. The transport handles authentication."""

    address: str
    transport: Transport
    max_concurrency: int = DEFAULT_CONCURRENCY


@dataclass(frozen=True)
class Target(CollectionTarget):
    """An output folder for collected data, with an optional database sink.

    With ``single_precision``, values are stored as 32-bit floats where the downcast is safe.
    """

    database: Database | None = None
    single_precision: bool = False

    def load(self, pages: DataFrame, stations: DataFrame) -> DataFrame:
        """Store new readings from landed pages and upsert the per-unit report.

        Returns the rows inserted into the history. Reloading the same pages is a no-op.
        """
        # Downcasting inspects all of a unit's rain values, and the database skips infinite ones.
        first_rain = not (self.single_precision or self.database)
        with scratch_scope():
            result = extract_readings(pages, stations, first_rain)
            batch = (
                narrow_to_float(result.readings)
                if self.single_precision
                else result.readings
            )
            inserted = self.history.append_new(batch)
            if self.database:
                self.database.append_new(batch)
            self.report.upsert(result.units)
        return inserted

    def report_of(self, runs: DataFrame) -> DataFrame:
        """Return the stored report for the given runs."""
        return self.report.current(run_id_predicate(runs))


def collect(
    runs: DataFrame, stations: DataFrame, source: Source, target: Target
) -> DataFrame:
    """Collect level and rain readings for all stations and runs, and return the inserted rows.

    A station failure affects only that station's readings and is recorded in the report. A write
    failure raises. Retrying an interrupted call completes the work without creating duplicates.
    """
    requests = plan_requests(runs, stations, source.address)
    pages = fetch_and_land(
        requests, source.transport, target.landing, source.max_concurrency
    )
    return target.load(pages, stations)


def collect_live(
    stations: DataFrame, source: Source, target: Target, as_of: datetime | None = None
) -> DataFrame:
    """Collect yesterday's and today's readings as a new run, and return that run's report.

    Pass the ``as_of`` of an interrupted run to resume it, or an earlier time to collect other days.
    """
    run = create_single_run_schedule(target.spark, as_of or datetime.now())
    target.registry.append(stations)
    target.runs.upsert(run.withColumn("landing", F.lit("pages")))
    collect(run, stations, source, target)
    return target.report_of(run)


def ingest_folder(
    folder: str, runs: DataFrame, stations: DataFrame, path: str
) -> DataFrame:
    """Load readings from a folder of saved pages into a table, and report on every planned unit.

    Rows are upserted by unit key, so re-ingesting a folder creates no duplicates.
    """
    spark = stations.sparkSession
    pages = read_saved_pages(spark, folder, run_ids(runs))
    result = extract_readings(pages, stations, in_place=True)
    KeyedTable(spark, path, _UNIT_READINGS_SCHEMA, UNIT_KEY).upsert(result.readings)
    return result.report(plan_units(runs, stations))
