"""Read the input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.schemas import INPUT_TABLES, STATIONS
from weirline.sinks.target import CollectionTarget
from weirline.storage.folders import Folder
from weirline.storage.tables import VERSION


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the station registry from Parquet, or from a ``.csv`` path with a header row.

    IDs stay strings, because ``01008`` and ``1008`` are different stations. A CSV registry is
    maintained by hand, so it is rejected if it has an empty cell or a duplicate ID.
    """
    reader = spark.read.schema(STATIONS)
    if not path.rstrip("/").lower().endswith(".csv"):
        return reader.parquet(path)
    stations = reader.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    count_exprs = F.expr("count(*) n_rows"), F.expr(
        f"count({', '.join(stations.columns)}) n_whole"
    )
    invalid_row = (
        stations.groupBy("station_id")
        .agg(*count_exprs)
        .filter("n_rows > 1 OR n_whole = 0")
        .first()
    )
    if invalid_row:
        reason = "is listed twice" if invalid_row.n_rows > 1 else "has an empty cell"
        raise ValueError(f"Station {invalid_row.station_id!r} {reason} in {path}")
    return stations


@dataclass(frozen=True)
class ParquetTableSource:
    """Reader for a folder of tables, each a Parquet file or folder named ``<table>.parquet``.

    Stations, runs, pages and readings can also be read from a collection target folder.
    """

    spark: SparkSession
    folder: str

    @property
    def stations(self) -> DataFrame:
        """The station registry: ID, the name under which readings are stored, and list position."""
        if target := self._collected("stations"):
            return target.registry.read(target.registry.versions()[-1:]).drop(VERSION)
        return read_registry(self.spark, self.path("stations"))

    @property
    def collection_runs(self) -> DataFrame:
        """The run schedule, with each run's start time and landing format."""
        if target := self._collected("collection_runs"):
            return target.runs.current()
        return self._read("collection_runs")

    @property
    def source_responses(self) -> DataFrame:
        """Recorded responses from the remote source, keyed by URL."""
        return self._read("source_responses")

    @property
    def raw_pages(self) -> DataFrame:
        """Landed HTML pages. May contain duplicates."""
        if target := self._collected("raw_pages"):
            return target.landing.read().drop(VERSION)
        return self._read("raw_pages")

    @property
    def damaged_pages(self) -> DataFrame:
        """Saved pages, most of them with malformed HTML."""
        return self._read("damaged_pages")

    @property
    def http_exchanges(self) -> DataFrame:
        """Raw HTTP responses from the source, including redirects and compression, keyed by URL."""
        return self._read("http_exchanges")

    @property
    def series_rows(self) -> DataFrame:
        """Table rows landed as string cells. May contain duplicates."""
        return self._read("series_rows")

    @property
    def readings(self) -> DataFrame:
        """Historical readings. May contain multiple rows for the same name and timestamp."""
        if target := self._collected("readings"):
            return target.corrections.over(target.history.readings())
        return self._read("readings")

    @property
    def reading_reviews(self) -> DataFrame:
        """Operator labels indicating whether individual level readings were sensor faults."""
        return self._read("reading_reviews")

    def runs(self, landing_type: str) -> DataFrame:
        """Return the runs with the given landing type: ``pages``, ``cells`` or ``due`` (pending)."""
        return self.collection_runs.filter(F.col("landing") == landing_type)

    def path(self, table_name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table_name}.parquet"

    def _collected(self, table_name: str) -> CollectionTarget | None:
        """Return the folder as a collection target if it is one and has no ``<table>.parquet``."""
        target = CollectionTarget(self.spark, self.folder)
        parquet_exists = Folder(self.spark, self.path(table_name)).exists()
        return None if parquet_exists or not target.history.folder.exists() else target

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table_name]).parquet(
            self.path(table_name)
        )
