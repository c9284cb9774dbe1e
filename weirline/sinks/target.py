"""Output tables of the collection job, stored under one folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from weirline.schemas import COLLECTION_RUNS, STATIONS, UNIT_KEY
from weirline.sinks.history import Corrections, History
from weirline.sources.fetching import get_landing_table
from weirline.storage.tables import KeyedTable, Table

_REPORT_SCHEMA = (
    "run_id bigint, station_id string, status string, n_rows bigint, "
    "first_at timestamp_ntz, last_at timestamp_ntz"
)


@dataclass(frozen=True)
class CollectionTarget:
    """Tables holding a collection's run metadata, raw responses and processed readings."""

    spark: SparkSession
    folder: str

    @property
    def registry(self) -> Table:
        """Station registry snapshots for each live run; the latest version is current."""
        return Table(self.spark, f"{self.folder}/registry", STATIONS)

    @property
    def runs(self) -> KeyedTable:
        """The start time of each live run."""
        return KeyedTable(
            self.spark, f"{self.folder}/runs", COLLECTION_RUNS, ["run_id"]
        )

    @property
    def landing(self) -> Table:
        """The landing table of all source responses."""
        return get_landing_table(self.spark, f"{self.folder}/landing")

    @property
    def report(self) -> KeyedTable:
        """The status and row count of every unit."""
        return KeyedTable(self.spark, f"{self.folder}/report", _REPORT_SCHEMA, UNIT_KEY)

    @property
    def history(self) -> History:
        """Readings as originally loaded, without corrections."""
        return History(self.spark, f"{self.folder}/history")

    @property
    def corrections(self) -> Corrections:
        """Readings inserted or updated after the original load."""
        return Corrections(self.spark, f"{self.folder}/corrections")
