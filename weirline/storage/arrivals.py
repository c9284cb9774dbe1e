"""Track which files of an input table have been ingested, for incremental loading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirline.storage.tables import VERSION, Table

_FILE_KEY_COLUMNS = ["path", "length", "modified_ms"]


class FileLedger(Table):
    """Ledger of one Parquet table's files, grouped into *loads*. A load's ID is its version.

    Each load is recorded before it is processed, so a restarted job sees the same loads.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "path string, length bigint, modified_ms bigint")

    def loads_of(self, table_path: str) -> list[int]:
        """Return load IDs covering each current file exactly once, recording a new load if needed.

        A load is invalidated once any of its files is rewritten or deleted.
        """
        listing = self.spark.read.format("binaryFile").load(
            table_path, recursiveFileLookup=True
        )
        current_files = listing.select(
            "path", "length", F.unix_millis("modificationTime")
        ).toDF(*_FILE_KEY_COLUMNS)
        if load_ids := self.versions():
            is_superseded = F.col(VERSION) < F.max(VERSION).over(
                Window.partitionBy(_FILE_KEY_COLUMNS)
            )
            stale_loads = (
                self.read(load_ids)
                .join(
                    current_files.withColumn("present", F.lit(True)),
                    _FILE_KEY_COLUMNS,
                    "left",
                )
                .select(
                    F.when(F.col("present").isNull() | is_superseded, F.col(VERSION))
                )
            )
            load_ids = sorted(
                set(load_ids)
                - {load_id for (load_id,) in stale_loads.distinct().collect()}
            )
        untracked_files = current_files.join(
            self.read(load_ids), _FILE_KEY_COLUMNS, "left_anti"
        )
        return (
            load_ids
            if untracked_files.isEmpty()
            else [*load_ids, self.append(untracked_files)]
        )

    def rows_of(self, load_id: int, schema: str) -> DataFrame:
        """Read the Parquet files of one load with the given schema."""
        paths = [path for (path,) in self.read([load_id]).select("path").collect()]
        return self.spark.read.schema(schema).parquet(*paths)
