"""Versioned Parquet tables with atomic writes and immutable data files.

Each write is staged and then renamed to ``version=N``. Partial writes are never visible, and if
two writers try to commit the same version, only one succeeds. The layout is ordinary partitioned
Parquet, so ``spark.read.parquet(path)`` reads every row ever written.

Streaming writes create an unbounded number of versions, so every 16 versions are compacted into
one ``fold=`` directory, every 16 of those into a larger one, and so on. The original versions are
retained, but reads prefer the compacted data in order to open fewer files.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from weirline.functions.clock import date_of, start_of_month
from weirline.schemas import DATE, MONTH
from weirline.storage.folders import Folder

VERSION = "version"
WITHDRAWN = "withdrawn"
FOLD = 16
# Keep Parquet pages small so that date filters can skip more data at the page level.
_PARQUET_PAGE_ROWS = 4096


class Table:
    """An append-only table with a declared schema. Reads return no rows before the first write.

    If ``dated_by`` names a timestamp column, the table also stores its date and is partitioned by
    its month. Spark pushes date filters down to Parquet, but not ``timestamp_ntz`` filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> None:
        if dated_by:
            schema = f"{schema}, {DATE} date, {MONTH} date"
            partition_by = [*partition_by, MONTH]
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.dated_by = dated_by

    def versions(self) -> list[int]:
        """Return committed versions, oldest first. Raise if the folder has unexpected entries."""
        matches = [
            re.fullmatch(rf"{VERSION}=(\d+)", name) for name in self.folder.names()
        ]
        if not all(matches):
            raise ValueError(
                f"{self.folder.path} holds entries that are not table versions"
            )
        return sorted(int(match[1]) for match in matches)

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return max(self.versions(), default=-1) + 1

    def append(
        self, rows: DataFrame, version: int | None = None, max_rows_per_file: int = 0
    ) -> int:
        """Commit ``rows`` as a version, by default the next one. Fail if that version exists.

        For optimistic concurrency control, a read-modify-write caller should get
        :meth:`next_version` before reading, so that a concurrent commit causes a failure instead
        of being missed. ``max_rows_per_file`` caps the rows in each file; 0 means no limit.
        """
        version = self.next_version() if version is None else version
        if self.dated_by and MONTH not in rows.columns:
            rows = rows.withColumns(
                {DATE: date_of(self.dated_by), MONTH: start_of_month(self.dated_by)}
            )
        typed_df = rows.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        self._publish(
            typed_df, self.folder.child(f"{VERSION}={version}"), max_rows_per_file
        )
        for block in _get_compaction_ranges(version):
            self._fold(block)
        return version

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), including the ``version`` column."""
        remaining_versions, compacted_dirs = (
            set(self.versions() if versions is None else versions),
            [],
        )
        if len(remaining_versions) >= FOLD:
            committed_versions = set(self.versions())
            for block in sorted(self._folded_blocks(), key=len, reverse=True):
                if (
                    covered := committed_versions.intersection(block)
                ) and covered <= remaining_versions:
                    remaining_versions -= covered
                    compacted_dirs.append(_format_compaction_name(block))
        df = self._scan(
            self.folder,
            [f"{VERSION}={version}" for version in sorted(remaining_versions)],
        )
        return (
            df.unionByName(self._scan(self._folds, compacted_dirs).drop("fold"))
            if compacted_dirs
            else df
        )

    def partition_values(self, column: str) -> list[int]:
        """Parse the sorted integer values of the innermost partition column from file paths."""
        matches = (
            re.search(rf"/{column}=(-?\d+)/[^/]*$", path)
            for path in self.read().inputFiles()
        )
        return sorted({int(match[1]) for match in matches})

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. A version is never split across micro-batches."""
        self.folder.create()
        return self.spark.readStream.schema(self._versioned_schema()).parquet(
            self.folder.path
        )

    @property
    def _folds(self) -> Folder:
        return self.folder.child("_folds")

    def _folded_blocks(self) -> list[range]:
        bounds = (map(int, re.findall(r"\d+", name)) for name in self._folds.names())
        return [range(first, last + 1) for first, last in bounds]

    def _fold(self, block: range) -> None:
        if not (
            compacted_dir := self._folds.child(_format_compaction_name(block))
        ).exists():
            self._folds.create()
            df = self.read([version for version in self.versions() if version in block])
            self._publish(df.hint("rebalance", *self.partition_by), compacted_dir)

    def _publish(
        self, rows: DataFrame, target: Folder, max_rows_per_file: int = 0
    ) -> None:
        staging_dir = self.folder.staging()
        options = {"maxRecordsPerFile": max_rows_per_file}
        if self.dated_by:
            rows = rows.sortWithinPartitions(*self.partition_by, DATE)
            options["parquet.page.row.count.limit"] = _PARQUET_PAGE_ROWS
        rows.write.options(**options).parquet(
            staging_dir.path, partitionBy=self.partition_by
        )
        staging_dir.move_to(target)

    def _scan(self, base_dir: Folder, dir_names: list[str]) -> DataFrame:
        schema = self._versioned_schema()
        if not dir_names:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).filter(F.lit(False)).select(null_columns)
        paths = [f"{base_dir.path}/{name}" for name in dir_names]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_dir.path)
            .parquet(*paths)
        )

    def _versioned_schema(self) -> StructType:
        """Return the schema with partition columns last, in directory order, as streams require."""
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        partition_fields = [self.schema[name] for name in self.partition_by]
        return StructType(
            [*data_fields, StructField(VERSION, LongType()), *partition_fields]
        )


class KeyedTable(Table):
    """A merge-on-read table in which new rows for a key supersede that key's earlier rows.

    Upsert cost scales with the size of the change, not of the table. A row whose ``withdrawn``
    column is true is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: str | None = None,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, {WITHDRAWN} boolean", dated_by=dated_by
        )
        self.key = list(key)

    def upsert(self, rows: DataFrame, version: int | None = None) -> int:
        """Commit ``rows``, superseding any existing rows with the same keys."""
        if WITHDRAWN not in rows.columns:
            rows = rows.withColumn(WITHDRAWN, F.lit(False))
        return self.append(rows, version)

    def current(self, key_filter: Column | None = None) -> DataFrame:
        """Return the latest rows for each key, excluding deleted keys.

        ``key_filter`` limits the scan. If it matches a row, it must also match the rows that
        supersede it. Any predicate on key columns meets this requirement.
        """
        versions = self.versions()
        predicate = F.lit(True) if key_filter is None else key_filter
        df = self.read(versions).filter(predicate & ~F.col(WITHDRAWN))
        if len(versions) > 1:
            # Skip the first version: it supersedes nothing and is usually by far the largest.
            latest_versions_df = (
                self.read(versions[1:])
                .filter(predicate)
                .groupBy([F.col(name).alias(f"new_{name}") for name in self.key])
                .agg(F.max(VERSION).alias("new_version"))
            )
            key_conditions = [F.col(name) == F.col(f"new_{name}") for name in self.key]
            is_superseded = [*key_conditions, F.col(VERSION) < F.col("new_version")]
            df = df.join(latest_versions_df, is_superseded, "left_anti")
        return df.drop(VERSION, WITHDRAWN)


def _get_compaction_ranges(last_version: int) -> Iterator[range]:
    """Split versions 1 to ``last_version`` into the fewest ranges sized in powers of ``FOLD``.

    A remainder of fewer than ``FOLD`` versions is omitted. Version 0 is excluded because it is
    often a bulk import of the full history.
    """
    start = 1
    while start + FOLD - 1 <= last_version:
        size = FOLD
        while start + size * FOLD - 1 <= last_version:
            size *= FOLD
        yield range(start, start + size)
        start += size


def _format_compaction_name(block: range) -> str:
    return f"fold={block[0]}to{block[-1]}"
