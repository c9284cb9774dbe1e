"""Materialized views maintained incrementally from a stream.

Readings can arrive weeks late and must not be dropped, so no watermark could evict rows from
Spark's state store, which would grow to hold the full history. State is therefore kept in Parquet
tables, and each micro-batch reads only the part it affects. The batch ID is used as the table
version, which makes writes idempotent when a batch is replayed after a restart.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirline.storage.tables import KeyedTable, Table


def start_foreach_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``every`` is a trigger interval such as ``"1 minute"``. If it is omitted, the query processes
    all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


class StreamView(ABC):
    """A result table and its streaming checkpoint, which must be kept together in one folder."""

    results: Table

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if there is one."""
        return start_foreach_batch_query(
            stream_df, self.absorb, f"{self.folder}/checkpoint", every
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the results."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the results, skipping it if it is already committed."""
        if batch_id not in self.results.versions():
            self._write(batch_df, batch_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current results."""

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit version ``batch_id`` of the results."""


class RecomputedView(StreamView):
    """A view that persists its input in a fact table and recomputes the keys each batch affects."""

    facts: Table
    results: KeyedTable

    def read(self) -> DataFrame:
        return self.results.current()

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in self.facts.versions():
            self.facts.append(self._facts_of(batch_df), batch_id)
        self.results.upsert(
            self._recompute(self.facts.read([batch_id]), batch_id), batch_id
        )

    @abstractmethod
    def _facts_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to append to the fact table for a micro-batch."""

    @abstractmethod
    def _recompute(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the result rows for every key affected by the facts in ``new_df``."""
