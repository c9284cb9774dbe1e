"""Replay a stored table as a stream to backfill a streaming view from existing data."""

import math

from pyspark.sql import DataFrame, SparkSession

from weirline.storage.arrivals import FileLedger
from weirline.storage.folders import Folder
from weirline.storage.tables import VERSION, Table


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, folder: str, batches: int = 3
) -> DataFrame:
    """Stream the Parquet table at ``path`` in up to ``batches`` micro-batches, then any new data.

    A directory is streamed in place. Spark cannot stream a single-file table, so the file is split
    into a staging table under ``folder`` and restaged whenever it has changed. In both cases the
    source path stays the same for the lifetime of a checkpoint.
    """
    staging_table = Table(spark, f"{folder}/inbox", schema)
    if staging_table.versions() or Folder(spark, path).is_file():
        ledger = FileLedger(spark, f"{folder}/files")
        for load_id in sorted(
            set(ledger.loads_of(path)) - set(staging_table.versions())
        ):
            load_df = ledger.rows_of(load_id, schema)
            n_files = batches * spark.sparkContext.defaultParallelism
            staging_table.append(load_df, load_id, load_df.count() // n_files + 1)
        path = staging_table.folder.path
        schema = f"{schema}, {VERSION} bigint"
    n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", max(math.ceil(n_files / batches), 1)
    )
    return reader.schema(schema).parquet(path).drop(VERSION)
