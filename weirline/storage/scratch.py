"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weirline.session import shuffle_partitions
from weirline.storage.folders import TemporaryFolder

_WRITE_SETTINGS = {
    # Clean up shuffle files as soon as a write finishes, without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size: each batch sent to Python is held in several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It is kept until the enclosing :func:`scratch_scope` ends, or else the application.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), f"weirline-{label}")
    if cleanup_stack := _cleanups.get():
        cleanup_stack.callback(folder.discard)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Evaluate ``df`` once, write it to a scratch table and return that table.

    Unlike a cache, the table survives executor loss and truncates the lineage. Its size is also
    known, so Spark broadcasts it in later joins only if it really is small. Otherwise, Spark can
    apply skew join optimization, which it cannot do against an unmaterialized aggregation.
    """
    return materialize_result(df.sparkSession, lambda: df, label)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope():
        df = build_df()
        with _override_spark_conf(df.sparkSession, _WRITE_SETTINGS):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, bucket_key: str, label: str, n_buckets: int | None = None
) -> DataFrame:
    """Materialize ``df`` as a bucketed table to avoid shuffling it in joins on ``bucket_key``."""
    spark = df.sparkSession
    table_name = f"weirline_{label}_{uuid4().hex}"
    with _override_spark_conf(spark, _WRITE_SETTINGS):
        df.write.bucketBy(
            n_buckets or shuffle_partitions(spark), bucket_key
        ).saveAsTable(
            table_name,
            format="parquet",
            path=f"{create_scratch_folder(spark, label)}/rows",
        )
    try:
        return spark.table(table_name)
    finally:
        # This drops only the catalog entry; the resolved DataFrame keeps its files and bucketing.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def enable_bucketed_joins(spark: SparkSession) -> Iterator[None]:
    """Avoid shuffling a bucketed table even when the join keys are a superset of its bucket keys."""
    with _override_spark_conf(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    ):
        yield


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with ExitStack() as restore_stack:
        for key, value in settings.items():
            restore_stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weirline-"))
    return sc.getCheckpointDir()
