"""Tests for scratch storage and versioned tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_multiset, create_df
from weirline.storage.folders import Folder
from weirline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from weirline.storage.tables import KeyedTable, Table

PAIRS_SCHEMA = "name string, amount bigint"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(checkpoint_dir)


def test_materialized_rows_are_computed_once(spark):
    df = materialize(spark.range(3).select(F.current_timestamp().alias("now")), "test")
    assert collect_multiset(df) == collect_multiset(df)


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    before_path = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_path = create_scratch_folder(spark, "test")
    after_path = create_scratch_folder(spark, "test")
    assert [
        Folder(spark, path).exists() for path in (before_path, scoped_path, after_path)
    ] == [True, False, True]


def test_table_starts_empty_and_is_readable_as_plain_parquet(spark, tmp_path):
    table = Table(spark, tmp_path / "new", PAIRS_SCHEMA)
    assert table.read().collect() == []
    for rows in ([("a", 1)], [], [("a", 2)]):
        table.append(create_df(spark, rows, PAIRS_SCHEMA))
    assert table.versions() == [0, 1, 2]
    assert collect_multiset(table.read()) == collect_multiset(
        [("a", 1, 0), ("a", 2, 2)]
    )
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "new"))
    ) == collect_multiset(table.read())


def test_failed_write_commits_no_data(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id < 7, id, raise_error('stop')) id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert table.versions() == []
    table.append(spark.range(2))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_only_one_writer_can_commit_each_version(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path, "id bigint")
    version = table.next_version()
    table.append(spark.range(1), version)
    with pytest.raises(FileExistsError):
        table.append(spark.range(5), version)

    # A concurrent writer may also commit between the existence check and the rename.
    original_exists = Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: original_exists(folder) and not folder.path.endswith("=0"),
    )
    with pytest.raises(FileExistsError):
        table.append(spark.range(5), version)
    assert table.read().count() == 1


def test_read_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(ValueError, match="not table versions"):
        Table(spark, tmp_path, PAIRS_SCHEMA).read()


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, PAIRS_SCHEMA, ["name"])
    table.upsert(
        create_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], PAIRS_SCHEMA)
    )
    table.upsert(create_df(spark, [("a", 5), ("d", 6), ("d", 7)], PAIRS_SCHEMA))
    table.upsert(
        create_df(spark, [("b", None, True)], f"{PAIRS_SCHEMA}, withdrawn boolean")
    )
    assert collect_multiset(table.current()) == collect_multiset(
        [("a", 5), ("c", 4), ("d", 6), ("d", 7)]
    )
    assert collect_multiset(table.current(F.col("name") < "c")) == collect_multiset(
        [("a", 5)]
    )
