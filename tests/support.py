"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirline.plans import sql
from weirline.schemas import INPUT_TABLES


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(rows.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    return list(
        zip(*pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict().values())
    )


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    table = (rows.select(*columns) if columns else rows).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Collect rows into a multiset, treating NaN values as equal."""

    def to_hashable(value):
        if isinstance(value, list):
            return tuple(value)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    local_rows = collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(to_hashable, row)) for row in local_rows)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows."""
    table = run_sql(data_dir, sql.with_shared_views(query))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Return task metrics for every stage that ``action`` runs. Raise if any were evicted.

    In a long session, Spark's status store evicts skipped stages first, regardless of age, then
    the oldest executed stages. So as long as a marker stage run just before ``action`` is
    retained, any missing stage was skipped and processed no rows.
    """
    sc = spark.sparkContext._jsc.sc()
    marker_stage_id = sc.dagScheduler().nextStageId()
    spark.range(1, numPartitions=1).collect()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    status_store, stages = sc.statusStore(), []
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
    assert status_store.lastStageAttempt(marker_stage_id).numCompleteTasks() == 1
    return stages


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read from files while ``action`` runs, using Spark's task metrics."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def page(*rows: tuple[str, ...]) -> str:
    """Build a minimal HTML export page with the given data rows."""
    html_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    body = "".join(f"<tr>{html_row}</tr>" for html_row in html_rows)
    return f"<table><tr><th>Code</th><th>Time</th><th>Value</th></tr>{body}</table>"
