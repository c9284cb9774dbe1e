"""Tests for the Parquet history, database table and CSV export sinks."""

import math
from datetime import date

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from tests.support import parse_ts, collect_multiset, create_df, collect_tuples
from weirline import schemas
from weirline.sinks.csv_export import export_window, read_export
from weirline.sinks.history import History

BATCH_SCHEMA = (
    f"{schemas.READINGS}, run_id bigint, station_order bigint, "
    "level_row_no bigint, rain_row_no bigint"
)
T1 = parse_ts("2024-01-05 10:00")
T2 = parse_ts("2018-11-04 00:30")
CONFLICTING_ROWS = [
    ("a", T1, 5.0, 5.0, 2, 0, 0, 0),
    ("a", T1, 4.0, 4.0, 1, 9, 0, 0),
    ("a", T1, 3.0, 3.0, 1, 1, 8, 0),
    ("a", T1, 2.0, 1.0, 1, 1, 7, 5),
    ("a", T1, 2.0, 9.0, 1, 1, 7, 4),
    ("a", T2, 1.0, None, 1, 1, 9, None),
    ("a", T2, 1.0, 6.0, 2, 1, 9, 9),
]
DEDUPLICATED_ROWS = [("a", T1, 2.0, 9.0), ("a", T2, 1.0, None)]


def read_data_files(folder):
    return {path: path.read_bytes() for path in folder.glob("version=*/**/*.parquet")}


def test_append_new_keeps_first_record_per_key(spark, tmp_path):
    history = History(spark, tmp_path / "absent")
    assert collect_multiset(
        history.append_new(create_df(spark, CONFLICTING_ROWS, BATCH_SCHEMA))
    ) == collect_multiset(DEDUPLICATED_ROWS)
    assert (
        collect_tuples(
            history.append_new(create_df(spark, CONFLICTING_ROWS, BATCH_SCHEMA))
        )
        == []
    )
    assert collect_multiset(history.readings()) == collect_multiset(DEDUPLICATED_ROWS)


def test_append_new_preserves_existing_rows_and_files(spark, tmp_path):
    existing_rows = [("a", T1, math.inf, math.nan)] * 2
    history = History(spark, tmp_path)
    for _ in range(2):
        history.adopt(create_df(spark, existing_rows, schemas.READINGS))
    files_before = read_data_files(tmp_path)
    history.append_new(create_df(spark, CONFLICTING_ROWS, BATCH_SCHEMA))
    assert collect_multiset(history.readings()) == collect_multiset(
        existing_rows + DEDUPLICATED_ROWS[1:]
    )
    assert files_before.items() <= read_data_files(tmp_path).items()


def test_empty_batch_adds_no_rows(spark, tmp_path):
    history = History(spark, tmp_path / "absent")
    for batch in ([], CONFLICTING_ROWS, []):
        history.append_new(create_df(spark, batch, BATCH_SCHEMA))
    assert collect_multiset(history.readings()) == collect_multiset(DEDUPLICATED_ROWS)


def test_append_new_prunes_month_partitions_and_fails_on_read_errors(spark, tmp_path):
    history = History(spark, tmp_path)
    history.append_new(create_df(spark, CONFLICTING_ROWS, BATCH_SCHEMA))
    for path in tmp_path.glob("*/observed_month=2018-11-01/*.parquet"):
        # Deliberately corrupt this partition so that any scan of it fails.
        path.write_bytes(b"not Parquet any more")
    assert (
        history.append_new(create_df(spark, CONFLICTING_ROWS[:1], BATCH_SCHEMA)).count()
        == 0
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        history.append_new(create_df(spark, CONFLICTING_ROWS, BATCH_SCHEMA))
    assert history.versions() == [0, 1]


def test_export_uses_published_format_and_overwrites_on_rerun(spark, tmp_path):
    def export(rows):
        return export_window(
            create_df(spark, rows, schemas.READINGS), date(2018, 11, 4), str(tmp_path)
        )

    export([("earlier", T2, 1.0, 1.0)])
    out_of_window_rows = [
        ("a", parse_ts("2018-11-05"), 1.0, 1.0),
        ("a", parse_ts("2018-11-02 23:59:59.9"), 1.0, 1.0),
    ]
    path = export(
        [
            ('Açude "A", sul', parse_ts("2018-11-04 00:30:00.9"), 0.1 + 0.2, None),
            *out_of_window_rows,
        ]
    )
    text = "".join(
        file.read_text("utf-8") for file in (tmp_path / "2018-11-04").glob("*.csv")
    )
    assert text == (
        "barragem,Data e Hora,Nível (m),Volume (mm)\n"
        '"Açude ""A"", sul",04/11/2018 00:30:00,0.30000000000000004,\n'
    )
    assert collect_tuples(read_export(spark, path)) == [
        ('Açude "A", sul', T2, 0.1 + 0.2, None)
    ]
