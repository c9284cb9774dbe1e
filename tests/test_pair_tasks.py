"""Pairing processes a normal-sized unit in one task and splits a skewed unit across tasks."""

from pyspark.sql import functions as F

from tests.support import create_df
from weirline import schemas
from weirline.operators import partitioning
from weirline.operators.readings import readings_from_cells


def test_only_skewed_unit_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(partitioning, "_ALWAYS_HOT_ROWS", 100)
    monkeypatch.setattr(partitioning, "_TASK_ROWS", 500)
    cells_df = spark.range(4000).selectExpr(
        "1L AS run_id",
        "string(least(id DIV 40, 50)) AS station_id",
        "if(id % 2 = 0, 'nivel', 'chuva') AS metric",
        "id AS row_no",
        "'c' AS code_text",
        "format_string('24/02/2024 03:%02d:%02d', id DIV 120, id DIV 2 % 60) AS ts_text",
        "string(id DIV 2) AS value_text",
    )
    stations_df = create_df(
        spark, [(str(i), f"s{i}", i) for i in range(51)], schemas.STATIONS
    )
    readings_df = readings_from_cells(
        cells_df.union(cells_df), stations_df, first_rain=True
    )
    assert (
        readings_df.count() == readings_df.filter("level_m = rain_mm").count() == 2000
    )
    pairs_df = spark.read.parquet(
        *(path for path in readings_df.inputFiles() if "-pairs-" in path)
    )
    file_counts_df = pairs_df.groupBy("station_id").agg(
        F.count_distinct("_metadata.file_name")
    )
    files_per_station = dict(file_counts_df.collect())
    assert files_per_station.pop("50") > 4
    assert set(files_per_station.values()) == {1}
