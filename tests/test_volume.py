"""Tests that large tables need few shuffles and that partition sizes stay bounded as data grows."""

import re
from functools import partial

import pytest

from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    page,
    read_rows,
    collect_stage_metrics,
)
from weirline.operators import partitioning
from weirline.operators.cleaning import valid_rows
from weirline.operators.html_tables import distinct_table_rows
from weirline.plans.catalog import all_plans
from weirline.schemas import DAMAGED_PAGES, HTTP_EXCHANGES
from weirline.sources.tables import ParquetTableSource
from weirline.sources.transports import RecordedExchanges

N_READINGS = 60_000


@pytest.fixture(scope="module")
def steady_dir(spark, tmp_path_factory):
    """Write 20 stations and three files of hourly readings with occasional level spikes."""
    folder = tmp_path_factory.mktemp("steady")
    spark.range(N_READINGS, numPartitions=3).selectExpr(
        "concat('s', id % 20) AS station_name",
        "TIMESTAMP_NTZ '2024-01-01 00:00' + INTERVAL 1 HOUR * (id DIV 20) AS observed_at",
        "double(id DIV 20 % 7) / 100 + if(id % 997 = 0, 9, 0) AS level_m",
        "double(id % 3) AS rain_mm",
    ).write.parquet(f"{folder}/readings.parquet")
    spark.range(20).selectExpr(
        "string(id) AS station_id",
        "concat('s', id) AS station_name",
        "id AS station_order",
    ).write.parquet(f"{folder}/stations.parquet")
    return str(folder)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def first_shuffle(spark, monkeypatch, capsys):
    """Provide a helper that returns the partition count and child plan of the first shuffle.

    Sets the target partition size to 1,000 rows.
    """
    monkeypatch.setattr(partitioning, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(partitioning, "_TASK_ROWS", 1000)

    def inspect_first_shuffle(name, data_dir):
        all_plans()[name](spark, data_dir).explain()
        exchange, _, pre_shuffle_plan = (
            capsys.readouterr().out.rpartition("Exchange")[2].partition("\n")
        )
        return int(re.search(r", (\d+)\), [A-Z]", exchange)[1]), pre_shuffle_plan

    return inspect_first_shuffle


def count_shuffled_rows(spark, name, data_dir):
    def run():
        all_plans()[name](spark, data_dir).write.format("noop").mode("overwrite").save()

    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, run)
    )


def assert_cells_are_grouped_in_bounded_tasks(first_shuffle, name, data_dir):
    n_partitions, pre_shuffle_plan = first_shuffle(name, data_dir)
    assert n_partitions >= len(read_rows(data_dir, "series_rows")) / 1000
    assert "Aggregate" not in pre_shuffle_plan


def assert_valid_cells_are_grouped_in_bounded_tasks(
    spark, first_shuffle, name, data_dir
):
    n_partitions, pre_shuffle_plan = first_shuffle(name, data_dir)
    assert (
        n_partitions
        >= valid_rows(ParquetTableSource(spark, data_dir).series_rows).count() / 1000
    )
    assert "Aggregate" not in pre_shuffle_plan


def test_all_level_checks_share_one_shuffle(spark, steady_dir, no_automatic_broadcast):
    assert (
        count_shuffled_rows(spark, "publish_checked_levels", steady_dir)
        < 1.3 * N_READINGS
    )


def test_hourly_summary_shuffles_each_reading_about_once(
    spark, steady_dir, no_automatic_broadcast
):
    assert (
        count_shuffled_rows(spark, "stream_hourly_summary", steady_dir)
        < 1.3 * N_READINGS
    )


@pytest.mark.parametrize("name", ["stream_hourly_summary", "publish_checked_levels"])
def test_results_are_unchanged_without_broadcast_joins(
    spark, awkward_dir, request, name
):
    expected = all_plans()[name](spark, awkward_dir).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(all_plans()[name](spark, awkward_dir), expected)


def test_rain_level_lag_partition_count_scales_with_input(steady_dir, first_shuffle):
    assert first_shuffle("rain_level_lag", steady_dir)[0] >= N_READINGS / 1000


def test_typed_series_rows_bounds_partition_size(sample_dir, first_shuffle):
    assert_cells_are_grouped_in_bounded_tasks(
        first_shuffle, "typed_series_rows", sample_dir
    )


def test_monthly_completeness_shuffles_daily_data_once(spark, steady_dir):
    assert (
        count_shuffled_rows(spark, "monthly_completeness", steady_dir)
        < 1.05 * N_READINGS
    )


def test_lost_rain_bounds_partition_size(spark, sample_dir, first_shuffle):
    name = "lost_rain"
    assert_valid_cells_are_grouped_in_bounded_tasks(
        spark, first_shuffle, name, sample_dir
    )


def test_bind_columns_shuffles_pages_instead_of_parsed_rows(spark, sample_dir):
    n_pages = len(read_rows(sample_dir, "raw_pages"))
    assert count_shuffled_rows(spark, "bind_columns", sample_dir) < 3 * n_pages


def test_drop_incomplete_deduplicates_in_bounded_partitions(
    spark, sample_dir, first_shuffle
):
    name = "drop_incomplete"
    assert_valid_cells_are_grouped_in_bounded_tasks(
        spark, first_shuffle, name, sample_dir
    )


def test_pages_are_deduplicated_across_partitions(spark, as_if_large):
    pages = [(1, "piled", "nivel", page(("a",), ("a",)))] * 50 + [
        (1, "b", "nivel", page())
    ] * 2
    parsed_df = distinct_table_rows(
        create_df(spark, pages, DAMAGED_PAGES).repartition(7)
    )
    assert collect_multiset(parsed_df, "station_id", "row_no") == collect_multiset(
        [("piled", 0), ("piled", 1)]
    )


def test_table_rows_are_not_shuffled(spark, sample_dir):
    n_pages = len(read_rows(sample_dir, "raw_pages"))
    assert count_shuffled_rows(spark, "html_table_rows", sample_dir) < 3 * n_pages


def test_value_revisions_bounds_partition_size(spark, sample_dir, first_shuffle):
    name = "value_revisions"
    assert_valid_cells_are_grouped_in_bounded_tasks(
        spark, first_shuffle, name, sample_dir
    )


def test_quarantine_shuffles_series_rows_at_most_twice(
    spark, sample_dir, no_automatic_broadcast
):
    n_series_rows = len(read_rows(sample_dir, "series_rows"))
    assert (
        count_shuffled_rows(spark, "quarantine_rows", sample_dir) < 2.2 * n_series_rows
    )


def test_only_requested_responses_are_shuffled(spark, capsys):
    exchanges = [
        (f"u{i}", False, 0, 200, None, None, None, b"x", None) for i in range(50)
    ]
    transport = RecordedExchanges(create_df(spark, exchanges, HTTP_EXCHANGES))
    responses_df = transport(create_df(spark, [("u7",), ("unknown",)], "url string"), 1)
    responses_df.explain()
    assert re.search(r"BroadcastHashJoin .*LeftSemi", capsys.readouterr().out)
    assert collect_multiset(responses_df, "url", "http_status") == collect_multiset(
        [("u7", 200), ("unknown", 404)]
    )


def test_daily_summary_partition_count_scales_with_input(steady_dir, first_shuffle):
    assert first_shuffle("daily_summary", steady_dir)[0] >= N_READINGS / 1000


@pytest.mark.parametrize("n_copies", [1, 50])
def test_html_is_neither_sorted_nor_buffered(
    spark, as_if_large, capsys, request, n_copies
):
    config_key = "spark.sql.shuffle.partitions"
    request.addfinalizer(
        partial(spark.conf.set, config_key, spark.conf.get(config_key))
    )
    spark.conf.set(config_key, "600")
    pages = [(1, name, "nivel", page((name,))) for name in "a" * n_copies + "b"]
    parsed_df = distinct_table_rows(create_df(spark, pages, DAMAGED_PAGES))
    parsed_df.explain()
    plan = capsys.readouterr().out
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1]) <= 200
    assert "first(html" not in plan
    assert collect_multiset(parsed_df, "row_no", "cells") == collect_multiset(
        [(0, ["a", "", ""]), (0, ["b", "", ""])]
    )
