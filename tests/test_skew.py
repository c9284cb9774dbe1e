"""Tests that data skew changes query plans but not results, and that plans stay scalable."""

import re

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    run_sql,
    write_tables,
)
from weirline import schemas
from weirline.audits.losses import find_rejected_rows
from weirline.operators.components import connected_components
from weirline.operators.html_tables import table_rows
from weirline.operators.partitioning import has_hot_key, salted_join
from weirline.plans import sql
from weirline.plans.catalog import all_plans
from weirline.sources.tables import ParquetTableSource

PROBING_PLANS = [
    "series_readings",
    "quarantine_rows",
    "stream_align_series",
    "history_compact",
    "daily_summary",
    "reading_gaps",
    "stuck_levels",
    "level_spikes",
    "rapid_level_changes",
    "high_water_episodes",
    "level_plausible_range",
    "rolling_rain",
    "rain_level_lag",
]


@pytest.fixture(scope="module")
def piled_dir(spark, tmp_path_factory):
    tables = awkward.generate_tables(seed=2)
    tables["readings"] += [("twin a", awkward.START_TIMES[2], 0.0, 0.4)] * 60_000
    tables["series_rows"] += [
        (10, "8", "nivel", 1000, "8", "24/02/2024 03:00:00", "1")
    ] * 60_000
    tables["series_rows"] += [
        (10, "8", "chuva", 1000, "8", "24/02/2024 03:00:00", "2")
    ] * 60_000
    return write_tables(tmp_path_factory.mktemp("piled"), **tables)


def get_physical_plan(spark, name, data_dir, capsys, mode="simple"):
    all_plans()[name](spark, data_dir).explain(mode)
    return capsys.readouterr().out


def test_has_hot_key_detects_only_skewed_keys(spark):
    df = spark.range(3_000_000).withColumn("even", F.col("id") % 1000)
    assert not has_hot_key(df, ["even"])
    assert has_hot_key(df.withColumn("hot", F.least("id", F.lit(2_000_000))), ["hot"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_keys = ["hot", "hot twice", "hot unmatched", None] * 100 + [
        "rare",
        "rare unmatched",
    ]
    left_df = create_df(spark, enumerate(left_keys), "no long, key string").repartition(
        5
    )
    right_keys = ["hot", "hot twice", "hot twice", "rare", "unused", None]
    right_df = create_df(spark, enumerate(right_keys), "fact long, key string")
    assert collect_multiset(
        salted_join(left_df, right_df, ["key"], how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("counted_by", [None, "count"])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, counted_by):
    join_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.xxhash64("id")).alias("key")
    df = spark.range(0, 900_000, numPartitions=16).select(join_key)
    joined_df = salted_join(
        df, df.groupBy("key").count(), ["key"], counted_by=counted_by
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == -1)
    )
    hot_key_counts = [n_hot for _, n_hot in partition_counts_df.collect()]
    assert sum(hot_key_counts) == 300_000
    assert max(hot_key_counts) <= 150_000


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key"):
        salted_join(
            create_df(spark, [], "key int"), create_df(spark, [], "key long"), ["key"]
        )


def test_connected_components_contracts_star_graph_with_salting(spark, as_if_large):
    edges_df = create_df(
        spark, [(0, leaf) for leaf in range(1, 200)] + [(500, 501)], "a long, b long"
    )
    sizes = collect_multiset(
        connected_components(edges_df, max_local_edges=60), "component"
    ).values()
    assert sorted(sizes) == [2, 200]


def test_registry_name_mapping_matches_sql_with_salting(
    spark, awkward_dir, as_if_large
):
    name = "history_by_registry_name"
    expected = run_sql(awkward_dir, sql.get_statement(name))
    assert_same_rows(all_plans()[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", ["daily_summary", "rolling_rain", "rapid_level_changes"]
)
def test_plan_shuffles_once_unless_skew_requires_preaggregation(
    spark, sample_dir, piled_dir, capsys, name
):
    assert get_physical_plan(spark, name, sample_dir, capsys).count("Exchange") == 1
    pre_shuffle_plan = get_physical_plan(spark, name, piled_dir, capsys).rpartition(
        "Exchange"
    )[2]
    assert "partial_max" in pre_shuffle_plan


@pytest.mark.parametrize("name", ["rolling_rain", "stuck_levels", "level_spikes"])
def test_readings_are_never_partitioned_by_station_alone(
    spark, sample_dir, capsys, name
):
    plan = get_physical_plan(spark, name, sample_dir, capsys)
    assert not re.search(
        r"hashpartitioning\(station_name#\d+, \d+\)|SinglePartition", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, capsys):
    assert "rain_mm" not in get_physical_plan(spark, "stuck_levels", sample_dir, capsys)
    alignment_plan = get_physical_plan(
        spark, "align_series", sample_dir, capsys, "formatted"
    )
    assert "EqualTo(metric,nivel)" in alignment_plan


def test_duplicates_are_aggregated_before_join(spark, piled_dir):
    tables = ParquetTableSource(spark, piled_dir)
    plan = (
        find_rejected_rows(tables.series_rows, tables.stations)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert "Aggregate" in plan.toString().rpartition("Join")[2]


def test_duplicate_pages_are_parsed_once_per_partition(spark):
    pages_df = create_df(
        spark, [(1, "a", "nivel", "<table><td>x")] * 25_000, schemas.DAMAGED_PAGES
    )
    assert table_rows(pages_df.repartition(2)).count() == 2
