"""Tests for the generic operators, covering code paths normally reached only by large inputs."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    parse_ts,
    collect_multiset,
    create_df,
    run_sql,
    collect_tuples,
)
from weirline.analytics.plausible_range import compute_plausible_ranges
from weirline.audits.identity import group_linked_stations
from weirline.operators.components import connected_components
from weirline.operators.partitioning import cross_join_schedule
from weirline.operators.pruning import prune_to_batch_dates, run_id_predicate
from weirline.operators.ranks import exact_percentile
from weirline.plans import sql
from weirline.sources.tables import ParquetTableSource


@pytest.mark.parametrize("max_local_edges", [0, 50, 10_000])
def test_connected_components_of_chain_star_and_ring(spark, max_local_edges):
    chain = [f"c{i}" for i in Random(0).sample(range(500), 500)]
    star = [f"s{i}" for i in range(300)]
    ring = ["r0", "r1", "r2"]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring),
    ]
    Random(1).shuffle(edges)
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_df(spark, edges, "a string, b string"), max_local_edges
    )
    for node, component in collect_tuples(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )


def test_station_groups_match_sql_using_only_graph_contraction(spark, sample_dir):
    tables = ParquetTableSource(spark, sample_dir)
    groups_df = group_linked_stations(
        tables.stations, tables.series_rows, max_local_edges=0
    )
    assert_same_rows(
        groups_df, run_sql(sample_dir, sql.get_statement("station_identity_groups"))
    )


def test_distributed_clipping_matches_sql(spark, awkward_dir):
    ranges_df = compute_plausible_ranges(
        ParquetTableSource(spark, awkward_dir).readings, max_local_levels=3
    )
    assert_same_rows(
        ranges_df, run_sql(awkward_dir, sql.get_statement("level_plausible_range"))
    )


@pytest.mark.parametrize("percent", [1, 50, 95])
def test_exact_percentile_of_small_large_and_tied_groups(spark, percent):
    rng = Random(percent)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)] for size in (*range(1, 42), 100)
    }
    groups |= {
        size: [rng.random() ** 9 for _ in range(size)] for size in (9_999, 200_000)
    }
    groups[0] = [float(rng.random() > percent / 100) for _ in range(50_000)]
    rows = [(key, value) for key, group in groups.items() for value in group]
    values_df = create_df(spark, rows, "key int, value double").repartition(16)
    expected = []
    for key, group in groups.items():
        sorted_values = sorted(group)
        scaled_rank = percent * len(group)
        expected.append(
            (
                key,
                sorted_values[math.ceil(scaled_rank / 100) - 1],
                sorted_values[scaled_rank // 100],
            )
        )
    actual_df = exact_percentile(values_df, ["key"], "value", percent)
    assert collect_multiset(actual_df, "key", "lower", "upper") == collect_multiset(
        expected
    )


def test_cross_join_schedule_returns_each_combination_once(spark):
    joined_df = cross_join_schedule(
        spark.range(1000).toDF("a"), spark.range(3).toDF("b")
    )
    assert collect_multiset(joined_df) == collect_multiset(
        (a, b) for a in range(1000) for b in range(3)
    )


@pytest.mark.parametrize("n_runs", [0, 3, 2000])
def test_run_id_predicate_selects_only_given_runs(spark, n_runs):
    runs_df = spark.range(0, 2 * n_runs, 2).toDF("run_id")
    assert collect_multiset(
        spark.range(5000).toDF("run_id").filter(run_id_predicate(runs_df))
    ) == collect_multiset(runs_df)


def test_date_pruning_keeps_batch_dates_and_margin(spark):
    def create_timestamps_df(*timestamps):
        return create_df(
            spark, [(ts,) for ts in timestamps], "observed_at timestamp_ntz"
        )

    in_range = [
        parse_ts("2000-01-01"),
        parse_ts("2018-11-04 00:00"),
        parse_ts("2018-11-04 23:59:59.9"),
    ]
    in_margin = [
        parse_ts("2018-11-03 23:59:59"),
        parse_ts("2018-11-05"),
        parse_ts("1999-12-31"),
    ]
    history_df = create_timestamps_df(*in_range, *in_margin, parse_ts("2010-01-01"))
    batch_df = create_timestamps_df(
        parse_ts("2000-01-01 12:00"), parse_ts("2018-11-04 00:30")
    )
    assert collect_multiset(
        prune_to_batch_dates(history_df, batch_df)
    ) == collect_multiset(create_timestamps_df(*in_range))
    assert collect_multiset(
        prune_to_batch_dates(history_df, batch_df, margin_days=1)
    ) == collect_multiset(create_timestamps_df(*in_range, *in_margin))
    assert prune_to_batch_dates(history_df, create_timestamps_df()).count() == 0

    sparse_dates_df = create_timestamps_df(
        *(parse_ts("1990-01-01") + timedelta(days=40 * i) for i in range(200))
    )
    assert prune_to_batch_dates(sparse_dates_df, sparse_dates_df).count() == 200
