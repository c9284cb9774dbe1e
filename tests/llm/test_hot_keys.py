"""Test large-table query plans (salted joins, no broadcast) against brute-force references."""

from random import Random

import pytest

from tests.llm import (
    test_boilerplate,
    test_embedding_duplicates,
    test_near_duplicates,
    test_repeats,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, prose
from tests.support import collect_multiset, create_df, collect_tuples
from weirline.llm.boilerplate import remove_boilerplate
from weirline.llm.decontamination import find_leaks
from weirline.llm.embedding_duplicates import group_similar_vectors
from weirline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from weirline.llm.repeats import remove_repeated_passages

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_removes_cross_site_line_and_keeps_frequent_single_site_line(spark):
    rows = [(i, f"own {i}\nfooter\nof {i % 10}", f"site{i % 10}") for i in range(200)]
    rows += [(500 + i, "motto\nfooter", "site0") for i in range(100)]
    rows += [(*row, None) for row in make_edge_case_rows(1000)]
    expected = test_boilerplate.remove_boilerplate_brute_force(rows, 10)
    assert collect_multiset(
        remove_boilerplate(create_documents_df(spark, rows))
    ) == collect_multiset(expected)


def test_groups_large_clusters_of_exact_and_near_duplicates(spark):
    rows = test_near_duplicates.corpus()
    config = SimilarityConfig(slice_shingles=20_000)
    expected = test_near_duplicates.brute_force(rows, config.shingle_words)
    assert collect_multiset(
        group_near_duplicates(create_documents_df(spark, rows), config)
    ) == collect_multiset(expected)


def test_groups_large_cluster_of_similar_vectors(spark):
    rows = test_embedding_duplicates.vectors()
    rows += [(5000 + i, [0.0 if i % 2 else -0.0, 1.0]) for i in range(60)]
    embeddings_df = create_df(spark, rows, "vec_id long, embedding array<float>")
    expected = test_embedding_duplicates.find_duplicates_brute_force(rows, 0.95)
    assert collect_multiset(
        group_similar_vectors(embeddings_df, slice_rows=200)
    ) == collect_multiset(expected)


def test_deduplicates_frequently_repeated_text_and_passage(spark):
    rows = test_repeats.corpus(50) + [
        (5000 + i, prose(Random(7), 80)) for i in range(60)
    ]
    actual = collect_tuples(
        remove_repeated_passages(create_documents_df(spark, rows), max_sorted=30)
    )
    assert sorted(map(repr, actual)) == sorted(
        map(repr, test_repeats.find_repeats_brute_force(rows, 50))
    )


def test_detects_frequent_benchmark_item_in_every_matching_document(spark):
    rng = Random(0)
    items = [(i, prose(rng, 40)) for i in range(2)]
    rows = [(i, f"{prose(rng, 30)} {items[0][1] * (i % 3 == 0)}") for i in range(150)]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, items, "item_id long, text string"),
    )
    assert collect_multiset(leaks_df) == collect_multiset(
        (i, 0, 80, 1.0, 30, 70) for i in range(0, 150, 3)
    )
