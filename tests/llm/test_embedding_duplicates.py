"""Test embedding duplicate groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpora import find_component_min_ids, add_conflicting_columns
from tests.support import collect_multiset, create_df
from weirline.llm.embedding_duplicates import group_similar_vectors


def find_duplicates_brute_force(rows, min_cosine):
    edges = []
    valid_indices = [
        i for i, (_, v) in enumerate(rows) if v and None not in v and any(v)
    ]
    valid_indices = [i for i in valid_indices if np.isfinite(rows[i][1]).all()]
    for n_dims in {len(rows[i][1]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(rows[i][1]) == n_dims]
        unit_vectors = np.array([rows[i][1] for i in indices], np.float32).astype(float)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
        edges += [(indices[a], indices[b]) for a, b in similar_pairs if a != b]
    ids = [vec_id for vec_id, _ in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    group_ids = find_component_min_ids(ids, edges)
    return [
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, degrees, group_ids)
    ]


def vectors():
    rng, embeddings = np.random.default_rng(0), []
    for n_dims, n_clusters in ((64, 30), (13, 10), (2, 3)):
        for centroid in rng.normal(size=(n_clusters, n_dims)):
            # This noise level puts within-cluster cosine similarities on both sides of 0.95.
            cluster = centroid + 0.23 * rng.normal(size=(12, n_dims))
            embeddings += (cluster * 10.0 ** rng.integers(-30, 30, (12, 1))).tolist()
    dense_centroid = rng.normal(size=64)
    embeddings += (dense_centroid + 0.01 * rng.normal(size=(250, 64))).tolist() + [
        dense_centroid.tolist()
    ] * 40
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = list(
        enumerate(
            embeddings
            + invalid_vectors * 2
            + [[3.0], [0.5], [-1.0], [0.0, 1.0], [-0.0, 1.0]],
            -9,
        )
    )
    return [*rows, rows[0], (None, rows[30][1]), (None, None)]


@pytest.mark.parametrize(("min_cosine", "slice_rows"), [(0.95, 40), (0.3, 8192)])
def test_degrees_and_groups_match_brute_force(spark, min_cosine, slice_rows):
    rows = vectors()
    embeddings_df = add_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    )
    groups_df = group_similar_vectors(embeddings_df, min_cosine, slice_rows)
    assert collect_multiset(groups_df) == collect_multiset(
        find_duplicates_brute_force(rows, min_cosine)
    )
