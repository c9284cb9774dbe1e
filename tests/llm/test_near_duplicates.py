"""Test near-duplicate groups against pairwise Jaccard similarity of full shingle sets."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    find_component_min_ids,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_multiset
from weirline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from weirline.llm.superminhash import compute_signatures
from weirline.llm.words import GOLDEN_GAMMA, mix64


def get_shingles(text, shingle_words):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_words]) for start in starts}


def brute_force(rows, shingle_words):
    shingle_sets = [get_shingles(text, shingle_words) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (n := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    ids = [doc_id for doc_id, _ in rows]
    group_ids = find_component_min_ids(ids, edges)
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for doc_id, shingles, group_id in zip(ids, shingle_sets, group_ids)
    ]


def corpus():
    rng = Random(1)
    original = prose(rng, 200)
    template = prose(rng, 90)
    edit_chain = [prose(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    numbered_words = [f"w{i}" for i in range(14)]
    texts = [
        *edit_chain,
        *[original] * 30,
        *(apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(90)),
        *(f"{template} {prose(rng, rng.randint(3, 40))}" for _ in range(60)),
        # Sharing 8 of 10 shingles is exactly at the threshold; 8 of 11 is below it.
        " ".join(numbered_words[:11]),
        " ".join(numbered_words[:13]),
        " ".join(numbered_words[:11]).replace("w", "v"),
        " ".join(numbered_words).replace("w", "v"),
        *("Two Words", "two\t\nwords ", "words two", "É", "é", "two words"),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        *make_edge_case_rows(1000),
        (None, original),
        (2000, ""),
    ]


@pytest.mark.parametrize("slice_shingles", [400_000, 6000])
def test_groups_match_brute_force(spark, slice_shingles):
    rows = corpus()
    config = SimilarityConfig(shingle_words=4, slice_shingles=slice_shingles)
    assert collect_multiset(
        group_near_duplicates(create_documents_df(spark, rows), config)
    ) == collect_multiset(brute_force(rows, 4))


def reference_minhash_signature(elements, size):
    signature = [2**64] * size
    for element in elements:
        permutation = list(range(size))
        hashes = mix64(element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        for rank, hash_value in enumerate(hashes.tolist()):
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + hash_value % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    set_ids = np.repeat(np.arange(4), [1, 7, 60, 900])
    elements = np.random.default_rng(0).integers(
        2**64, size=len(set_ids), dtype=np.uint64
    )
    expected = [
        reference_minhash_signature(elements[set_ids == set_id], 32)
        for set_id in range(4)
    ]
    assert compute_signatures(elements, set_ids, 4, 32).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    n_trials, size = 1000, 64
    elements = np.random.default_rng(0).integers(
        2**64, size=(n_trials, 40), dtype=np.uint64
    )
    set_ids = np.repeat(np.arange(n_trials), 30)
    overlapping_sets = elements[:, :30], elements[:, 10:]
    left, right = (
        compute_signatures(sets.ravel(), set_ids, n_trials, size)
        for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / size
