"""Test repeated passage removal against a brute-force count of every sliding window."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
)
from tests.support import collect_tuples
from weirline.llm.repeats import remove_repeated_passages


def find_repeats_brute_force(rows, window_size):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    words = {
        row: list(re.finditer(r"[^\x20\x09-\x0d]+", row[1] or ""))
        for row in sorted_rows
    }
    window_hashes = {
        row: list(
            map(
                hash,
                zip(
                    *(
                        [word[0] for word in matches[offset:]]
                        for offset in range(window_size)
                    )
                ),
            )
        )
        for row, matches in words.items()
    }
    counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    seen = set()
    results = {}
    for row in sorted_rows:
        (doc_id, text), repeated, removed = row, set(), set()
        for start, window_hash in enumerate(window_hashes[row]):
            repeated.update(
                range(start, start + window_size) if counts[window_hash] > 1 else ()
            )
            removed.update(
                range(start, start + window_size) if window_hash in seen else ()
            )
            seen.add(window_hash)
        word_offsets = [word.start() for word in words[row]] + [len(text or "")]
        runs = groupby(range(len(word_offsets)), removed.__contains__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        spans = [
            {"start": word_offsets[run[0]], "stop": word_offsets[run[-1] + 1]}
            for run in removed_runs
        ]
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["stop"] :]
        results[row] = (doc_id, text, len(repeated), len(removed), spans)
    return [results[row] for row in rows]


def corpus(window_size):
    rng = Random(window_size)

    def add_unique_context(passage):
        prefix = prose(rng, rng.randrange(60))
        return f"{prefix} u{rng.random()}\n{passage}\tv{rng.random()}"

    original = prose(rng, 8 * window_size)
    frequent = prose(rng, 2 * window_size)
    one_window = prose(rng, window_size)
    too_short = prose(rng, window_size - 1)
    intra_doc_repeat = prose(rng, window_size + 5)
    texts = [
        *[original] * 4,
        *(apply_random_edits(rng, original, 7) for _ in range(30)),
        *(add_unique_context(frequent) for _ in range(40)),
        *(
            add_unique_context(one_window),
            one_window.replace(" ", "\n "),
            add_unique_context(too_short),
            add_unique_context(too_short),
            too_short,
            too_short,
        ),
        f"{add_unique_context(intra_doc_repeat)} {add_unique_context(intra_doc_repeat)}",
        "la " * 3 * window_size,
        *(" ".join(rng.choices("aaaaaaab", k=4 * window_size)) for _ in range(10)),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -3), *make_edge_case_rows(1000), (None, original)]


@pytest.mark.parametrize(("length", "max_sorted"), [(50, 2000), (8, 12)])
def test_repeated_passage_removal_matches_brute_force(spark, length, max_sorted):
    rows = corpus(length)
    actual = collect_tuples(
        remove_repeated_passages(create_documents_df(spark, rows), length, max_sorted)
    )
    assert sorted(map(repr, actual)) == sorted(
        map(repr, find_repeats_brute_force(rows, length))
    )
