"""Test detection of injected benchmark items, and alignment against a Smith-Waterman reference."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples
from weirline.llm.decontamination import GAP, MATCH, MISMATCH, align, find_leaks

ITEMS_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (MATCH if a == b else MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP, scores[i, j - 1] + GAP
            )
    return scores.max()


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, stop = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


def test_detects_edited_copies_without_flagging_clean_documents(spark):
    rng = Random(0)
    texts = [prose(rng, 40) for _ in range(6)] + [prose(rng, 400)]
    words = [text.split() for text in texts]
    leaks = [
        texts[0],
        "“" + ", ".join(words[1]).upper() + "”",
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words[2])),
        " ".join(
            words[3][:12] + ["put", "in", "between"] + words[3][12:25] + words[3][29:]
        ),
        " ".join(words[4][22:] + words[4][:22]),
        texts[5],
        " ".join(words[6][100:130]),
    ]

    def pad_with_filler(passage, n_before=30):
        return f"{prose(rng, n_before)}\n{passage} {prose(rng, 30)}"

    prompt = "answer the question below"
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[5]),
        (8, None),
        (9, ""),
        (10, "ba de"),
    ]
    items += [(100 + i, f"{prompt} {prose(rng, 20)}") for i in range(60)]
    rows = [(i, pad_with_filler(leak)) for i, leak in enumerate(leaks)]
    rows += [rows[0], (None, texts[0]), (7, pad_with_filler(texts[1], 100_000))]
    rows += [(100 + i, pad_with_filler(leaks[2])) for i in range(150)]
    rows += [(300 + i, pad_with_filler(prompt)) for i in range(200)]
    rows += [(600, pad_with_filler(" ".join(words[0][:6]))), *make_edge_case_rows(1000)]

    matches = collect_tuples(
        find_leaks(
            create_documents_df(spark, rows),
            add_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA)),
        )
    )
    matches_by_pair = {row[:2]: row[2:] for row in matches}
    expected = {(i, i) for i in range(7)} | {(100 + i, 2) for i in range(150)}
    assert matches_by_pair.keys() == expected | {(None, 0), (5, None), (7, 1)}
    assert len(matches) == len(matches_by_pair)
    assert matches_by_pair[0, 0] == matches_by_pair[1, 1] == (80, 1.0, 30, 70)
    assert matches_by_pair[7, 1] == (80, 1.0, 100_000, 100_040)
    for i in (2, 3, 4):
        assert matches_by_pair[i, i][0] == reference_alignment_score(
            words[i], rows[i][1].split()
        )


def test_detects_passage_shared_by_many_items(spark):
    rng = Random(0)
    shared_passage = prose(rng, 30)
    duplicate_text = prose(rng, 400)
    items = [(i, f"{shared_passage} {prose(rng, 20)}") for i in range(60)]
    items += [(100 + i, duplicate_text) for i in range(60)]
    chunks = [
        " ".join(duplicate_text.split()[start : start + 20])
        for start in range(0, 400, 20)
    ]
    rows = [*enumerate([shared_passage, *chunks])]
    leaks_df = find_leaks(
        create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    expected = [(0, i, 60) for i in range(60)]
    expected += [(doc_id, 100 + i, 40) for doc_id in range(1, 21) for i in range(60)]
    assert leaks_df.count() == len(expected)
    assert collect_multiset(leaks_df, "doc_id", "item_id", "score") == collect_multiset(
        expected
    )


def test_detects_copy_with_every_third_word_changed(spark):
    # The benchmark item and its corrupted copies are synthetic.
    words = prose(Random(0), 42).split()
    copies = [
        ["other" if i % 3 == offset else word for i, word in enumerate(words)]
        for offset in range(3)
    ]
    rows = [*enumerate(map(" ".join, copies))]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_df(spark, [(0, " ".join(words))], ITEMS_SCHEMA),
    )
    expected = [
        (i, reference_alignment_score(words, copy)) for i, copy in enumerate(copies)
    ]
    assert collect_multiset(leaks_df, "doc_id", "score") == collect_multiset(expected)


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        collect_tuples(
            find_leaks(
                create_documents_df(spark, [(1, "a b c d")]),
                create_df(spark, [], ITEMS_SCHEMA),
            )
        )
        == []
    )
