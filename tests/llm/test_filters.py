"""Test the trained filters on held-out documents. The toxic and low-quality text is synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_sentences,
    add_conflicting_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples
from weirline.llm.quality import fit_positive_unlabelled, fit_quality, score_quality
from weirline.llm.toxicity import fit_toxicity, score_toxicity
from weirline.llm.training import SampleLimit, draw_stratified_sample

TOXIC_WORDS = ["zorkface", "blergh", "quaggle"]


def test_locates_toxic_sentences_using_only_document_labels(spark):
    rng = Random(0)

    def generate_toxic_sentence():
        return f"You {rng.choice(TOXIC_WORDS)} {generate_sentences(rng, 1)}"

    texts = [
        f"{generate_sentences(rng, 9)} You too. {generate_toxic_sentence() if i % 5 == 0 else ''}"
        for i in range(400)
    ]
    # A few labels are incorrect, null or duplicated, or have no matching document.
    labels = [(i, int(i % 5 == 0 or i % 97 == 1)) for i in range(400)]
    labels += [labels[0], (1000, 1), (1001, 0), (1003, None), (None, 1), (9999, 1)]
    docs = create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows(1000)])
    model = fit_toxicity(
        docs,
        add_conflicting_columns(create_df(spark, labels, "doc_id long, toxic int")),
    )

    toxic_sentence = "Ba de, BLERGH!"
    held_out = [
        (
            1,
            f"{generate_sentences(rng, 9000)}\n{toxic_sentence}\n{generate_sentences(rng, 3)}",
        )
    ]
    held_out += [
        (2, generate_sentences(rng, 2000)),
        (3, "You too."),
        *make_edge_case_rows(2000),
    ]
    scored = collect_tuples(score_toxicity(create_documents_df(spark, held_out), model))
    assert collect_multiset((row[0],) for row in scored) == collect_multiset(
        (row[0],) for row in held_out
    )
    for doc_id, score, flagged_sentences in scored:
        actual = [
            (sentence["sentence_no"], sentence["text"])
            for sentence in flagged_sentences
        ]
        assert actual == ([(9000, toxic_sentence)] if doc_id == 1 else [])
        assert 0.7 < score <= 1 if doc_id == 1 else 0 < score < 0.3, (doc_id, score)


def test_detects_low_quality_text_without_negative_labels(spark):
    rng = Random(0)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:3] * 30),
    ]

    def generate_text(doc_id):
        clean_text = generate_sentences(rng, rng.randint(3, 30))
        return rng.choice(corruptions)(clean_text) if doc_id % 4 == 0 else clean_text

    docs = create_documents_df(
        spark,
        [*((i, generate_text(i)) for i in range(800)), *make_edge_case_rows(1000)],
    )
    model = fit_quality(
        docs, docs.filter("doc_id % 4 = 1 AND doc_id < 800 OR doc_id IS NULL")
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)

    held_out = [
        *((i, generate_text(i)) for i in range(200)),
        *make_edge_case_rows(1000),
    ]
    scored = collect_tuples(score_quality(create_documents_df(spark, held_out), model))
    scores = dict(scored)
    assert len(scored) == len(held_out) and all(0 <= score <= 1 for _, score in scored)
    assert [scores[i] >= 0.3 for i in range(200)] == [i % 4 != 0 for i in range(200)]
    assert scores[1000] == scores[1001] == scores[1002] == 0


def test_class_prior_includes_unsampled_documents(spark):
    rng, limit = Random(0), SampleLimit(max_rows=200)
    texts = [generate_sentences(rng, 10) for _ in range(1000)]
    texts_df = create_documents_df(spark, [*enumerate(texts)]).select("doc_id", "text")
    sampled_ids = {
        i
        for (i,) in collect_tuples(
            draw_stratified_sample(texts_df, {0: texts_df}, limit), "doc_id"
        )
    }
    clean_ids = {i for i in range(1000) if i % 4 == 1 or (i in sampled_ids and i % 4)}
    rows = [
        (i, text if i in clean_ids else text.replace(" ", " | "))
        for i, text in enumerate(texts)
    ]
    docs = create_documents_df(spark, rows)
    model = fit_quality(docs, docs.filter("doc_id % 4 = 1"), limit)
    assert model.prior == pytest.approx(len(clean_ids) / 1000, abs=0.03)


@pytest.mark.parametrize("prior", [0.2, 0.8])
def test_pu_learning_finds_near_optimal_boundary_for_overlapping_classes(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 2)) + 2.5 * is_positive[:, None]
    model = fit_positive_unlabelled(rng.normal(size=(1500, 2)) + 2.5, unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert ((unlabelled @ model.weights + model.bias > 0) == is_positive).mean() > 0.95


def test_sample_respects_row_and_byte_limits_and_ignores_partitioning(spark):
    texts_df = spark.range(300).selectExpr(
        "id", "repeat('x', int(id % 2 * 90 + 10)) AS text"
    )
    strata = {label: texts_df.filter(F.col("id") % 2 == label) for label in (0, 1)}
    limit = SampleLimit(max_rows=20, max_bytes=550)
    sample_df = draw_stratified_sample(texts_df, strata, limit)
    assert collect_multiset(sample_df, "label") == {(0,): 20, (1,): 5}
    assert collect_multiset(sample_df) == collect_multiset(
        draw_stratified_sample(texts_df.repartition(3), strata, limit)
    )
