"""Test the pipeline on a corpus with one injected defect per stage. The toxic word is made up."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    generate_sentences,
    add_conflicting_columns,
)
from tests.support import create_arrow_table, collect_multiset, collect_tuples
from weirline.llm.queries import WORD_TOKENIZER, read_table, tokenizer_file

FOOTER = "\nFollow us everywhere."
TOXIC_IDS = list(range(0, 200, 8))
# The ids of the rows that each filtering stage drops. 1020 is the second copy of a duplicate row.
DROPPED_IDS_BY_STAGE = [TOXIC_IDS, [300], [301, 302, 1020], [303]]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_sentences(rng, 4)
    texts = [
        generate_sentences(rng, 15) + " Zorkface! Zorkface!" * (doc_id in TOXIC_IDS)
        for doc_id in range(200)
    ]
    rows = [
        (doc_id, text + FOOTER * (doc_id < 40), f"site{doc_id % 20}")
        for doc_id, text in enumerate(texts)
    ]
    defective_texts = [
        FOOTER,
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        f"{generate_sentences(rng, 9)} {benchmark_text}",
    ]
    rows += [
        (doc_id, text, "site0") for doc_id, text in enumerate(defective_texts, 300)
    ]
    rows += [(*row, None) for row in make_edge_case_rows(1000)]
    tables = {
        "documents": (
            [(doc_id, text, None, site, None) for doc_id, text, site in rows],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (
            [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in range(150)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, benchmark_text)], "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        pq.write_table(
            create_arrow_table(*rows_and_schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir), rows


def test_each_stage_drops_only_expected_rows(spark, planted, tmp_path):
    corpus_dir, rows = planted
    docs_df = add_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    input_dtypes = docs_df.dtypes
    remaining_ids = Counter((row[0],) for row in rows)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [*DROPPED_IDS_BY_STAGE, []], strict=True
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= Counter((doc_id,) for doc_id in dropped_ids)
        assert collect_multiset(docs_df, "doc_id") == remaining_ids, name
        assert docs_df.dtypes == input_dtypes or name == "bpe"
        if name == "line_dedup":
            assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_pipeline_encodes_cleaned_texts(spark, planted):
    corpus_dir, rows = planted
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    dropped_ids = set(sum(DROPPED_IDS_BY_STAGE, [])) - {1020}
    cleaned_rows = {
        (doc_id, text and text.replace(FOOTER, ""))
        for doc_id, text, _ in rows
        if doc_id not in dropped_ids
    }
    expected = [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in cleaned_rows
    ]
    assert collect_multiset(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids"
    ) == collect_multiset(expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, planted, name):
    corpus_dir, _ = planted
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    assert (
        collect_tuples(dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus_dir))
        == []
    )
