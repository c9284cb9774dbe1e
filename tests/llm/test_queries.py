"""Test the queries on sample tables and empty tables."""

import hashlib
import html
import re
import struct
import subprocess
import sys
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from tests.support import assert_same_rows, collect_multiset, read_rows, collect_tuples
from weirline.llm import queries, statements

TABLES = ("documents", "labels", "pages", "embeddings", "benchmark")
LOAD_ALL_WITHOUT_PACKAGE = """
import pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id = str
sys.modules["weirline"] = None
while sys.stdin.buffer.peek():
    pickle.load(sys.stdin.buffer)
"""


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
        (queries.embedding_groups, statements.EMBEDDING_GROUPS),
        (queries.boilerplate_free_texts, statements.BOILERPLATE_FREE_TEXTS),
    ],
    ids=["near duplicates", "embeddings", "boilerplate"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(statement))
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "column", "fold", "threshold", "min_recall"),
    [
        (queries.toxicity_scores, 2, (3, 1), 0.7, 0.7),
        (queries.quality_scores, 1, (5, 0), 0.3, 0.98),
    ],
    ids=["toxicity", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, column, fold, threshold, min_recall
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    scored_rows = collect_tuples(
        query(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert len(scored_rows) == len(read_rows(sample_dir, "documents"))
    for doc_id, held_out, score, prediction in scored_rows:
        assert (held_out, prediction) == (is_held_out(doc_id), score >= threshold)
    labels = read_rows(sample_dir, "labels")
    predictions = {row[0]: row[3] for row in scored_rows}
    confusion_matrix = collect_multiset(
        (row[column], predictions[row[0]]) for row in labels if is_held_out(row[0])
    )
    assert confusion_matrix[1, 1] >= min_recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix.total()

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    training_labels = pq.read_table(f"{sample_dir}/labels.parquet").filter(
        [not is_held_out(row[0]) for row in labels]
    )
    pq.write_table(training_labels, tmp_path / "labels.parquet")
    rescored_df = query(spark, str(tmp_path))
    assert collect_multiset(
        rescored_df, "doc_id", "held_out", "score", "predicted"
    ) == collect_multiset(scored_rows)


def test_page_texts_extracts_article_text(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_multiset(queries.page_texts(spark, sample_dir)) == collect_multiset(
        expected
    )


def test_round_trip_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text, *_ in read_rows(small_dir, "documents"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in outputs))
        )
    assert collect_multiset(
        queries.bpe_round_trip(spark, small_dir)
    ) == collect_multiset(expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.quality_scores,
        queries.page_texts,
        queries.unigram_token_counts,
        queries.embedding_groups,
        queries.bpe_round_trip,
        queries.benchmark_leaks,
        queries.near_duplicate_groups,
        queries.repeat_free_texts,
        queries.boilerplate_free_texts,
    ],
)
def test_empty_tables_return_no_rows_and_udfs_unpickle_without_package(
    spark, small_dir, tmp_path, monkeypatch, query
):
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    pickled_commands = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, command):
        pickled_commands.append(original_dumps(serializer, command))
        return pickled_commands[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    assert query(spark, str(tmp_path)).collect() == []
    command = [sys.executable, "-c", LOAD_ALL_WITHOUT_PACKAGE]
    subprocess.run(command, input=b"".join(pickled_commands), check=True)
