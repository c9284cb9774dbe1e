"""Queries that run each operator on a full table, given a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm import (
    boilerplate,
    bpe,
    decontamination,
    embedding_duplicates,
    main_text,
    near_duplicates,
    quality,
    repeats,
    token_counts,
    toxicity,
)
from weirline.operators.partitioning import spread

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity and flag toxic sentences, training on two thirds of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        *_prediction_columns(held_out, toxicity.THRESHOLD), "offending"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, training on four of five folds with positive labels only."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    trusted = read_table(spark, sf_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    model = quality.fit_quality(docs.filter(~held_out), trusted)
    return quality.score_quality(docs, model).select(
        _prediction_columns(held_out, quality.THRESHOLD)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    return main_text.extract_main_text(spread(pages), main_text.fit_extractor(pages))


def unigram_token_counts(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens using a 32,000-piece unigram model."""
    scores = token_counts.read_piece_scores(tokenizer_file(PIECE_TOKENIZER, tokenizers))
    return token_counts.count_tokens(
        spread(read_table(spark, sf_dir, "documents")), scores
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and group at a cosine similarity threshold of 0.95."""
    return embedding_duplicates.group_similar_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizers)
    return bpe.encode_documents(docs, tokenizer_path, packed=True, decode=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find benchmark items that appear in documents, with the aligned passage and its score."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, items)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 80% over four-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=4, min_percent=80)
    return near_duplicates.group_near_duplicates(
        read_table(spark, sf_dir, "documents"), config
    )


def repeat_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence."""
    return repeats.remove_repeated_passages(read_table(spark, sf_dir, "documents"))


def boilerplate_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear around different texts in ten or more sources."""
    return boilerplate.remove_boilerplate(read_table(spark, sf_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
