"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of name. Every stage processes
untruncated text, returns empty output for empty input, and passes through null ids, languages and
sources.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.llm import boilerplate, bpe, decontamination, near_duplicates, toxicity
from weirline.llm.queries import WORD_TOKENIZER, read_table, tokenizer_file
from weirline.storage.scratch import materialize_result


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the labelled documents in ``sf_dir``. Null and empty texts are kept,
    and duplicate rows are either all kept or all dropped.
    """
    train_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(train_df, labels_df))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources and recompute ``n_chars``.

    Boilerplate-only documents are dropped, but exact and near-duplicates keep their body text for
    the next stage. Null texts, empty texts and duplicate rows are kept.
    """
    cleaned_df = boilerplate.clean_documents(docs)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Documents are linked when their five-word shingle sets are at least 80% similar. Null and empty
    texts are never treated as duplicates and are kept. Duplicate rows are reduced to one.
    """
    config = near_duplicates.SimilarityConfig(shingle_words=5, min_percent=80)
    return near_duplicates.drop_near_duplicates(docs, config)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``doc_id``, token ``ids``, decoded text and ``n_tokens`` for each row.

    Null and empty texts produce no tokens, and duplicate rows are encoded individually.
    """
    encoded_df = bpe.encode_documents(docs, tokenizer_file(WORD_TOKENIZER), decode=True)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""

    def run_stages() -> DataFrame:
        *filter_stages, (_, final_stage) = STAGES
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in filter_stages:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages, "corpus")
