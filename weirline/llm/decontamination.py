"""Detect benchmark items in training documents, including edited or reworded copies.

Rare n-grams from the items are used as *seeds*. A seed match pairs the surrounding passage with
the item, and word-level Smith-Waterman alignment verifies the candidate. N-grams are either
contiguous or *gapped*; gapped n-grams skip every third word to tolerate edits at those positions.

Rarity is the probability of an n-gram occurring by chance, estimated from corpus unigram counts.
Using the n-gram's own frequency would make the most heavily leaked items look the least rare.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.batches import split_batches, build_list_array, map_chunks
from weirline.llm.documents import pack_keyed_rows, row_key, text_key, sanitize_text
from weirline.llm.words import GOLDEN_GAMMA, split_normalised_words, ngram_hashes, mix64
from weirline.operators.partitioning import broadcast_if_small, salted_join, join_lookup
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize, materialize_result

ship_with_tasks(__name__)

MATCH, MISMATCH, GAP = 2, -1, -1
_BITMAP_FILTER_BITS = 1 << 26
_NGRAMS_SCHEMA = "words array<long>, grams array<struct<gram: long, position: long, gapped: boolean>>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for seed selection and leak detection.

    A seed has ``seed_words`` words and at least ``seed_bits`` bits of surprisal, regardless of how
    many items share it. Each item's ``min_seeds`` rarest n-grams of each kind (contiguous and
    gapped) are always seeds, with those shared by over ``seed_items`` distinct items ranked last.

    An alignment is a leak if it reaches ``min_similarity`` times the score of an exact match. The
    default tolerates a change to every third word. The threshold is clamped between the scores of
    ``min_words`` matching words (or the whole item, if shorter) and ``enough_words`` matching words.
    """

    seed_words: int = 3
    seed_bits: float = 22
    seed_items: int = 50
    min_seeds: int = 8
    min_similarity: float = 0.45
    min_words: int = 7
    enough_words: int = 20


def find_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return the best alignment for each pair of document and leaked benchmark item.

    ``items`` must have ``item_id`` and ``text``. Words are case-insensitive alphanumeric runs.
    Returns ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for an exact match) and the
    passage span, from ``start_word`` to ``stop_word`` (exclusive). Ties go to the earliest match.

    Texts are never truncated. Null or empty texts and items shorter than a seed never match. Rows
    are deduplicated by id and text, and null or duplicate ids are reported unchanged. If either
    input is empty, no rows are returned. Other columns are ignored.
    """
    leaks = _materialize_leaks(docs, items, thresholds)
    return leaks.select("row_key.doc_id", *leaks.drop("row_key").columns)


def drop_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving all columns unchanged."""
    leaks = _materialize_leaks(docs, items, thresholds)
    return (
        pack_keyed_rows(docs)
        .join(broadcast_if_small(leaks), "row_key", "left_anti")
        .select("row.*")
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and stop offsets in ``passage``."""
    score, item_stop, stop = _find_max_score_cell(item, passage)
    _, _, length = _find_max_score_cell(item[:item_stop][::-1], passage[:stop][::-1])
    return score, stop - length, stop


def _materialize_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    return materialize_result(
        docs.sparkSession, lambda: _compute_leaks(docs, items, thresholds), "leaks"
    )


def _compute_leaks(
    docs: DataFrame, items: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    ngram_size = thresholds.seed_words
    keyed_items = items.select("item_id", sanitize_text()).withColumn(
        "text_key", text_key()
    )
    item_ids = materialize(keyed_items.select("text_key", "item_id").distinct(), "ids")
    items = _with_ngrams(
        keyed_items.select("text_key", "text").distinct(), ngram_size, "item_no"
    )
    seeds = materialize(_select_seeds(items, docs, thresholds), "seeds")
    texts = docs.select(row_key(), sanitize_text())
    candidates = _with_ngrams(
        texts, ngram_size, "suspect_no", _broadcast_bitmap_filter(seeds.select("gram"))
    )
    pairs = _extract_candidate_passages(candidates, seeds, items)

    n_words = F.size("item")
    min_matches = F.greatest(
        n_words * thresholds.min_similarity,
        F.least(n_words, F.lit(thresholds.min_words)),
    )
    min_score = MATCH * F.least(min_matches, F.lit(thresholds.enough_words))
    # Item words missing from the passage can never match, which bounds the alignment score.
    score_upper_bound = MATCH * (n_words - F.size(F.array_except("item", "passage")))
    scored = map_chunks(
        pairs.filter(score_upper_bound >= min_score).select(
            "row_key",
            "text_key",
            "offset",
            min_score.alias("needed"),
            (MATCH * n_words).alias("verbatim"),
            F.array("item", "passage").alias("pair"),
        ),
        "pair",
        _align_pairs,
        "score long, start long, stop long",
    )
    leak = F.struct(
        "score",
        (F.col("score") / F.col("verbatim")).alias("similarity"),
        (F.col("offset") + F.col("start")).alias("start_word"),
        (F.col("offset") + F.col("stop")).alias("stop_word"),
    )
    best_matches = materialize(
        scored.filter(F.col("score") >= F.col("needed"))
        .groupBy("row_key", "text_key")
        .agg(F.min_by(leak, F.struct(-F.col("score"), leak)).alias("leak")),
        "best",
    )
    return join_lookup(best_matches, item_ids, ["text_key"]).select(
        "row_key", "item_id", "leak.*"
    )


def _with_ngrams(
    texts: DataFrame,
    ngram_size: int,
    id_col: str,
    bitmap_filter: Broadcast | None = None,
) -> DataFrame:
    """Replace ``text`` with hashed ``words`` and ``grams``, and add a unique id in ``id_col``.

    N-grams are filtered by ``bitmap_filter`` if given. Rows left with no n-grams are dropped.
    """

    def extract_ngrams(chunk: pa.Array) -> tuple:
        words = split_normalised_words(chunk)
        hashes = words.hashes()
        parent_indices = words.owners()

        def filter_ngrams(ngrams: np.ndarray, span: int, gapped: bool) -> np.ndarray:
            ngrams = ngrams.view(np.int64)
            starts = words.begin_runs(span)
            if bitmap_filter is not None:
                starts = starts[_might_contain(bitmap_filter.value, ngrams[starts])]
            return np.stack([starts, ngrams[starts], np.full(len(starts), gapped)])

        offsets = _gapped_offsets(ngram_size)
        contiguous = filter_ngrams(ngram_hashes(hashes, ngram_size), ngram_size, False)
        combined = np.hstack(
            [
                contiguous,
                filter_ngrams(
                    _hash_gapped_ngrams(hashes, offsets), offsets[-1] + 1, True
                ),
            ]
        )
        starts, ngrams, gapped = combined[:, np.argsort(combined[0], kind="stable")]
        positions = starts - words.bounds[parent_indices[starts]]
        ngram_structs = pa.StructArray.from_arrays(
            [ngrams, positions, gapped.astype(bool)], ["gram", "position", "gapped"]
        )
        word_mask = np.isin(parent_indices, parent_indices[starts], kind="table")
        return (
            build_list_array(
                hashes.view(np.int64)[word_mask], parent_indices[word_mask], len(chunk)
            ),
            build_list_array(ngram_structs, parent_indices[starts], len(chunk)),
        )

    result = map_chunks(texts, "text", extract_ngrams, _NGRAMS_SCHEMA).filter(
        F.size("grams") > 0
    )
    return materialize(
        result.withColumn(id_col, F.monotonically_increasing_id()), "grams"
    )


def _gapped_offsets(ngram_size: int) -> list[int]:
    """Return the relative word offsets of a gapped n-gram: 0, 1, 3, 4, 6 and so on."""
    return [i + i // 2 for i in range(ngram_size)]


def _hash_gapped_ngrams(hashes: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Hash the words at ``offsets`` from each position.

    The hash differs from that of a contiguous n-gram of the same words.
    """
    ngrams = np.ones(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def _select_seeds(
    items: DataFrame, docs: DataFrame, thresholds: LeakThresholds
) -> DataFrame:
    """Return each item's rare n-grams with their ``first`` and ``last`` positions in the item."""
    words = items.select("item_no", F.posexplode("words").alias("position", "word"))
    counts = materialize(
        _count_words(docs, _broadcast_bitmap_filter(words.select("word"))), "counts"
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    by_item = Window.partitionBy("item_no")
    surprisal = F.log2((total + 1) / (F.coalesce("n", F.lit(0)) + 1))
    contiguous_bits, gapped_bits = (
        sum(
            F.lead(surprisal, offset).over(by_item.orderBy("position"))
            for offset in offsets
        )
        for offsets in (
            range(thresholds.seed_words),
            _gapped_offsets(thresholds.seed_words),
        )
    )
    bits_by_position = words.join(counts, "word", "left").select(
        "item_no",
        "position",
        contiguous_bits.alias("solid_bits"),
        gapped_bits.alias("gapped_bits"),
    )
    ngram_bits = F.when(F.col("gapped"), F.col("gapped_bits")).otherwise(
        F.col("solid_bits")
    )
    ngrams = materialize(
        items.select("item_no", F.size("words").alias("n_words"), F.inline("grams"))
        .join(bits_by_position, ["item_no", "position"])
        .groupBy("item_no", "n_words", "gram", "gapped")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.max(ngram_bits).alias("bits"),
        ),
        "grams",
    )
    item_counts = ngrams.groupBy("gram").agg(F.count("*").alias("n_items"))
    common = materialize(
        item_counts.filter(F.col("n_items") > thresholds.seed_items), "common"
    )
    by_kind = Window.partitionBy("item_no", "gapped")
    rank = F.row_number().over(by_kind.orderBy("n_items", F.desc("bits"), "gram"))
    is_rare = F.col("bits") >= thresholds.seed_bits
    return (
        ngrams.join(common, "gram", "left")
        .withColumn("rank", rank)
        .filter(is_rare | (F.col("rank") <= thresholds.min_seeds))
        .select("gram", "item_no", "n_words", "first", "last")
    )


def _count_words(docs: DataFrame, bitmap_filter: Broadcast) -> DataFrame:
    """Count each ``word`` that passes ``bitmap_filter``. All others are counted under null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            hashes = split_normalised_words(chunk["text"]).hashes().view(np.int64)
            words = pa.array(hashes, mask=~_might_contain(bitmap_filter.value, hashes))
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "word long, n long"
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _extract_candidate_passages(
    candidates: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each ``item`` with each ``passage`` located by its seed matches.

    Passages are padded by the item's length on both sides. Pairs are partitioned by document, so
    the alignments for a heavily leaked item are spread across all tasks.
    """
    position = F.col("position")
    n_words = F.col("n_words")
    windows = (
        salted_join(candidates.select("suspect_no", F.inline("grams")), seeds, ["gram"])
        .groupBy(
            "suspect_no", "item_no", F.floor((position - F.col("first")) / n_words)
        )
        .agg(
            F.greatest(F.min(position - F.col("last") - n_words), F.lit(0)).alias(
                "offset"
            ),
            F.max(position - F.col("first") + 2 * n_words).alias("end"),
        )
    )
    passage = F.slice("words", F.col("offset") + 1, F.col("end") - F.col("offset"))
    item_words = items.select("item_no", "text_key", F.col("words").alias("item"))
    paired = salted_join(materialize(windows, "windows"), item_words, ["item_no"])
    return paired.join(candidates, "suspect_no").select(
        "row_key", "text_key", "item", "offset", passage.alias("passage")
    )


def _broadcast_bitmap_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a fixed 8 MB membership bitmap of ``hashes``. False positives are possible."""
    bit = F.pmod(hashes[0], F.lit(_BITMAP_FILTER_BITS))
    buckets = hashes.groupBy(F.bitmap_bucket_number(bit + 1)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1))
    )
    bitmap = bytearray(_BITMAP_FILTER_BITS // 8)
    for bucket_no, bucket in buckets.collect():
        bitmap[(bucket_no - 1) * len(bucket) : bucket_no * len(bucket)] = bucket
    return hashes.sparkSession.sparkContext.broadcast(np.frombuffer(bitmap, np.uint8))


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes & (_BITMAP_FILTER_BITS - 1)
    return (bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _align_pairs(pairs: pa.ListArray) -> np.ndarray:
    return np.array(
        [align(*(seq.values.to_numpy() for seq in pair)) for pair in pairs]
    ).T


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum Smith-Waterman score and its row and column, using linear space."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_no, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[column := row.argmax()] > best[0]:
            best = int(row[column]), row_no, int(column)
    return best
