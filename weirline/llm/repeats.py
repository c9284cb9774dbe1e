"""Deduplicate long passages using a sparse, word-level suffix array.

Each *window* of ``min_words`` words selects a minimiser: the position whose prefix (the next few
words, or ``head``) has the smallest hash. Identical windows select the same position, so only
suffixes that start at minimisers need sorting, about one in eighteen, and only if their prefix
occurs more than once. Adjacent sorted suffixes are compared to the right, then extended leftwards.

A skewed prefix, with too many suffixes for one task, is sharded by full-window hash. Each task
pre-aggregates to its first occurrence of each window, and only the global first is returned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.llm.batches import (
    split_batches,
    build_list_array,
    map_chunks,
    offsets_to_parent_indices,
)
from weirline.llm.documents import text_key, sanitize_text
from weirline.llm.words import Bytes, TokenizedTexts, ngram_hashes, split_words
from weirline.operators.partitioning import salted_join
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize, materialize_result

ship_with_tasks(__name__)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_MAX_RANK = 2**63 - 1
_SUFFIXES_PER_SHARD = 20_000
_MATCHES_SCHEMA = "text_no long, start long, stop long, later boolean"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_repeated_words long, n_removed_words long,"
    " removed array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class _WindowConfig:
    """Window and prefix (``head``) lengths, in words."""

    window: int

    @property
    def head(self) -> int:
        return -(-self.window // 3)

    @property
    def reach(self) -> int:
        """Maximum offset of a minimiser from the start of its window."""
        return self.window - self.head


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_sorted: int = 2000
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurred earlier in the corpus.

    Words are split on ASCII whitespace and must match in case and punctuation. Occurrences are
    ordered by ``doc_id``, then by position in the text. ``max_sorted`` caps the number of suffixes
    a task sorts per prefix; it does not affect the result.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_repeated_words`` (in
    duplicated passages, including first occurrences), ``n_removed_words``, and the
    ``removed`` spans as code point offsets ``(start, stop)`` into the original text.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with the
    same id and text are treated as one document and get identical results. Null ids sort last, and
    ties on id are broken by digest. Empty input returns no rows, and other columns are ignored.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_RANK))
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), rank.alias("rank"), text_key(), "text"
    )
    repeats = materialize_result(
        docs.sparkSession,
        lambda: _find_repeats(keyed_docs, _WindowConfig(min_words), max_sorted),
        "repeats",
    )
    is_duplicate = F.col("rank") > F.col("first_rank")
    full_match = F.array(_match_struct(F.lit(0), F.col("n_words"), is_duplicate))
    passages = F.coalesce("matches", F.array())
    matches = (
        F.when(is_duplicate, full_match)
        .when(F.col("copied"), F.concat(full_match, passages))
        .otherwise(passages)
    )
    annotated = salted_join(
        keyed_docs, repeats, ["text_key"], "left", counted_by="n_copies"
    ).select(
        "doc_id", F.make_valid_utf8("text").alias("text"), matches.alias("matches")
    )
    return annotated.mapInArrow(
        lambda batches: map(_remove_matched_passages, split_batches(batches, "text")),
        _RESULT_SCHEMA,
    )


def _find_repeats(docs: DataFrame, config: _WindowConfig, max_sorted: int) -> DataFrame:
    """Return the distinct texts that have exact duplicates (``copied``) or passage ``matches``."""
    sampled = map_chunks(
        docs.select("rank", "text_key", sanitize_text()),
        "text",
        lambda texts: _sample_prefix_hashes(texts, config),
        "n_words long, heads array<long>",
    )
    texts = materialize(
        sampled.filter(F.col("n_words") >= config.window)
        .groupBy("text_key", "n_words")
        .agg(
            F.min("rank").alias("rank"),
            (F.min("rank") < F.max("rank")).alias("copied"),
            F.count("*").alias("n_copies"),
            F.first("heads").alias("heads"),
        )
        .withColumn("text_no", F.monotonically_increasing_id()),
        "texts",
    )
    candidates = materialize(_find_candidates(docs, texts, max_sorted), "suspects")
    matches = _match_by_sorting(candidates, config)
    if n_skewed := candidates.agg(F.sum(F.size("to_count"))).first()[0]:
        matches = matches.unionByName(_match_by_counting(candidates, config, n_skewed))
    match = F.struct("start", "stop", "later")
    matches = matches.groupBy("text_no").agg(F.collect_list(match).alias("matches"))
    return (
        texts.join(matches, "text_no", "left")
        .filter(F.col("copied") | F.col("matches").isNotNull())
        .withColumnRenamed("rank", "first_rank")
        .select("text_key", "first_rank", "n_words", "n_copies", "copied", "matches")
    )


def _find_candidates(docs: DataFrame, texts: DataFrame, max_sorted: int) -> DataFrame:
    """Return texts with shared prefixes, and the indices of the minimisers to sort or count."""
    suffixes = texts.select("text_no", F.posexplode("heads").alias("minimiser", "head"))
    shared_prefixes = suffixes.groupBy("head").count().filter(F.col("count") > 1)
    is_skewed = F.col("count") > max_sorted
    candidates = (
        salted_join(
            suffixes,
            materialize(shared_prefixes, "heads"),
            ["head"],
            counted_by="count",
        )
        .groupBy("text_no")
        .agg(
            F.collect_list(F.when(~is_skewed, F.col("minimiser"))).alias("to_sort"),
            F.collect_list(F.when(is_skewed, F.col("minimiser"))).alias("to_count"),
        )
        .join(texts.select("text_no", "rank", "text_key"), "text_no")
    )
    unique_docs = docs.select("rank", "text_key", sanitize_text()).dropDuplicates(
        ["rank", "text_key"]
    )
    return unique_docs.join(
        materialize(candidates, "wanted"), ["rank", "text_key"]
    ).select(
        "rank",
        F.hash("text_key").alias("tie"),
        "text_no",
        "text",
        "to_sort",
        "to_count",
    )


def _match_by_sorting(candidates: DataFrame, config: _WindowConfig) -> DataFrame:
    suffixes = candidates.filter(F.size("to_sort") > 0).mapInArrow(
        lambda batches: (
            _build_suffixes(chunk, config) for chunk in split_batches(batches, "text")
        ),
        "rank long, tie int, text_no long, position long, head long, before binary, after binary",
    )
    sorted_suffixes = suffixes.repartition("head").sortWithinPartitions("head", "after")
    return sorted_suffixes.mapInArrow(
        lambda batches: (
            matches
            for batch in _rebatch_by_prefix(batches)
            for matches in _extend_matches(batch, config)
        ),
        _MATCHES_SCHEMA,
    )


def _match_by_counting(
    candidates: DataFrame, config: _WindowConfig, n_skewed: int
) -> DataFrame:
    """Match windows of skewed prefixes by hash; every occurrence after the first is a duplicate."""
    skewed = candidates.filter(F.size("to_count") > 0)
    n_shards = n_skewed // _SUFFIXES_PER_SHARD + 1
    first_occurrences = (
        skewed.mapInArrow(
            lambda batches: (
                _shard_windows(chunk, config, n_shards)
                for chunk in split_batches(batches, "text")
            ),
            "shard long, windows binary",
        )
        .groupBy("shard")
        .applyInArrow(
            _classify_first_occurrences,
            "text_no long, unique array<long>, copied array<long>",
        )
        .groupBy("text_no")
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("unique", "copied")
            )
        )
    )
    return skewed.join(first_occurrences, "text_no", "left").mapInArrow(
        lambda batches: (
            _resolve_matches(chunk, config) for chunk in split_batches(batches, "text")
        ),
        _MATCHES_SCHEMA,
    )


def _match_struct(start: Column, stop: Column, is_later: Column) -> Column:
    return F.struct(
        start.cast("long").alias("start"), stop.alias("stop"), is_later.alias("later")
    )


def _find_minimisers(
    words: TokenizedTexts, hashes: np.ndarray, config: _WindowConfig
) -> np.ndarray:
    """Return three rows: each minimiser's position, first window start and last window start."""
    prefix_hashes = ngram_hashes(hashes, config.head)
    # Pack the position into the low 32 bits so that ties resolve to the leftmost position.
    min_keys = prefix_hashes & ~_LOW_32_MASK | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, config.reach + 1 - width):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    window_starts = words.begin_runs(config.window)
    positions = (min_keys[window_starts] & _LOW_32_MASK).view(np.int64)
    is_first = np.diff(positions, prepend=-1) != 0
    is_last = np.diff(positions, append=-1) != 0
    return np.stack(
        [positions[is_first], window_starts[is_first], window_starts[is_last]]
    )


def _sample_prefix_hashes(texts: pa.Array, config: _WindowConfig) -> tuple:
    words = split_words(texts)
    hashes = words.hashes()
    positions, _, _ = _find_minimisers(words, hashes, config)
    prefix_hashes = ngram_hashes(hashes, config.head)[positions].view(np.int64)
    return np.diff(words.bounds), build_list_array(
        prefix_hashes, words.owners()[positions], len(texts)
    )


def _select_minimisers(
    texts: pa.Array, indices: pa.ListArray, config: _WindowConfig
) -> tuple:
    """Look up the minimisers listed for each text in ``indices``.

    Returns the word hashes and, for each selected minimiser, its text index, that text's word
    offset and its column from :func:`_find_minimisers`.
    """
    words = split_words(texts)
    hashes = words.hashes()
    minimisers = _find_minimisers(words, hashes, config)
    text_indices = pc.list_parent_indices(indices).to_numpy()
    text_offsets = words.bounds[text_indices]
    selected = (
        np.searchsorted(minimisers[0], text_offsets) + indices.flatten().to_numpy()
    )
    return hashes, text_indices, text_offsets, minimisers[:, selected]


def _build_suffixes(texts: pa.RecordBatch, config: _WindowConfig) -> pa.RecordBatch:
    """Build suffix rows with 32-bit hashes of the words in their windows, zero-padded outside."""
    hashes, text_indices, text_offsets, (positions, first, last) = _select_minimisers(
        texts["text"], texts["to_sort"], config
    )
    padded = np.pad(
        np.maximum(hashes.astype(np.uint32), 1), (config.reach, config.window)
    )
    context = np.lib.stride_tricks.sliding_window_view(
        padded, config.reach + config.window
    )[positions]
    offsets = np.arange(-config.reach, config.window)
    context[offsets < (first - positions)[:, None]] = 0
    context[offsets >= (last - positions + config.window)[:, None]] = 0
    return _append_columns(
        texts.select(["rank", "tie", "text_no"]).take(text_indices),
        position=positions - text_offsets,
        head=ngram_hashes(hashes, config.head)[positions].view(np.int64),
        before=[row.tobytes() for row in context[:, : config.reach]],
        after=[row.tobytes() for row in context[:, config.reach :]],
    )


def _hash_windows(
    texts: pa.RecordBatch, config: _WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and hash of each window of the skewed prefixes."""
    hashes, text_indices, text_offsets, (_, first, last) = _select_minimisers(
        texts["text"], texts["to_count"], config
    )
    offsets = np.cumulative_sum(last - first + 1, include_initial=True)
    minimiser_indices = offsets_to_parent_indices(offsets)
    starts = (
        first[minimiser_indices]
        + np.arange(len(minimiser_indices))
        - offsets[minimiser_indices]
    )
    window_hashes = ngram_hashes(hashes, config.window)[starts].view(np.int64)
    return (
        text_indices[minimiser_indices],
        starts - text_offsets[minimiser_indices],
        window_hashes,
    )


def _first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Deduplicate windows by hash, keeping the first occurrence and summing the counts.

    Each row is ``(hash, rank, tie, text_no, start, count)``.
    """
    windows = windows[np.lexsort(windows.T[::-1])]
    _, first_indices = np.unique(windows[:, 0], return_index=True)
    return np.c_[
        windows[first_indices, :-1], np.add.reduceat(windows[:, -1], first_indices)
    ]


def _shard_windows(
    texts: pa.RecordBatch, config: _WindowConfig, n_shards: int
) -> pa.RecordBatch:
    text_indices, starts, window_hashes = _hash_windows(texts, config)
    sort_keys = (
        texts[name].to_numpy()[text_indices] for name in ("rank", "tie", "text_no")
    )
    windows = _first_occurrences(
        np.column_stack([window_hashes, *sort_keys, starts, np.ones_like(starts)])
    )
    windows = windows[np.argsort(windows[:, 0] % n_shards)]
    shards, shard_starts = np.unique(windows[:, 0] % n_shards, return_index=True)
    payloads = [
        shard_rows.tobytes() for shard_rows in np.split(windows, shard_starts[1:])
    ]
    return pa.record_batch({"shard": shards, "windows": payloads})


def _classify_first_occurrences(parcels: pa.Table) -> pa.Table:
    """Return each text's first-occurrence window starts, split into ``unique`` and ``copied``."""
    windows = np.frombuffer(b"".join(parcels["windows"].to_pylist()), np.int64).reshape(
        -1, 6
    )
    windows = _first_occurrences(windows)[:, 3:]
    text_ids, starts, counts = windows[np.argsort(windows[:, 0])].T
    text_ids, text_indices = np.unique(text_ids, return_inverse=True)
    masks = {"unique": counts == 1, "copied": counts > 1}
    columns = {
        name: build_list_array(starts[mask], text_indices[mask], len(text_ids))
        for name, mask in masks.items()
    }
    return pa.table({"text_no": text_ids, **columns})


def _resolve_matches(texts: pa.RecordBatch, config: _WindowConfig) -> pa.RecordBatch:
    text_indices, starts, _ = _hash_windows(texts, config)
    first_occurrences = (
        texts.select(["text_no", "unique", "copied"]).to_pydict().values()
    )
    matches = []
    for windows, text_id, unique, copied in zip(
        build_list_array(starts, text_indices, len(texts)), *first_occurrences
    ):
        duplicates = np.setdiff1d(windows.values, (unique or []) + (copied or []))
        for match_starts, is_later in (
            (np.array(copied or [], np.int64), False),
            (duplicates, True),
        ):
            matches += [
                (text_id, *span, is_later)
                for span in _merge_ranges(match_starts, match_starts + config.window)
            ]
    text_id, start, stop, is_later = np.array(matches, np.int64).reshape(-1, 4).T
    return pa.record_batch(
        {"text_no": text_id, "start": start, "stop": stop, "later": is_later > 0}
    )


def _append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def _rebatch_by_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that all suffixes with the same prefix are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        prefix_hashes = batch["head"].to_numpy()
        if n_complete := int(np.searchsorted(prefix_hashes, prefix_hashes[-1])):
            yield batch.slice(0, n_complete)
        pending = [batch.slice(n_complete)]
    yield from pending


def _extend_matches(
    suffixes: pa.RecordBatch, config: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the span each sorted suffix shares with any other suffix, and with an earlier one.

    Each leftward extension does a stable sort on the added word. This keeps the suffixes sorted,
    so the best match stays adjacent even if a longer rightward match previously separated them.
    """
    before, after = (
        np.frombuffer(Bytes.of(suffixes[side]).data, np.uint32).reshape(
            len(suffixes), -1
        )
        for side in ("before", "after")
    )
    context = np.hstack([before, after])
    positions = suffixes["position"].to_numpy()
    text_ids = suffixes["text_no"].to_numpy()
    corpus_rank = np.argsort(
        np.lexsort([positions, text_ids, suffixes["tie"], suffixes["rank"]])
    )
    is_repeated, is_later = np.zeros((2, len(suffixes), config.reach + 1), bool)
    order = np.arange(len(suffixes))
    for start in range(config.reach, -1, -1):
        order = order[context[order, start] != 0]
        order = order[np.argsort(context[order, start], kind="stable")]
        complete = order[context[order, start + config.window - 1] != 0]
        if len(complete) > 1:
            windows = context[complete, start : start + config.window]
            is_boundary = (windows[1:] != windows[:-1]).any(axis=1)
            offsets = np.flatnonzero(np.r_[True, is_boundary, True])
            group_ids = offsets_to_parent_indices(offsets)
            ranks = corpus_rank[complete]
            is_repeated[complete, start] = np.diff(offsets)[group_ids] > 1
            is_later[complete, start] = (
                ranks > np.minimum.reduceat(ranks, offsets[:-1])[group_ids]
            )

    # Skip the redundant second row when all of a suffix's matches have an earlier occurrence.
    is_repeated[(is_repeated == is_later).all(axis=1)] = False
    for flags in (is_repeated, is_later):
        has_match = flags.any(axis=1)
        yield pa.record_batch(
            {
                "text_no": text_ids[has_match],
                "start": positions[has_match]
                - config.reach
                + flags[has_match].argmax(axis=1),
                "stop": positions[has_match]
                + config.window
                - flags[has_match, ::-1].argmax(axis=1),
                "later": np.full(has_match.sum(), flags is is_later),
            }
        )


def _remove_matched_passages(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = docs["text"].to_pylist()
    removed = [[] for _ in range(len(docs))]
    n_repeated, n_removed = np.zeros((2, len(docs)), np.int64)
    for row in np.flatnonzero(pc.list_value_length(docs["matches"])).tolist():
        start, stop, is_later = map(np.asarray, docs["matches"][row].values.flatten())
        to_remove = _merge_ranges(start[is_later], stop[is_later])
        n_repeated[row], n_removed[row] = (
            np.diff(_merge_ranges(start, stop)).sum(),
            np.diff(to_remove).sum(),
        )
        if len(to_remove):
            texts[row], removed[row] = _remove_word_ranges(texts[row], to_remove)
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    return _append_columns(
        docs.select(["doc_id"]),
        text=pa.array(texts, pa.string()),
        n_repeated_words=n_repeated,
        n_removed_words=n_removed,
        removed=pa.array(removed, pa.list_(span_type)),
    )


def _merge_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges into ``(start, stop)`` rows."""
    starts, stops = np.sort(starts), np.sort(stops)
    overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
    return np.stack(
        [np.delete(starts, overlaps + 1), np.delete(stops, overlaps)], axis=1
    )


def _remove_word_ranges(
    text: str, ranges: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove word ranges and their trailing whitespace; return the text and the removed spans."""
    # Encode one byte per character so that byte offsets equal code point offsets.
    starts = split_words(pa.array([text.encode("ascii", "replace")])).starts
    spans = np.append(starts, len(text))[ranges]
    retained_spans = np.r_[0, spans.ravel(), len(text)].reshape(-1, 2).tolist()
    return "".join(text[start:stop] for start, stop in retained_spans), list(
        map(tuple, spans.tolist())
    )
