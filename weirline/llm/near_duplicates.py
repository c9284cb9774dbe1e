"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are merged first. Distinct texts are bucketed by LSH banding of SuperMinHash
signatures, and texts that share a bucket are grouped by its *leader*, the minimum node id. Each
text is therefore shuffled once per leader, not once per band or candidate pair. Candidates are
verified on the full shingle sets, and union-find reduces the matches to one edge per text. The
pairs of a group are never materialized as rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.batches import build_list_array, map_chunks
from weirline.llm.documents import pack_keyed_rows, row_key, text_key, sanitize_text
from weirline.llm.superminhash import band_keys, shingle_sets, compute_signatures
from weirline.llm.tiles import (
    assign_tiles,
    slices_needed,
    union_sets,
    with_component_ids,
)
from weirline.operators.components import connected_components
from weirline.operators.partitioning import broadcast_if_small, salted_join, join_lookup
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize, materialize_result

ship_with_tasks(__name__)

# A text's weight is its shingle count plus this overhead, which caps the short texts per slice.
_TEXT_WEIGHT = 500
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with a probability of about ``(1 - s ** band_size)
    ** n_bands``: by default 3 in a million at the threshold, and far less above it.
    ``slice_shingles`` bounds per-task memory without dropping any candidates.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_size: int = 5
    slice_shingles: int = 400_000


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent. ``component_id`` is the minimum id in the connected component, and the
    document with that id is kept.

    Texts are never truncated. A null, empty or blank text has no shingles and no links. Duplicate
    rows get identical results, and rows that share only an id are each grouped by their own text.
    Null ids sort last. Empty input gives an empty result, and other columns are ignored.
    """
    groups = materialize_result(
        docs.sparkSession, lambda: _compute_groups(docs, config), "groups"
    )
    return groups.drop("text_key", "group")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per :func:`group_near_duplicates` group, with all its columns unchanged.

    The row with the minimum id is kept exactly once. Ties are broken by the smallest text digest.
    """

    def find_duplicates() -> DataFrame:
        """Return keys of rows to drop and, flagged ``kept``, of retained rows that are repeated."""
        row_counts = (
            _compute_groups(docs, config)
            .groupBy("doc_id", "text_key", "group", "kept")
            .count()
        )
        tiebreak_window = Window.partitionBy("doc_id", "group").orderBy("text_key")
        is_kept = F.col("kept") & (
            F.col("group").isNull() | (F.row_number().over(tiebreak_window) == 1)
        )
        duplicates = row_counts.withColumn("kept", is_kept).filter(
            "NOT kept OR count > 1"
        )
        return duplicates.select(
            F.struct("doc_id", "text_key").alias("row_key"), "kept"
        )

    duplicates = materialize_result(docs.sparkSession, find_duplicates, "surplus")
    keyed_docs = pack_keyed_rows(docs)
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates), "row_key", "left_anti"
    )
    if not duplicates.filter("kept").isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(duplicates).filter("kept"), "row_key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["row_key"]))
    return deduplicated.select("row.*")


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, config), "sketches")
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("text_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    candidates = materialize(_find_candidates(nodes), "candidates")
    candidate_keys = nodes.join(candidates, "node", "left_semi").select(
        "node", F.struct(F.col("first_id").alias("doc_id"), "text_key").alias("row_key")
    )
    candidate_keys = broadcast_if_small(materialize(candidate_keys, "wanted"))
    candidate_docs = docs.select(row_key(), sanitize_text()).join(
        candidate_keys, "row_key"
    )
    texts = materialize(
        candidate_docs.select("node", "text").dropDuplicates(["node"]), "texts"
    )
    labels = with_component_ids(nodes, _build_edges(candidates, texts, config))
    labels = materialize(labels.select("text_key", "group", "component_id"), "labels")
    component_id = F.coalesce("component_id", "doc_id")
    return salted_join(sketches.drop("buckets"), labels, ["text_key"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        "group",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_chunk(texts: pa.Array) -> tuple:
        shingles, doc_indices = shingle_sets(texts, config.shingle_words)
        signatures = compute_signatures(
            shingles, doc_indices, len(texts), config.n_bands * config.band_size
        )
        return np.bincount(doc_indices, minlength=len(texts)), list(
            band_keys(signatures, config.n_bands)
        )

    texts = docs.select("doc_id", text_key(), sanitize_text())
    return map_chunks(
        texts, "text", sketch_chunk, "n_shingles long, buckets array<long>"
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return distinct ``node``, ``weight`` and ``leader`` rows for buckets with multiple nodes."""
    weight = (F.col("n_shingles") + _TEXT_WEIGHT).alias("weight")
    node_buckets = nodes.select("node", weight, F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    return (
        join_lookup(node_buckets, materialize(shared_buckets, "buckets"), ["bucket"])
        .drop("bucket")
        .distinct()
    )


def _build_edges(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of each leader's candidates.

    A group too large for one task is first compared within slices that each include the leader.
    This takes linear time and connects large clusters of near duplicates. Only groups that remain
    disconnected are compared across slices.
    """
    oversized_groups = materialize(
        candidates.groupBy("leader")
        .agg(slices_needed(F.col("weight"), config.slice_shingles).alias("n_slices"))
        .filter(F.col("n_slices") > 1),
        "crowds",
    )
    n_slices = F.coalesce("n_slices", F.lit(1))
    slices = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), n_slices - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("leader", "node"), n_slices)))
    sliced = salted_join(candidates, oversized_groups, ["leader"], "left").withColumn(
        "tile", F.explode(slices)
    )
    edges = materialize(_verify_candidates(sliced, texts, config), "links")
    if oversized_groups.isEmpty():
        return edges
    skewed_candidates = materialize(
        salted_join(candidates, oversized_groups, ["leader"], "left_semi"), "crowded"
    )
    unresolved = _find_unresolved_groups(
        _drop_unmatchable_texts(skewed_candidates, texts, config), edges
    )
    tiles = assign_tiles(unresolved, ["leader"], F.col("weight"), config.slice_shingles)
    return edges.union(
        _verify_candidates(
            tiles.withColumn("tile", F.array("low", "high")), texts, config
        )
    )


def _drop_unmatchable_texts(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop texts that have too many unshared shingles to match any other candidate.

    This prunes the oversized groups caused by a shared template or passage.
    """

    def shingle_chunk(chunk: pa.Array) -> tuple:
        shingles, doc_indices = shingle_sets(chunk, config.shingle_words)
        return (build_list_array(shingles.view(np.int64), doc_indices, len(chunk)),)

    unmatchable = (
        map_chunks(
            texts.join(candidates, "node", "left_semi"),
            "text",
            shingle_chunk,
            "shingles array<long>",
        )
        .select(
            "node",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == 1)
        .groupBy("node", F.col("size").cast("long").alias("size"))
        .agg(F.count("*").alias("own"))
        .filter(
            100 * (F.col("size") - F.col("own")) < config.min_percent * F.col("size")
        )
    )
    return candidates.join(unmatchable, "node", "left_anti")


def _find_unresolved_groups(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the groups ``edges`` leave disconnected, marking the largest component ``passive``."""
    components = materialize(
        candidates.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "parts",
    )
    disconnected_groups = (
        components.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("n_parts"),
        )
        .filter(F.col("n_parts") > 1)
    )
    is_passive = (F.col("component") == F.col("largest")).alias("passive")
    unresolved = salted_join(
        components, materialize(disconnected_groups, "split"), ["leader"]
    )
    return materialize(
        unresolved.select("leader", "node", "weight", is_passive), "unsettled"
    )


def _verify_candidates(
    tiled_candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        shingles, doc_indices = shingle_sets(
            tile["text"].combine_chunks(), config.shingle_words
        )
        sizes = np.bincount(doc_indices)
        overlaps = _count_shared_shingles(shingles, doc_indices, len(nodes))
        is_match = 100 * overlaps >= config.min_percent * (
            sizes[:, None] + sizes - overlaps
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *np.nonzero(is_match))
        is_non_root = nodes[roots] != nodes
        return pa.table({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})

    tiled_texts = tiled_candidates.select("leader", "tile", "node").join(texts, "node")
    return tiled_texts.groupBy("leader", "tile").applyInArrow(
        find_spanning_edges, "a long, b long"
    )


def _count_shared_shingles(
    shingles: np.ndarray, doc_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    order = np.argsort(shingles)
    _, counts = np.unique(shingles[order], return_counts=True)
    rows = doc_indices[order][np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, len(counts), _SHINGLES_PER_BATCH):
        batch_counts = counts[start : start + _SHINGLES_PER_BATCH]
        columns = np.repeat(np.arange(len(batch_counts)), batch_counts)
        incidence = np.zeros((n_sets, len(batch_counts)), np.float32)
        incidence[rows[: len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
        rows = rows[len(columns) :]
    return overlaps
