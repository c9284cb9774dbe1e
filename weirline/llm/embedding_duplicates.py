"""Exact cosine similarity self-join of embeddings, using pigeonhole filtering on subspaces.

Unit vectors with cosine similarity ``c`` have squared distance ``2 - 2c``. After a random
rotation, the dimensions are split into blocks, and each block gets a proportional share of that
distance budget. A matching pair must be within budget in at least one block, so per-block range
joins find every match.

Each range join is partitioned on a grid. A vector is assigned to its home cell and replicated to
the neighbouring cells in range that have a lower id, so a pair is compared once per block. The
first block in which a pair is within budget verifies it on the full vectors. Tasks return link
counts and a spanning forest instead of the pairs themselves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.batches import split_batches
from weirline.llm.tiles import assign_tiles, union_sets, with_component_ids
from weirline.operators.partitioning import salted_join
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize, materialize_result

ship_with_tasks(__name__)

BLOCK_DIMS = 8
# Rotated coordinates are quantized to this many steps per unit. Their squared distances are then
# exact in single precision, so all tasks agree on which block verifies a pair.
_STEPS = 1024
_CELL_BITS = 7
_VALUES_PER_BATCH = 1 << 17
_STRIP_ROWS = 128


@dataclass(frozen=True)
class _Subspaces:
    """Rotation, blocks and distance budgets for vectors of a given dimension."""

    n_axes: int
    min_cosine: float

    def blocks(self) -> list[slice]:
        splits = np.array_split(
            np.arange(self.n_axes), math.ceil(self.n_axes / BLOCK_DIMS)
        )
        return [slice(dims[0], dims[-1] + 1) for dims in splits]

    def budget(self, block: slice) -> int:
        """Return a block's squared distance threshold, with a margin for quantization error."""
        radius = math.sqrt(2 - 2 * self.min_cosine) * _STEPS + math.sqrt(self.n_axes)
        return math.ceil(radius**2 * (block.stop - block.start) / self.n_axes)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        gaussian = np.random.default_rng(self.n_axes).normal(
            size=(self.n_axes, self.n_axes)
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(unit_vectors @ np.linalg.qr(gaussian).Q * _STEPS).astype(
            np.float32
        )


def group_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, slice_rows: int = 8192
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``min_cosine``. ``n_links`` counts a row's direct links, ``component_id`` is the minimum
    id in its connected component, and the row with that id is kept. ``slice_rows`` bounds
    per-task memory.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Identical vectors are linked, including in
    duplicate rows, and null ids sort last. Empty input gives an empty result, and other columns
    are ignored.
    """
    embeddings = vectors.select("vec_id", "embedding")
    return materialize_result(
        vectors.sparkSession,
        lambda: _compute_groups(embeddings, min_cosine, slice_rows),
        "groups",
    )


def _compute_groups(
    embeddings: DataFrame, min_cosine: float, slice_rows: int
) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    nodes = materialize(
        embeddings.filter(is_finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    # Each grid dimension roughly halves the number of rows per cell.
    n_grid_dims = math.ceil(math.log2(1 + nodes.count() / slice_rows))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "embedding", _VALUES_PER_BATCH):
            yield from _assign_to_cells(chunk, min_cosine, n_grid_dims)

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_cosine)

    cell_keys = ["n_axes", "block", "cell"]
    cell_assignments = nodes.select("node", "embedding").mapInArrow(
        assign_cells, "node long, n_axes long, block long, cell long, passive boolean"
    )
    links = materialize(
        assign_tiles(
            materialize(cell_assignments, "cells"), cell_keys, F.lit(1), slice_rows
        )
        .join(nodes.drop("first_id"), "node")
        .groupBy(*cell_keys, "low", "high")
        .applyInArrow(join_tile, "node long, n_near long, root long"),
        "links",
    )
    edges = links.select(F.col("root").alias("a"), F.col("node").alias("b"))
    degrees = links.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    labels = with_component_ids(nodes, edges).join(degrees, "node", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(embeddings, labels, ["embedding"], "left").select(
        "vec_id",
        (F.zeroifnull("n_near") + F.zeroifnull(F.col("n_copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of equal dimension, scaled by powers of two so squaring cannot overflow."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _assign_to_cells(
    nodes: pa.RecordBatch, min_cosine: float, n_grid_dims: int
) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(nodes["embedding"]).to_numpy()
    for n_dims in np.unique(lengths).tolist():
        batch = nodes.filter(lengths == n_dims)
        subspaces = _Subspaces(n_dims, min_cosine)
        points = subspaces.rotate(_to_scaled_matrix(batch["embedding"])).astype(
            np.int64
        )
        for block_index, block in enumerate(subspaces.blocks()):
            rows, cells, is_replica = _find_grid_cells(
                points[:, block][:, :n_grid_dims], subspaces.budget(block)
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "n_axes": np.full(len(rows), n_dims),
                    "block": np.full(len(rows), block_index),
                    "cell": cells,
                    "passive": is_replica,
                }
            )


def _find_grid_cells(
    points: np.ndarray, max_sq_dist: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row, cell and replica flag for each point's home cell and lower-id cells in range."""
    width = max(2 * math.isqrt(max_sq_dist) + 2, 4 * _STEPS >> _CELL_BITS)
    rows = np.arange(len(points))
    home_cells, cells, sq_dist = np.zeros((3, len(points)), np.int64)
    for coords in points.T:
        index, offset = np.divmod(coords + (width << _CELL_BITS - 1), width)
        neighbour = index + np.where(2 * offset < width, -1, 1)
        neighbour_sq_dist = sq_dist + np.minimum(offset, width - offset)[rows] ** 2
        in_range = neighbour_sq_dist <= max_sq_dist
        home_cells = home_cells << _CELL_BITS | index
        cells = (
            np.r_[cells, cells[in_range]] << _CELL_BITS
            | np.r_[index[rows], neighbour[rows[in_range]]]
        )
        rows = np.r_[rows, rows[in_range]]
        sq_dist = np.r_[sq_dist, neighbour_sq_dist[in_range]]
    mask = cells <= home_cells[rows]
    return rows[mask], cells[mask], (cells < home_cells[rows])[mask]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    n_dims = tile["n_axes"][0].as_py()
    block_index = tile["block"][0].as_py()
    subspaces = _Subspaces(n_dims, min_cosine)
    vectors = _to_scaled_matrix(tile["embedding"])
    points = subspaces.rotate(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    *prev_blocks, block = subspaces.blocks()[: block_index + 1]
    nodes = tile["node"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batch_size = _VALUES_PER_BATCH // n_dims + 1
    for a, b in _find_candidate_pairs(
        tile, points[:, block], subspaces.budget(block), batch_size
    ):
        for dims in prev_blocks:
            is_new = np.square(points[a, dims] - points[b, dims]).sum(
                axis=1
            ) > subspaces.budget(dims)
            a, b = a[is_new], b[is_new]
        is_match = (
            np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b]) >= min_cosine
        )
        a, b = a[is_match], b[is_match]
        np.add.at(degrees, np.r_[a, b], n_copies[np.r_[b, a]])
        union_sets(roots, a, b)
    return pa.table({"node": nodes, "n_near": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _find_candidate_pairs(
    tile: pa.Table, points: np.ndarray, max_sq_dist: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of a tile's row pairs within ``max_sq_dist``, sweeping along the last axis."""
    slices = tile["slice"].to_numpy()
    is_replica = tile["passive"].to_numpy()
    is_left = (slices == tile["low"][0].as_py()) & ~is_replica
    order = np.argsort(points[:, -1])
    left = order[is_left[order]]
    right = order[slices[order] == tile["high"][0].as_py()]
    sq_norms = np.square(points).sum(axis=1)
    right_points = points[right]
    radius = math.isqrt(max_sq_dist) + 1
    for start in range(0, len(left), _STRIP_ROWS):
        strip = left[start : start + _STRIP_ROWS]
        bounds = points[strip[[0, -1]], -1] + [-radius, radius]
        window = slice(*np.searchsorted(right_points[:, -1], bounds))
        partial_sq_dist = -2 * points[strip] @ right_points[window].T
        partial_sq_dist += sq_norms[right[window]]
        hits = np.flatnonzero(partial_sq_dist <= max_sq_dist - sq_norms[strip, None])
        for offset in range(0, len(hits), batch_size):
            rows, columns = np.divmod(
                hits[offset : offset + batch_size], partial_sq_dist.shape[1]
            )
            a, b = strip[rows], right[window][columns]
            dedup_mask = ~is_left[b] | (a < b)
            yield a[dedup_mask], b[dedup_mask]
