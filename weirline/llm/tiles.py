"""Partition pairwise comparisons within groups into bounded tiles; label connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.operators.components import connected_components
from weirline.operators.partitioning import salted_join
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize

ship_with_tasks(__name__)


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Replicate rows into tiles ``(low, high)`` so that every pair in a group shares a tile.

    Rows have a ``node`` id and a ``passive`` flag; two passive rows need not share a tile.
    A group with a total weight of up to twice ``capacity`` is one tile. Larger groups are
    hash-partitioned into slices of about ``capacity``, with active slices numbered first, and each
    tile holds slices ``low`` and ``high``. Each output row records its own ``slice``.
    """
    is_passive = F.col("passive")
    oversized_groups = (
        members.groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("total"),
            slices_needed(F.when(~is_passive, weight), capacity).alias("n_active"),
            slices_needed(F.when(is_passive, weight), capacity).alias("n_passive"),
        )
        .filter(F.col("total") > 2 * capacity)
    )
    n_active = F.col("n_active")
    n_passive = F.col("n_passive")
    node_hash = F.xxhash64("node")
    is_single_tile = n_active.isNull()
    slice_id = F.when(is_passive, n_active + F.pmod(node_hash, n_passive)).otherwise(
        F.pmod(node_hash, n_active)
    )
    n_partners = (
        F.when(is_single_tile, 1)
        .when(is_passive, n_active)
        .otherwise(n_active + n_passive)
    )
    return (
        salted_join(
            members, materialize(oversized_groups, "crowds"), group_cols, "left"
        )
        .withColumn("slice", F.when(is_single_tile, 0).otherwise(slice_id))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            *members.columns,
            "slice",
            F.least("slice", "partner").alias("low"),
            F.greatest("slice", "partner").alias("high"),
        )
    )


def slices_needed(weight: Column, capacity: int) -> Column:
    """Aggregate weights into a slice count, clamped between one and the number of rows."""
    return F.greatest(
        F.least(F.ceil(F.sum(weight) / capacity), F.count(weight)), F.lit(1)
    )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets containing each ``a[i]`` and ``b[i]`` in place, using vectorised union-find.

    On entry and on return, ``roots`` maps every item directly to the smallest item in its set.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` reachable from ``node`` via edges ``(a, b)``.

    Also adds ``group``, which uniquely identifies a component even if ids are null or duplicated.
    """
    components = connected_components(edges).withColumnRenamed("component", "group")
    linked_nodes = materialize(
        components.join(nodes.select("node", "first_id"), "node"), "linked"
    )
    component_ids = linked_nodes.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labels = salted_join(
        linked_nodes.drop("first_id"), materialize(component_ids, "least"), ["group"]
    )
    return nodes.join(labels, "node", "left").withColumns(
        {
            "group": F.coalesce("group", "node"),
            "component_id": F.coalesce("component_id", "first_id"),
        }
    )
