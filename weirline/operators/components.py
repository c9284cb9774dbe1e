"""Connected components of a graph with string or numeric node ids.

Large graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each
step removes a constant fraction of the nodes, so even a long chain needs only O(log n) steps.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.partitioning import salted_join
from weirline.session import ship_with_tasks
from weirline.storage.scratch import materialize

ship_with_tasks(__name__)

MAX_LOCAL_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its connected ``component``.

    Once the edge count is at most ``max_local_edges``, a single task finishes with union-find.
    """
    return _compute_components(edges, max_local_edges, step=0)


def _compute_components(edges: DataFrame, max_local_edges: int, step: int) -> DataFrame:
    undirected = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(undirected.filter(F.col("a") != F.col("b")).distinct(), "edges")
    if edges.count() <= max_local_edges:
        node_type = edges.schema["a"].dataType.simpleString()
        return edges.coalesce(1).mapInArrow(
            _union_find, f"node {node_type}, component {node_type}"
        )

    # Map each node to a representative: the node with the lowest hash among it and its neighbours.
    priorities = [
        F.struct(F.xxhash64(F.lit(step), endpoint), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    node_mapping = materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("lot"),
        )
        .groupBy("node")
        .agg(F.min("lot")["node"].alias("target"), F.count("*").alias("degree")),
        "moves",
    )
    for endpoint in "ab":
        joined = salted_join(
            edges,
            node_mapping.withColumnRenamed("node", endpoint),
            [endpoint],
            counted_by="degree",
        )
        edges = joined.drop(endpoint, "degree").withColumnRenamed("target", endpoint)
    contracted = _compute_components(
        edges, max_local_edges, step + 1
    ).withColumnRenamed("node", "target")
    labels = salted_join(node_mapping, contracted, ["target"], "left").select(
        "node", F.coalesce("component", "target").alias("component")
    )
    return materialize(labels, "components")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            # The smallest node is always the root, so labels are deterministic across task retries.
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )
