"""Connected components by iterative graph contraction, for graphs of any size and diameter."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from haulometer.operators.joins import lookup_join
from haulometer.sources.workspace import stage

EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``: non-null bigint) with the minimum ID in its ``component``.

    In each iteration, tasks run union-find on bounded chunks of edges and label each local component with its
    minimum node ID. Local components that share a node form the edges of the next, contracted graph. The edge
    count never grows and there is no pairwise expansion. Each iteration is staged to shared storage, so losing
    an executor recomputes at most one iteration.
    """
    labels_by_iteration = []
    for iteration in count():
        local_components = _partition_edges(edges, iteration).mapInArrow(
            _make_component_merger(edges_per_chunk), "node bigint, piece bigint"
        )
        # Each node has one row per chunk it appears in, regardless of its degree.
        min_component_id = F.min("piece").over(Window.partitionBy("node"))
        local_components = stage(
            local_components.withColumn("component", min_component_id).distinct(),
            "components",
        )
        labels_by_iteration.append(
            local_components.where("piece = component").select("node", "component")
        )
        edges = local_components.where("piece != component").selectExpr(
            "component AS a", "piece AS b"
        )
        if edges.isEmpty():
            break

    labels = labels_by_iteration.pop()
    while labels_by_iteration:
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged"
        )
        labels = lookup_join(labels_by_iteration.pop(), component_mapping, "component")
        labels = labels.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _partition_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Co-locate edges that share an endpoint. Unlike hashing, range partitioning can split a high-degree node.

    Nearby IDs are usually connected, so the first iteration sorts by ID. Later iterations choose the shared
    endpoint by a reseeded hash, which shrinks long paths by a constant factor regardless of their IDs.
    """
    src, dst = (
        xxhash64(col_name, lit(iteration)) if iteration else col(col_name)
        for col_name in ("a", "b")
    )
    sort_keys = [least(src, dst), greatest(src, dst)]
    # Sort so that a retried task produces the same chunks, as its earlier output may be partly consumed.
    return (
        edges.select("a", "b")
        .distinct()
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "a", "b")
    )


def _make_component_merger(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. A closure is serialized by value, so executors need only NumPy."""

    def find_local_components(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[col_name].to_numpy() for col_name in ("a", "b") for batch in chunk]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        parent = np.arange(len(nodes))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            src, dst = parent[src], parent[dst]
        return pa.record_batch({"node": nodes, "piece": nodes[parent]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(offset, edges_per_chunk))
                edge_count += chunk[-1].num_rows
                if edge_count >= edges_per_chunk:
                    yield find_local_components(chunk)
                    chunk, edge_count = [], 0
        if chunk:
            yield find_local_components(chunk)

    return process_partition
