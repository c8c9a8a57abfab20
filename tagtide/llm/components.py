"""Connected components for duplicate graphs, which consist mostly of small clusters."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from tagtide.sources.scratch import materialize, materialize_counted

EDGES_PER_CHUNK = 250_000


def connected_components(
    edges: DataFrame, links_per_share: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` with a `component` id, which is the id of one of the component's nodes.

    `edges` has BIGINT columns `src` and `dst`. Each iteration finds local components in chunks of
    at most `links_per_share` edges, then assigns each node one of its local labels. Edges between
    different labels form a much smaller contracted graph for the next iteration. Edges are hash
    partitioned on both endpoints, so high-degree nodes do not cause skew.
    """
    edges, n_edges = materialize_counted(edges.select("src", "dst").distinct(), "links")
    mappings = []
    while n_edges:
        local_labels = edges.coalesce(math.ceil(n_edges / links_per_share)).mapInArrow(
            partial(_merge_edge_chunks, len(mappings), links_per_share),
            "node BIGINT, component BIGINT, priority BIGINT",
        )
        if n_edges <= links_per_share:
            mappings.append(materialize(local_labels.drop("priority"), "merge"))
            break
        best_label = min_by("component", "priority").alias("component")
        mapping = materialize(local_labels.groupBy("node").agg(best_label), "merge")
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("src", "a"), "src")
            .join(mapping.toDF("dst", "b"), "dst")
            .where(col("a") != col("b"))
            .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        )
        edges, n_edges = materialize_counted(contracted.distinct(), "links")

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for prev_mapping in reversed(mappings):
        joined = prev_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_edge_chunks(
    step: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [batch["src"].to_numpy(), batch["dst"].to_numpy()]])
        while buffer.shape[1] > size:
            yield _merge(buffer[:, :size].ravel(), step)
            buffer = buffer[:, size:]
    yield _merge(buffer.ravel(), step)


def _merge(endpoints: np.ndarray, step: int) -> pa.RecordBatch:
    """Label each node with the member of its local component that has the smallest permuted id.

    `endpoints` contains all source ids followed by all destination ids.
    """
    priority, first_idx, inverse_idx = np.unique(
        _permute_nodes(endpoints, step), return_index=True, return_inverse=True
    )
    root = np.arange(len(priority))
    left, right = inverse_idx.reshape(2, -1)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    nodes = endpoints[first_idx]
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "priority": priority[root]}
    )


def _permute_nodes(nodes: np.ndarray, step: int) -> np.ndarray:
    """Hash ids bijectively, seeded by `step`, so even a path graph shrinks by a constant factor."""
    hashed = nodes.view(np.uint64)
    for _ in range(2):
        hashed = (hashed + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    return hashed.view(np.int64)
