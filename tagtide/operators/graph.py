"""Graph algorithms implemented as iterative joins on edge tables with `src` and `dst` columns.

Checkpoints in shared storage truncate lineage, so losing an executor costs a few steps at most.
Joins read these materialized tables, which lets adaptive query execution split the skewed
partitions of high-degree nodes.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tagtide.sources.scratch import materialize, materialize_counted

# A node with more edges than this is salted across several join keys.
EDGES_PER_SHARD = 100_000

_EDGES_PER_TASK = 2_000_000
_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving other columns."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, a representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the minimum hash, using a new seed in each iteration. The graph shrinks by a
    constant factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    label_history = []
    while True:
        seed = lit(len(label_history))
        hashed_endpoints = (
            struct(xxhash64(seed, endpoint).alias("hash"), col(endpoint).alias("node"))
            for endpoint in ("src", "dst")
        )
        labels = (
            edges.select(
                explode(array("src", "dst")).alias("node"),
                least(*hashed_endpoints).alias("to"),
            )
            .groupBy("node")
            .agg(F.min("to").node.alias("component"))
        )
        labels = materialize(labels, "merge")
        label_history.append(labels)
        contracted = (
            edges.join(labels.toDF("src", "a"), "src")
            .join(labels.toDF("dst", "b"), "dst")
            .where(col("a") != col("b"))
            .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        )
        edges, n_edges = materialize_counted(contracted.distinct(), "edges")
        if not n_edges:
            return reduce(_compose_component_labels, reversed(label_history))


def _compose_component_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute `degree` and PageRank `score` per `node` of an undirected graph with edge `weight`."""
    edges, n_edges = materialize_counted(symmetrize_edges(edges), "edges")
    nodes, n_nodes = materialize_counted(
        edges.groupBy("src").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        ),
        "nodes",
    )
    n_shards = ceil(col("degree") / edges_per_shard)
    links = edges.join(nodes, "src").select(
        "src",
        pmod(xxhash64("dst"), n_shards).alias("shard"),
        "dst",
        (col("weight") / col("strength")).alias("portion"),
    )
    # Partition and sort the links once, so each iteration shuffles only the scores.
    join_keys = ["src", "shard"]
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, n_edges // _EDGES_PER_TASK
    )
    links = (
        materialize(links, "links")
        .repartition(n_partitions, *join_keys)
        .sortWithinPartitions(join_keys)
        .persist()
    )

    uniform_score = 1 / max(n_nodes, 1)
    exploded_shards = explode(sequence(lit(0), n_shards - 1)).alias("shard")
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("portion")
    )
    scores = nodes.select("src", "degree", lit(uniform_score).alias("score"))
    try:
        # Spark uses a cached table's partitioning and ordering only once the cache is populated.
        links.count()
        for iteration in range(1, iterations + 1):
            scores = (
                scores.select("src", exploded_shards, "score")
                .join(links, join_keys)
                .groupBy(col("dst").alias("src"))
                .agg(count("*").alias("degree"), new_score.alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    finally:
        links.unpersist()
    return scores.withColumnRenamed("src", "node")


def shortest_hops(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run multiple breadth-first searches in parallel over a directed graph.

    `start_nodes` has one row per `search` and start `node`. The result has one row per search and
    reachable node, with the minimum `hops` and `via`, the smallest start node at that distance.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    frontier = start_nodes.select(
        "search", "node", lit(0).alias("hops"), col("node").alias("via")
    )
    frontier, frontier_size = materialize_counted(frontier, "frontier")
    visited = frontier
    hops = 0
    while frontier_size:
        hops += 1
        next_frontier = (
            frontier.join(edges, col("node") == col("src"))
            .groupBy("search", col("dst").alias("node"))
            .agg(lit(hops).alias("hops"), F.min("via").alias("via"))
            .join(visited, ["search", "node"], "left_anti")
        )
        frontier, frontier_size = materialize_counted(next_frontier, "frontier")
        visited = visited.unionByName(frontier)
        if frontier_size and hops % _CHECKPOINT_INTERVAL == 0:
            visited = materialize(visited, "reached")
    return visited.withColumn("hops", col("hops").cast("bigint"))
