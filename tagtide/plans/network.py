"""Analysis of the hashtag co-occurrence graph, built from deduplicated posts."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    struct,
)

from tagtide.functions import meets_min_ratio
from tagtide.operators import graph
from tagtide.operators.cooccurrence import MIN_SHARED_POSTS, TagSets
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import FEED_SELECTIONS, POSTS

MIN_LINK_OVERLAP = Fraction(1, 10)


def hashtag_pairs(
    spark: SparkSession, data_dir: str, min_posts: int = MIN_SHARED_POSTS
) -> DataFrame:
    """Return co-occurring hashtag pairs with their `lift` (observed / expected co-occurrence)."""
    tag_sets = TagSets.of(POSTS.read(spark, data_dir))
    n_tagged_posts = tag_sets.sets.agg(F.sum("posts")).scalar()
    observed = col("posts_both").cast("double") * n_tagged_posts
    expected = col("posts_a").cast("double") * col("posts_b")
    return tag_sets.pairs_with_usage(min_posts).withColumn("lift", observed / expected)


def hashtag_story_groups(
    spark: SparkSession, data_dir: str, min_overlap: Fraction = MIN_LINK_OVERLAP
) -> DataFrame:
    """Cluster related hashtags into stories so that reports can list each story once.

    Two hashtags share an edge if the Jaccard similarity of their posts is at least `min_overlap`.
    Each story is a connected component, labelled with its lexicographically smallest hashtag.
    """
    tag_sets = TagSets.of(POSTS.read(spark, data_dir))
    union_size = col("posts_a") + col("posts_b") - col("posts_both")
    edges = tag_sets.pairs_with_usage().where(
        meets_min_ratio("posts_both", union_size, min_overlap)
    )
    components = graph.connected_components(
        edges.select(*_edge_columns("hashtag_a", "hashtag_b"))
    )
    members = materialize(components.withColumnRenamed("node", "hashtag"), "members")
    groups = members.groupBy("component").agg(
        F.min("hashtag").alias("group_tag"), count("*").alias("group_size")
    )
    # Both join inputs are materialized, so AQE can split a partition skewed by a giant component.
    return (
        members.join(materialize(groups, "groups"), "component")
        .join(tag_sets.usage, "hashtag")
        .select("hashtag", "group_tag", "group_size", "post_count")
    )


def hashtag_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each connected hashtag, weighting edges by co-occurrence count."""
    pairs = TagSets.of(POSTS.read(spark, data_dir)).pairs()
    edges = pairs.select(
        *_edge_columns("hashtag_a", "hashtag_b"), col("posts_both").alias("weight")
    )
    return graph.page_rank(edges, iterations, damping).toDF(
        "hashtag", "n_links", "score"
    )


def tracked_term_expansion(
    spark: SparkSession, data_dir: str, min_confidence: Fraction = MIN_LINK_OVERLAP
) -> DataFrame:
    """Expand each feed selection with the hashtags reachable from its tracked terms.

    A directed edge from A to B requires B to appear in at least `min_confidence` of A's posts.
    """
    tag_sets = TagSets.of(POSTS.read(spark, data_dir))
    forward = struct(
        *_edge_columns("hashtag_a", "hashtag_b"), col("posts_a").alias("posts")
    )
    backward = struct(
        *_edge_columns("hashtag_b", "hashtag_a"), col("posts_b").alias("posts")
    )
    edges = (
        tag_sets.pairs_with_usage()
        .select("posts_both", inline(array(forward, backward)))
        .where(meets_min_ratio("posts_both", "posts", min_confidence))
    )
    seed_nodes = (
        FEED_SELECTIONS.read(spark, data_dir)
        .select("selection_id", explode(array_distinct("terms")).alias("hashtag"))
        .join(tag_sets.usage, "hashtag", "left_semi")
        .withColumnsRenamed({"selection_id": "search", "hashtag": "node"})
    )
    return graph.shortest_hops(edges, seed_nodes).toDF(
        "selection_id", "hashtag", "hops", "via_term"
    )


def _edge_columns(src: str, dst: str) -> tuple[Column, Column]:
    return col(src).alias("src"), col(dst).alias("dst")
