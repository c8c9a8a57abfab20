"""Exact counts of the posts in which two hashtags co-occur."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    floor,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tagtide.functions import text
from tagtide.operators.deliveries import first_deliveries
from tagtide.sources.scratch import materialize

MIN_SHARED_POSTS = 2

# Each row explodes into at most TILE_SIZE squared pairs.
TILE_SIZE = 32


@dataclass(frozen=True)
class TagSets:
    """The distinct hashtag `sets` found in posts: `set_id`, sorted `tags` and a `posts` count.

    Posts with the same hashtags collapse into one weighted row, so their pairs are generated once.
    `usage` holds the `post_count` of every `hashtag`.
    """

    sets: DataFrame
    usage: DataFrame

    @classmethod
    def of(cls, posts: DataFrame) -> "TagSets":
        """Build hashtag sets from each post's earliest delivery, scanning the posts once."""
        tags = sort_array(array_distinct(text.hashtags("text")))
        sets = (
            first_deliveries(posts, tags.alias("tags"))
            .where(size("tags") > 0)
            .groupBy("tags")
            .agg(F.min("post_id").alias("set_id"), count("*").alias("posts"))
        )
        sets = materialize(sets, "tag-sets")
        exploded_tags = sets.select(explode("tags").alias("hashtag"), "posts")
        usage = exploded_tags.groupBy("hashtag").agg(F.sum("posts").alias("post_count"))
        # Materialize so adaptive query execution can split skewed hashtags in joins with `usage`.
        return cls(sets, materialize(usage, "tag-usage"))

    def pairs(
        self, min_posts: int = MIN_SHARED_POSTS, tile_size: int = TILE_SIZE
    ) -> DataFrame:
        """Count `posts_both` for each `hashtag_a` < `hashtag_b` sharing at least `min_posts`."""
        small_sets = self.sets.where(size("tags").between(2, tile_size)).select(
            "posts", col("tags").alias("lesser"), col("tags").alias("greater")
        )
        return (
            small_sets.unionByName(self._tile_pairs(min_posts, tile_size))
            .withColumn("hashtag_a", explode("lesser"))
            .withColumn("hashtag_b", explode("greater"))
            .where(col("hashtag_a") < col("hashtag_b"))
            .groupBy("hashtag_a", "hashtag_b")
            .agg(F.sum("posts").alias("posts_both"))
            .where(col("posts_both") >= min_posts)
        )

    def pairs_with_usage(self, min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
        """Return `pairs` with each hashtag's post count as `posts_a` and `posts_b`."""
        usage = self._common(min_posts)
        return (
            self.pairs(min_posts)
            .join(usage.toDF("hashtag_a", "posts_a"), "hashtag_a")
            .join(usage.toDF("hashtag_b", "posts_b"), "hashtag_b")
            .select("hashtag_a", "hashtag_b", "posts_both", "posts_a", "posts_b")
        )

    def _common(self, min_posts: int) -> DataFrame:
        return self.usage.where(col("post_count") >= min_posts)

    def _tile_pairs(self, min_posts: int, tile_size: int) -> DataFrame:
        """Split large sets into pairs of tiles, partitioned evenly across the cluster.

        Hashtags in fewer than `min_posts` posts are pruned first. That empties most large sets,
        and the remainder of even a very large set is distributed across many tasks.
        """
        members = self.sets.where(size("tags") > tile_size).select(
            "set_id",
            "posts",
            floor((size("tags") - 1) / tile_size).alias("last_tile"),
            posexplode("tags").alias("place", "hashtag"),
        )
        tiles = (
            members.join(self._common(min_posts), "hashtag", "left_semi")
            .withColumn("tile", floor(col("place") / tile_size))
            .groupBy("set_id", "posts", "last_tile", "tile")
            .agg(collect_list("hashtag").alias("greater"))
        )
        right_tile_index = explode(sequence("tile", "last_tile")).alias("tile")
        left_tiles = tiles.select(
            "set_id", col("greater").alias("lesser"), right_tile_index
        )
        n_partitions = self.sets.sparkSession.sparkContext.defaultParallelism
        return (
            left_tiles.join(tiles, ["set_id", "tile"])
            .repartition(n_partitions, "set_id", "tile", "lesser")
            .select("posts", "lesser", "greater")
        )
