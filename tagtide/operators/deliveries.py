"""Deduplicate posts. A feed may deliver a post several times, possibly with different content."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, max_by, min_by, struct

from tagtide.functions import ColumnOrName, text


def first_deliveries(posts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `post_id` and the given columns from each post's earliest delivery.

    The columns are computed before the shuffle, and each task emits one row per post.
    """
    deliveries = posts.select(
        "post_id", "received_at", struct(*columns).alias("delivery")
    )
    earliest = deliveries.groupBy("post_id").agg(
        min_by("delivery", "received_at").alias("delivery")
    )
    return earliest.select("post_id", "delivery.*")


def last_deliveries(posts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return each `post_id` with its latest delivery's `columns` and a `deliveries` count."""
    deliveries = posts.select(
        "post_id", "received_at", struct(*columns).alias("delivery")
    )
    latest = deliveries.groupBy("post_id").agg(
        max_by("delivery", "received_at").alias("delivery"),
        count("*").alias("deliveries"),
    )
    return latest.select("post_id", "delivery.*", "deliveries")


def first_delivery_hashtags(posts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per `hashtag` in each post's earliest delivery."""
    earliest = first_deliveries(posts, *columns, text.hashtags("text").alias("hashtag"))
    return earliest.withColumn("hashtag", explode("hashtag"))
