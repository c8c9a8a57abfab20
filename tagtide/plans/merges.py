"""Tables maintained incrementally by merging changes.

Merges are atomic and idempotent: an interrupted merge leaves the previous version readable, and
rerunning a merge has no effect.
"""

import uuid
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from tagtide.functions.clock import (
    DAY,
    HOUR,
    TREND_WINDOWS,
    in_time_range,
    floor_to,
    period_start,
)
from tagtide.operators.counts import window_counts
from tagtide.operators.deliveries import last_deliveries
from tagtide.operators.feed import deleted_post_ids, post_changes
from tagtide.operators.tokens import explode_post_hashtags
from tagtide.sources.scratch import materialize, new_scratch_path, write_and_reload
from tagtide.sources.tables import FEED_LINES, POSTS
from tagtide.sources.versioned import VersionedTable

POSTS_PER_PART = 5_000_000


def merge_feed_into_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes, and return each post's current text."""
    texts = PostTexts(spark, output or new_scratch_path(spark, "post-texts"))
    if not texts.table.exists:
        texts.start_from(POSTS.read(spark, data_dir))
    texts.merge(FEED_LINES.read(spark, data_dir))
    return texts.read()


def upsert_hashtag_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update cumulative hashtag counts: backfill earlier hourly loads, then upsert the latest."""
    posts = POSTS.read(spark, data_dir)
    totals = HashtagTotals(spark, output or new_scratch_path(spark, "hashtag-totals"))
    loads = HashtagTotals.loads_of(posts)
    totals.add(posts, loads[:-1])
    totals.add(posts, loads[-1:])
    return totals.table.read()


def retract_deleted_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retract deleted posts from the published window counts and return the corrections."""
    posts = POSTS.read(spark, data_dir)
    counts = PublishedCounts(
        spark, output or new_scratch_path(spark, "published-counts")
    )
    if not counts.table.exists:
        counts.publish(posts)
    return counts.retract(posts, deleted_post_ids(FEED_LINES.read(spark, data_dir)))


class PostTexts:
    """A table with one row per post, holding its current text.

    Each row records the feed line that set it, so feeds can be merged in any order. Deletes leave
    a tombstone with null text, which prevents later lines from reinserting the post. The table is
    range-partitioned by post ID, and a merge reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, "part")

    def start_from(
        self, posts: DataFrame, posts_per_part: int = POSTS_PER_PART
    ) -> None:
        """Initialise the table with the latest delivery of each stored post."""
        quartiles = percentile_approx("post_id", [0.25, 0.75])
        n_posts, id_quartiles = posts.agg(count("*"), quartiles).first()
        id_spacing = (
            2 * (id_quartiles[1] - id_quartiles[0]) // n_posts
            if n_posts > 1
            else 1 << 32
        )
        ids_per_part = min(posts_per_part * max(id_spacing, 1), 1 << 62)
        initial_rows = last_deliveries(posts, "text").select(
            "post_id",
            "text",
            lit("stored").alias("origin"),
            lit(None)
            .cast("struct<received_at: timestamp, line_id: bigint>")
            .alias("set_by"),
            expr(f"post_id DIV {ids_per_part}").alias("part"),
        )
        self.table.replace(initial_rows, ids_per_part=ids_per_part)

    def merge(self, feed_lines: DataFrame) -> None:
        """Apply the inserts, updates and deletes in `feed_lines`."""
        changes = post_changes(feed_lines).select(
            "post_id", struct("*").alias("change")
        )
        changes = materialize(changes, "changes")
        partition_id = expr(f"post_id DIV {self.table.notes['ids_per_part']}")
        affected_partitions = changes.agg(collect_set(partition_id)).first()[0]
        change, origin = col("change"), col("origin")
        is_deleted = change.deleted | (origin == "deleted")
        is_newer = change.text.isNotNull() & coalesce(
            change.set_by > col("set_by"), lit(True)
        )
        merged = (
            self.table.read(affected_partitions)
            .join(changes, "post_id", "full")
            .select(
                "post_id",
                when(is_deleted, None)
                .when(is_newer, change.text)
                .otherwise(col("text"))
                .alias("text"),
                when(is_deleted, "deleted")
                .when(origin.isNull(), "inserted")
                .when(is_newer & (origin == "stored"), "updated")
                .otherwise(origin)
                .alias("origin"),
                greatest(change.set_by, "set_by").alias("set_by"),
                partition_id.alias("part"),
            )
        )
        self.table.replace(merged, affected_partitions)

    def read(self) -> DataFrame:
        """Return `post_id`, `text` and `origin` for posts that have not been deleted."""
        return (
            self.table.read().where(col("origin") != "deleted").drop("set_by", "part")
        )


class HashtagTotals:
    """Cumulative hashtag counts across *loads*: hourly batches of posts, by arrival time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    @staticmethod
    def loads_of(posts: DataFrame) -> list[int]:
        """Return the sorted start times of the hours in which posts arrived."""
        return sorted(
            posts.agg(collect_set(period_start("received_at", HOUR))).first()[0]
        )

    def add(self, posts: DataFrame, loads: Iterable[int]) -> None:
        """Upsert any of the given loads that are new or have gained rows since last applied.

        Per-load counts are persisted, so an incomplete hour can be loaded and later reprocessed:
        its previous contribution is then subtracted from the totals. No other load is recomputed.
        """
        applied_loads = {
            load: (n_rows, counts_id)
            for load, n_rows, counts_id in self.table.notes.get("loads", ())
        }
        row_counts = (
            _filter_by_loads(posts, set(loads)).groupBy("load").count().collect()
        )
        pending_loads = {
            load: n_rows
            for load, n_rows in row_counts
            if load not in applied_loads or n_rows > applied_loads[load][0]
        }
        if self.table.exists and not pending_loads:
            return

        counts_id = uuid.uuid4().hex
        grouped = explode_post_hashtags(
            _filter_by_loads(posts, set(pending_loads))
        ).groupBy("hashtag", "load")
        counts = write_and_reload(
            grouped.agg(count("*").alias("hashtag_count")), self._counts_path(counts_id)
        )
        union_inputs = [
            counts.withColumns(
                {
                    "first_load": col("load"),
                    "last_load": col("load"),
                    "last_load_count": col("hashtag_count"),
                }
            )
        ]
        if self.table.exists:
            union_inputs.append(self.table.read())
        for load in pending_loads.keys() & applied_loads.keys():
            previous_counts = self.table.spark.read.parquet(
                self._counts_path(applied_loads[load][1])
            )
            previous_counts = previous_counts.where(col("load") == load)
            union_inputs.append(
                previous_counts.withColumn("hashtag_count", -col("hashtag_count"))
            )

        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), union_inputs
        )
        totals = combined.groupBy("hashtag").agg(
            F.sum("hashtag_count").alias("hashtag_count"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            # Stored totals have a null `load`, so a recomputed count wins a tie on `last_load`.
            max_by("last_load_count", struct("last_load", "load")).alias(
                "last_load_count"
            ),
        )
        applied_loads |= {
            load: (n_rows, counts_id) for load, n_rows in pending_loads.items()
        }
        self.table.replace(
            totals,
            loads=[(load, *applied_loads[load]) for load in sorted(applied_loads)],
        )

    def _counts_path(self, counts_id: str) -> str:
        return f"{self.table.path}/_load-counts/{counts_id}"


class PublishedCounts:
    """Hashtag counts per window, partitioned by day, with support for retracting posts."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, "day_start")

    def publish(self, posts: DataFrame) -> None:
        """Overwrite the table with counts computed from `posts`."""
        self.table.replace(self._count(posts), retractions=[])

    def retract(self, posts: DataFrame, post_ids: DataFrame) -> DataFrame:
        """Retract the posts in `post_ids` and return each changed count's old and new value.

        Recounts only those posts and rewrites only the affected daily partitions. Rows whose count
        drops to zero are removed from the table.
        """
        spark = self.table.spark
        previous_retractions = self.table.notes["retractions"]
        if previous_retractions:
            retracted_ids = spark.read.parquet(
                *map(self._retraction_path, previous_retractions)
            )
            post_ids = post_ids.join(retracted_ids, "post_id", "left_anti")
        retraction_id = uuid.uuid4().hex
        post_ids = write_and_reload(post_ids, self._retraction_path(retraction_id))

        decrements = self._count(posts.join(post_ids, "post_id", "left_semi"))
        decrements = materialize(
            decrements.withColumnRenamed("hashtag_count", "lost"), "losses"
        )
        affected_days = decrements.agg(collect_set("day_start")).first()[0]
        join_keys = ["window_end", "hashtag", "day_start"]
        current_counts = self.table.read(affected_days)
        remaining = col("hashtag_count") - zeroifnull("lost")
        updated_counts = current_counts.join(decrements, join_keys, "left").withColumn(
            "hashtag_count", remaining
        )
        self.table.replace(
            updated_counts.where(col("hashtag_count") > 0).select(
                *current_counts.columns
            ),
            affected_days,
            retractions=[*previous_retractions, retraction_id],
        )
        return current_counts.join(decrements, join_keys).select(
            "window_end",
            "hashtag",
            col("hashtag_count").alias("count_before"),
            remaining.alias("count_after"),
        )

    def _retraction_path(self, retraction_id: str) -> str:
        return f"{self.table.path}/_retracted-ids/{retraction_id}"

    @staticmethod
    def _count(posts: DataFrame) -> DataFrame:
        counts = window_counts(explode_post_hashtags(posts), "hashtag", TREND_WINDOWS)
        return counts.withColumn("day_start", floor_to("window_end", DAY))


def _filter_by_loads(posts: DataFrame, loads: set[int]) -> DataFrame:
    """Filter posts to the given hourly loads and add `load`. A range filter prunes the scan."""
    in_range = in_time_range(
        "received_at", min(loads, default=0), max(loads, default=0) + HOUR
    )
    posts_with_load = posts.where(in_range).withColumn(
        "load", period_start("received_at", HOUR)
    )
    return posts_with_load.where(col("load").isin(*loads))
