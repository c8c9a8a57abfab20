"""Streaming jobs that handle late, out-of-order and duplicate posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    struct,
    unix_seconds,
    when,
)

from tagtide.functions import text
from tagtide.functions.clock import MINUTE, TREND_WINDOWS, Windowing
from tagtide.operators.counts import OCCURRENCES, Measure, window_totals
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.tokens import explode_post_hashtags
from tagtide.sources.tables import POSTS
from tagtide.sources.upserted import merge_by
from tagtide.streaming.job import Folders, StreamJob, cached
from tagtide.streaming.leaderboard import RankingJob

_WINDOW_AND_HASHTAG = ("window_end", "hashtag")


class RevisedCounts(StreamJob):
    """Maintain hashtag counts per window, updating past windows when late posts arrive."""

    def __init__(
        self,
        posts: DataFrame,
        folders: Folders,
        windowing: Windowing = TREND_WINDOWS,
        max_lateness: int | None = None,
    ):
        super().__init__(posts.sparkSession, folders)
        self._pin(windowing=windowing)
        measures = {
            "hashtag_count": OCCURRENCES,
            "last_received_at": Measure("max(received_at)"),
        }
        counts = window_totals(
            explode_post_hashtags(posts), ["hashtag"], measures, windowing, max_lateness
        )
        keep_latest = merge_by(_WINDOW_AND_HASHTAG, F.max)
        self.counts = self._table(
            "counts", counts.schema, keep_latest, order="window_end"
        )
        self._on_each_batch("counts", counts, self.counts.upsert)

    def result(self) -> DataFrame:
        """Return the current count and latest arrival time for each window and hashtag."""
        return self.counts.read()


class GracePeriodTrends(RankingJob):
    """Rank hashtags in event-time windows, closing each window `grace` seconds after it ends.

    Lateness depends on a post's own arrival time rather than a watermark, so a replay matches the
    live run. Late occurrences are counted separately, and late posts are copied to `late_posts`.
    """

    def __init__(
        self,
        posts: DataFrame,
        folders: Folders,
        grace: int = MINUTE,
        windowing: Windowing = TREND_WINDOWS,
        k: int = TOP,
        max_lateness: int | None = None,
    ):
        late_cutoff = unix_seconds("received_at") - grace
        hashtags = explode_post_hashtags(posts.withColumn("closed_up_to", late_cutoff))
        measures = {
            "hashtag_count": Measure(where="{window_end} > closed_up_to"),
            "late_count": Measure(where="{window_end} <= closed_up_to"),
        }
        counts = window_totals(hashtags, ["hashtag"], measures, windowing, max_lateness)
        super().__init__(counts, "hashtag", folders, k=k)
        self._pin(windowing=windowing, grace=grace)

        late_posts = posts.where(windowing.pane_end("ts") <= late_cutoff)
        writer = late_posts.writeStream.format("parquet")
        self._add_query("late_posts", writer.option("path", self._path("late_posts")))

    def late_posts(self) -> DataFrame:
        """Return the deliveries that arrived after at least one of their windows had closed."""
        return self.spark.read.schema(POSTS.schema).parquet(self._path("late_posts"))


class DeduplicatedTrends(StreamJob):
    """Rank hashtags after deduplicating posts, keeping the earliest delivery of each.

    `dropDuplicates` would keep whichever delivery is read first. Instead, the state store holds
    both the first-read and the earliest delivery, each with its batch timestamp. If an earlier
    delivery is read later, the previously counted hashtags are retracted. Only these rare
    corrections require a table lookup.
    """

    def __init__(
        self,
        posts: DataFrame,
        folders: Folders,
        windowing: Windowing = TREND_WINDOWS,
        k: int = TOP,
    ):
        super().__init__(posts.sparkSession, folders)
        self._pin(windowing=windowing)
        self._k = k
        self._windowing = windowing
        self._corrected = self._table(
            "corrected_posts",
            "post_id BIGINT,"
            " counted STRUCT<received_at: TIMESTAMP, ts: TIMESTAMP, hashtags: ARRAY<STRING>>",
            merge_by(["post_id"], F.min),
            order="post_id",
        )
        self._counts = self._table(
            "counts",
            "window_end BIGINT, hashtag STRING, hashtag_count BIGINT",
            merge_by(_WINDOW_AND_HASHTAG, F.sum),
            order="window_end",
        )
        delivery = struct("received_at", "ts", text.hashtags("text").alias("hashtags"))
        post_state = (
            posts.withColumns({"delivery": delivery, "read_at": current_timestamp()})
            .groupBy("post_id")
            .agg(
                F.min(struct("delivery", "read_at")).alias("earliest"),
                F.min(struct("read_at", "delivery")).alias("first_read"),
            )
        )
        post_state = post_state.withColumn("now", current_timestamp())
        self._on_each_batch("posts", post_state, self._absorb)

    def result(self) -> DataFrame:
        """Return the top `k` hashtags for each window."""
        counts = self._counts.read().where(col("hashtag_count") > 0)
        return top_k(counts, ["window_end"], "hashtag", self._k)

    def _absorb(self, post_state: DataFrame, batch_id: int) -> None:
        first_read = col("first_read")
        batch_time = col("now")
        updates = post_state.where(col("earliest.read_at") == batch_time).select(
            "post_id",
            col("earliest.delivery").alias("new"),
            when(first_read.read_at != batch_time, first_read.delivery).alias("old"),
        )
        with cached(updates):
            deltas = updates.select("new.*", lit(1).alias("weight"))
            corrections = updates.where(col("old").isNotNull())
            if corrections.count():
                retractions = corrections.join(
                    self._corrected.read(None, batch_id), "post_id", "left"
                )
                retractions = retractions.select(
                    coalesce("counted", "old").alias("old")
                )
                deltas = deltas.union(retractions.select("old.*", lit(-1)))
                self._corrected.upsert(
                    corrections.drop("old").toDF("post_id", "counted"), batch_id
                )
            hashtags = deltas.withColumn("hashtag", explode("hashtags"))
            measures = {"hashtag_count": Measure("sum(weight)")}
            self._counts.upsert(
                window_totals(hashtags, ["hashtag"], measures, self._windowing),
                batch_id,
            )


def stream_revised_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts into a table of hashtag counts per window and return the table."""
    posts = POSTS.replay(spark, data_dir)
    return (
        RevisedCounts(posts, Folders.fresh(spark, "revised-counts")).catch_up().result()
    )


def stream_late_posts(
    spark: SparkSession, data_dir: str, grace: int = MINUTE
) -> DataFrame:
    """Replay the stored posts and return each window's top ten hashtags with their late counts."""
    posts = POSTS.replay(spark, data_dir)
    return (
        GracePeriodTrends(posts, Folders.fresh(spark, "grace"), grace)
        .catch_up()
        .result()
    )


def stream_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return each window's top ten hashtags after deduplication."""
    posts = POSTS.replay(spark, data_dir)
    return (
        DeduplicatedTrends(posts, Folders.fresh(spark, "count-once"))
        .catch_up()
        .result()
    )
