"""Jobs that report after every load of posts: once per window, or whenever a report changes.

A *load* is the input of one micro-batch. It is identified by `load_start`, the start of the
ten-minute period in which its last post arrived.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    size,
    struct,
    unix_seconds,
    when,
)

from tagtide.functions import layout, text
from tagtide.functions.clock import MINUTE, TREND_WINDOWS, Windowing, period_start
from tagtide.operators.counts import OCCURRENCES, Measure, window_totals
from tagtide.operators.distinct import LifetimeEstimates
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.tokens import post_words
from tagtide.sources.files import StoragePath
from tagtide.sources.scratch import new_scratch_path
from tagtide.sources.tables import POSTS
from tagtide.streaming.fan_out import report_entries, pivot_reports
from tagtide.streaming.job import MAX_EPOCH_SECONDS, Folders, StreamJob, cached
from tagtide.streaming.leaderboard import Leaderboard
from tagtide.streaming.reports import ReportCallback, deliver_reports

LOAD_SECONDS = 10 * MINUTE

# Sentinel tokens for a window's word and hashtag totals. Real words never contain a space.
_ALL_WORDS, _ALL_HASHTAGS = " ", " #"
_REPORTS = ("words", "hashtags")
_REPORT_AND_WINDOW = ("report", "window_end")
_UNLIMITED_SIZE = 1 << 62

Job = TypeVar("Job", bound=StreamJob)


class BoundedLatenessTrends(StreamJob):
    """Report each window's top words and hashtags once, then evict the window's state.

    A window closes after a load contains a post with an event time at least `lateness` seconds
    past the window's end. Rows from later loads are excluded from it and stored in `late_posts`.
    A watermark evicts closed windows, so state stays bounded however long the job runs.
    """

    def __init__(
        self,
        posts: DataFrame,
        folders: Folders,
        lateness: int = MINUTE,
        windowing: Windowing = TREND_WINDOWS,
        k: int = TOP,
        on_report: ReportCallback | None = None,
    ):
        super().__init__(posts.sparkSession, folders)
        self._pin(windowing=windowing, lateness=lateness, k=k)
        self._lateness = lateness
        self._windowing = windowing
        self._k = k
        self._on_report = on_report
        counts = window_totals(
            _explode_words_with_totals(posts),
            ["word"],
            {"word_count": Measure("sum(weight)")},
            windowing,
            lateness,
        )
        entries = report_entries(counts, _REPORTS)
        # Reserve two extra slots for the sentinels. A ranking's own total always ranks first.
        self._open = Leaderboard(
            self._path("top"), entries, "token", _REPORT_AND_WINDOW, k + 2
        )
        self._closed = self._log(
            "reports",
            "report STRING, window_end BIGINT, rank BIGINT, token STRING, token_count BIGINT,"
            " window_total BIGINT, closed_by BIGINT",
            order="window_end",
        )
        self._late = self._log("late_posts", posts.schema, order="received_at")
        # Union counts and posts into one query so that they share micro-batch boundaries.
        post_structs = posts.select(struct("*").alias("post"))
        counts_and_posts = counts.unionByName(post_structs, allowMissingColumns=True)
        self._on_each_batch("counts", counts_and_posts, self._absorb)

    def result(self) -> DataFrame:
        """Return all rankings. `closed_by` is the load that closed the window, or null if open."""
        open_rankings = self._lists(
            self._closed.notes.get("closed", -MAX_EPOCH_SECONDS)
        )
        return self._closed.read().unionByName(open_rankings, allowMissingColumns=True)

    def late_posts(self) -> DataFrame:
        """Return the posts that arrived too late for at least one of their windows."""
        return self._late.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_watermark = self._closed.notes.get("closed", -MAX_EPOCH_SECONDS)
        is_late_post = self._windowing.pane_end("post.ts") <= previous_watermark
        is_open_count = col("window_end") > previous_watermark
        # On-time posts are only needed for these two metrics, so observe them without caching.
        metrics = Observation()
        batch_df = batch_df.observe(
            metrics,
            F.max(unix_seconds("post.ts")).alias("newest"),
            F.max(period_start("post.received_at", LOAD_SECONDS)).alias("start"),
        )
        with cached(batch_df.where(is_late_post | is_open_count)) as filtered_df:
            # Even an empty or replayed batch must be fully consumed for Spark to commit its state.
            filtered_df.write.format("noop").mode("append").save()
            max_event_time = metrics.get["newest"]
            load_start = metrics.get["start"]
            if max_event_time is None or batch_id == self._closed.last_batch:
                return
            self._late.upsert(
                filtered_df.where(is_late_post).select("post.*"), batch_id
            )
            counts = filtered_df.where(is_open_count).drop("post")
            self._open.absorb(report_entries(counts, _REPORTS), batch_id)

        watermark = max(previous_watermark, max_event_time - self._lateness)
        newly_closed = self._lists(previous_watermark).where(
            col("window_end") <= watermark
        )
        newly_closed = newly_closed.withColumn(
            "closed_by", lit(load_start).cast("bigint")
        )
        reports = pivot_reports(
            self._closed.upsert(newly_closed, batch_id, closed=watermark)
        )
        deliver_reports(
            reports.withColumn("text", _format_report_text(self._k)), self._on_report
        )

    def _lists(self, after: int) -> DataFrame:
        total = F.max("token_count").over(Window.partitionBy(*_REPORT_AND_WINDOW))
        entries = self._open.read(after + 1).withColumn("window_total", total)
        tokens = entries.where(~col("token").isin(_ALL_WORDS, _ALL_HASHTAGS))
        return top_k(tokens, _REPORT_AND_WINDOW, "token", self._k)


class LiveReports(StreamJob):
    """Emit new and updated window reports after each load, and record every revision.

    A report contains the top words, the top hashtags, and the window and lifetime estimates of
    distinct hashtags. Late rows are always counted, unless `max_lateness` allows the job to evict
    windows that many seconds old.
    """

    def __init__(
        self,
        posts: DataFrame,
        folders: Folders,
        windowing: Windowing = TREND_WINDOWS,
        k: int = TOP,
        on_report: ReportCallback | None = None,
        max_lateness: int | None = None,
    ):
        super().__init__(posts.sparkSession, folders)
        self._pin(windowing=windowing, k=k)
        self._on_report = on_report
        words = post_words(
            posts.withColumn("load", period_start("received_at", LOAD_SECONDS))
        )
        measures = {"word_count": OCCURRENCES, "load": Measure("max(load)")}
        entries = report_entries(
            window_totals(words, ["word"], measures, windowing, max_lateness)
        )
        self._lists = Leaderboard(
            self._path("top"), entries.drop("load"), "token", _REPORT_AND_WINDOW, k
        )
        self._issues = self._log(
            "issues",
            "load_start BIGINT, window_end BIGINT, top_words STRING, top_hashtags STRING,"
            " window_estimate BIGINT, lifetime_estimate BIGINT, text STRING",
            order="window_end",
        )
        self._on_each_batch("counts", entries, self._absorb)

    def result(self) -> DataFrame:
        """Return every report revision emitted so far."""
        return self._issues.read().drop("text")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            estimate = when(col("report") == "distinct", col("token_count"))
            summary = (
                batch_df.groupBy(estimate)
                .agg(F.min("window_end"), F.max("load"))
                .collect()
            )
            if not summary or batch_id == self._issues.last_batch:
                return
            self._lists.absorb(batch_df.drop("load"), batch_id)

        history = LifetimeEstimates(self._issues.notes.get("first_windows", ()))
        for estimate, window_end, _ in summary:
            if estimate:
                history.note(estimate, window_end)
        lifetime_estimate = history.at_window_end()

        since = min(row[1] for row in summary)
        load_start = max(row[2] for row in summary)
        estimate_lines = layout.format_estimates(lifetime_estimate, "window_estimate")
        revisions = (
            pivot_reports(self._lists.read(since))
            .withColumn("text", _format_report_text(self._lists.k, estimate_lines))
            .join(self._issues.read(since).select("text"), "text", "left_anti")
        )
        log_records = revisions.select(
            lit(load_start).cast("bigint").alias("load_start"),
            "window_end",
            array_join(layout.entries("top"), " ").alias("top_words"),
            array_join(layout.entries("top_hashtags"), " ").alias("top_hashtags"),
            "window_estimate",
            lifetime_estimate.alias("lifetime_estimate"),
            "text",
        )
        self._issues.upsert(
            log_records, batch_id, first_windows=[*history.first_windows.items()]
        )
        deliver_reports(revisions, self._on_report)


def replay_in_loads(posts: DataFrame, job_factory: Callable[[DataFrame], Job]) -> Job:
    """Replay stored posts through a running job, one load per ten minutes of arrival time."""
    spark = posts.sparkSession
    staging_dir = new_scratch_path(spark, "loads-waiting")
    landing_dir = new_scratch_path(spark, "loads-landed")
    by_load = posts.withColumn("load", period_start("received_at", LOAD_SECONDS))
    by_load.hint("rebalance", "load").write.parquet(staging_dir, partitionBy="load")
    names = StoragePath(spark, staging_dir).names()
    loads = sorted(
        int(name.removeprefix("load=")) for name in names if name.startswith("load=")
    )

    StoragePath(spark, f"{landing_dir}/start").make_folder()
    job = job_factory(POSTS.follow(spark, f"{landing_dir}/*", _UNLIMITED_SIZE))
    with job.stepping() as process_all_available:
        for load in loads:
            # The directory move is atomic, so no micro-batch sees a partial load.
            StoragePath(spark, f"{staging_dir}/load={load}").move_to(
                f"{landing_dir}/{load}"
            )
            process_all_available()
    return job


def stream_bounded_lateness(
    spark: SparkSession, data_dir: str, lateness: int = MINUTE
) -> DataFrame:
    """Replay the stored posts in loads, closing windows after `lateness`; return all rankings."""
    folders = Folders.fresh(spark, "bounded-lateness")
    return replay_in_loads(
        POSTS.read(spark, data_dir),
        lambda posts: BoundedLatenessTrends(posts, folders, lateness),
    ).result()


def stream_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts in loads and return every revision of each window's report."""
    folders = Folders.fresh(spark, "live-reports")
    job = replay_in_loads(
        POSTS.read(spark, data_dir), lambda posts: LiveReports(posts, folders)
    )
    return job.result()


def _explode_words_with_totals(posts: DataFrame) -> DataFrame:
    """Explode posts into words of `weight` 1, plus sentinels weighted by word and hashtag count."""
    word = col("word")
    n_words = col("n_words")
    n_tags = col("n_tags")
    weight = when(word == _ALL_WORDS, n_words).when(word == _ALL_HASHTAGS, n_tags)
    return (
        posts.select("ts", text.framed_words("text").alias("words"))
        .withColumn("n_words", size("words"))
        .withColumn("n_tags", size(F.filter("words", text.has_number_sign)))
        .withColumn("word", explode(concat("words", lit([_ALL_WORDS, _ALL_HASHTAGS]))))
        .select("ts", "word", weight.otherwise(1).alias("weight"))
    )


def _format_report_text(k: int, *details: Column) -> Column:
    """Format the report text from the output columns of `pivot_reports`."""
    words = concat(
        layout.format_heading("window_end", "word", k), layout.entries("top")
    )
    hashtags = concat(layout.format_title("hashtag", k), layout.entries("top_hashtags"))
    return array_join(concat(words, hashtags, *details), "\n")
