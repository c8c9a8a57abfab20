"""Streaming jobs with multiple outputs (fan-out) or multiple inputs (fan-in)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from tagtide.functions import layout, registers, text
from tagtide.functions.clock import MINUTE, TREND_WINDOWS, Windowing
from tagtide.operators.counts import (
    OCCURRENCES,
    Measure,
    period_totals,
    window_counts,
    window_totals,
)
from tagtide.operators.distinct import LifetimeEstimates
from tagtide.operators.messages import POSTS_TOPIC, decode_topic_texts
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.routing import match_selections
from tagtide.operators.tokens import line_words, explode_post_hashtags
from tagtide.sources.tables import FEED_SELECTIONS, POSTS, SOCKET_LINES, TOPIC_MESSAGES
from tagtide.streaming.job import Folders, StreamJob, cached
from tagtide.streaming.leaderboard import Leaderboard, RankingJob
from tagtide.streaming.reports import ReportCallback, Reporter

REPORTS = ("words", "hashtags", "distinct")


def report_entries(
    word_counts: DataFrame, reports: Sequence[str] = REPORTS
) -> DataFrame:
    """Unpivot word counts into one (`token`, `token_count`) row per applicable `report`."""
    count = col("word_count")
    is_hashtag = text.has_number_sign("word")
    # A window's estimate is the maximum of its per-hashtag estimates, i.e. a top-1 ranking.
    metrics = {
        "words": count,
        "hashtags": when(is_hashtag, count),
        "distinct": when(is_hashtag, registers.estimate(registers.register("word"))),
    }
    id_cols = [
        name for name in word_counts.columns if name not in ("word", "word_count")
    ]
    return (
        word_counts.withColumns({"token": col("word"), **metrics})
        .unpivot([*id_cols, "token"], [*reports], "report", "token_count")
        .where(col("token_count").isNotNull())
    )


def pivot_reports(rankings: DataFrame) -> DataFrame:
    """Pivot ranked `report_entries` into `top`, `top_hashtags` and `window_estimate` per window."""
    entry = struct("rank", "token", col("token_count").alias("amount"))

    def when_report(report: str, value: Column) -> Column:
        return when(col("report") == report, value)

    return rankings.groupBy("window_end").agg(
        sort_array(collect_list(when_report("words", entry))).alias("top"),
        sort_array(collect_list(when_report("hashtags", entry))).alias("top_hashtags"),
        F.max(when_report("distinct", col("token_count"))).alias("window_estimate"),
    )


class FanOutReports(StreamJob):
    """Compute top words, top hashtags and the distinct estimate in a single pass over `lines`.

    Hashtags are a subset of words, so one aggregation feeds all three reports, each written to its
    own folder. `on_report` receives all three as one text per window, with the cumulative estimate.
    """

    def __init__(
        self,
        lines: DataFrame,
        folders: Folders,
        windowing: Windowing = TREND_WINDOWS,
        k: int = TOP,
        on_report: ReportCallback | None = None,
        max_lateness: int | None = None,
    ):
        super().__init__(lines.sparkSession, folders, report_every=windowing.slide)
        self._pin(windowing=windowing, k=k)
        self._k = k
        self._lifetime = LifetimeEstimates()
        entries = report_entries(
            window_counts(line_words(lines), "word", windowing, max_lateness)
        )
        template = entries.drop("report")
        limits = {"words": k, "hashtags": k, "distinct": 1}
        self.boards = {
            name: Leaderboard(self._path(name), template, "token", k=limit)
            for name, limit in limits.items()
        }
        self._reporter = on_report and Reporter(
            self.spark, self._path("reports"), self.boards["words"], on_report
        )
        self._on_each_batch("counts", entries, self._absorb)

    def result(self) -> DataFrame:
        """Return the union of the three reports. `token` is null in the `distinct` report."""
        reports = self._lists().withColumnRenamed("token_count", "amount")
        return reports.withColumn(
            "token", when(col("report") != "distinct", col("token"))
        )

    def report(self, until: int) -> None:
        """Report new and updated windows if a callback is configured."""
        if self._reporter:
            self._reporter.report(until, self._add_details)

    def _absorb(self, updates: DataFrame, batch_id: int) -> None:
        with cached(
            top_k(updates, ["report", "window_end"], "token", self._k)
        ) as ranked:
            # The words leaderboard drives reporting, so update it last.
            for name, board in reversed(self.boards.items()):
                board.absorb(
                    ranked.where(col("report") == name).drop("report", "rank"), batch_id
                )

    def _add_details(self, windows: DataFrame, since: int) -> DataFrame:
        self._lifetime.catch_up(self._estimates, since)
        other_reports = pivot_reports(self._lists(since)).drop("top")
        details = concat(
            layout.format_title("hashtag", self._k),
            layout.entries("top_hashtags"),
            layout.format_estimates(self._lifetime.at_window_end(), "window_estimate"),
        )
        return windows.join(other_reports, "window_end").withColumn("details", details)

    def _estimates(self, since: int | None) -> DataFrame:
        max_estimates = self.boards["distinct"].read(since)
        return max_estimates.withColumnRenamed("token_count", "window_estimate")

    def _lists(self, since: int | None = None) -> DataFrame:
        rankings = (
            board.read(since).select(lit(name).alias("report"), "*")
            for name, board in self.boards.items()
        )
        return reduce(DataFrame.union, rankings)


class MergedSourceTrends(RankingJob):
    """Rank hashtags over the union of `lines` and a topic, with per-source counts.

    Either source may lag the other by any amount, or by up to `max_lateness` if it is set.
    """

    def __init__(
        self,
        lines: DataFrame,
        messages: DataFrame,
        folders: Folders,
        topic: str = POSTS_TOPIC,
        windowing: Windowing = TREND_WINDOWS,
        k: int = TOP,
        max_lateness: int | None = None,
    ):
        line_texts = lines.select(
            "ts", col("line").alias("text"), lit(True).alias("is_line")
        )
        topic_texts = decode_topic_texts(messages, topic).select(
            "ts", "text", lit(False)
        )
        hashtags = explode_post_hashtags(line_texts.union(topic_texts))
        measures = {
            "hashtag_count": OCCURRENCES,
            "socket_count": Measure(where="is_line"),
        }
        counts = window_totals(hashtags, ["hashtag"], measures, windowing, max_lateness)
        counts = counts.withColumn(
            "topic_count", col("hashtag_count") - col("socket_count")
        )
        super().__init__(counts, "hashtag", folders, k=k)
        self._pin(windowing=windowing)


class SelectionTrends(RankingJob):
    """Rank hashtags per minute for each saved feed filter in the `selections` table.

    The table must not change while the job runs; restart the job to pick up changes.
    """

    def __init__(
        self,
        posts: DataFrame,
        selections: DataFrame,
        folders: Folders,
        k: int = TOP,
        max_lateness: int | None = None,
    ):
        tagged_posts = posts.where(text.has_number_sign("text"))
        counts = period_totals(
            explode_post_hashtags(match_selections(tagged_posts, selections)),
            MINUTE,
            ["selection_id", "hashtag"],
            [F.count("*").alias("hashtag_count")],
            max_lateness,
        ).withColumnRenamed("period_start", "minute_start")
        super().__init__(
            counts, "hashtag", folders, ("selection_id", "minute_start"), k
        )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines once and return the combined word, hashtag and distinct reports."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return FanOutReports(lines, Folders.fresh(spark, "all-reports")).catch_up().result()


def stream_merged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines and messages together and return each window's top ten hashtags."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    messages = TOPIC_MESSAGES.replay(spark, data_dir)
    return (
        MergedSourceTrends(lines, messages, Folders.fresh(spark, "merged"))
        .catch_up()
        .result()
    )


def stream_selection_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored posts and return the top ten hashtags per feed selection and minute."""
    posts = POSTS.replay(spark, data_dir)
    selections = FEED_SELECTIONS.read(spark, data_dir)
    return (
        SelectionTrends(posts, selections, Folders.fresh(spark, "requests"))
        .catch_up()
        .result()
    )
