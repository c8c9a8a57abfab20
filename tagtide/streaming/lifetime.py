"""Cumulative hashtag counts, and the top hashtags as of each report time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit

from tagtide.functions.clock import TREND_WINDOWS, Windowing
from tagtide.operators.ranking import TOP, running_top_k
from tagtide.operators.tokens import explode_line_hashtags
from tagtide.sources.tables import SOCKET_LINES
from tagtide.sources.upserted import merge_by
from tagtide.streaming.job import Folders, StreamJob
from tagtide.streaming.leaderboard import Leaderboard
from tagtide.streaming.reports import CountsView, ReportCallback, Reporter


class RunningTotals(StreamJob):
    """Maintain a cumulative count per hashtag. The state holds one row per hashtag ever seen."""

    def __init__(self, lines: DataFrame, folders: Folders):
        super().__init__(lines.sparkSession, folders)
        totals = (
            explode_line_hashtags(lines)
            .groupBy("hashtag")
            .agg(count("*").alias("hashtag_count"), F.max("ts").alias("last_seen"))
        )
        merge_max = merge_by(["hashtag"], F.max)
        self._totals = self._table(
            "totals", totals.schema, merge_max, order="last_seen"
        )
        self._on_each_batch("totals", totals, self._totals.upsert)

    def result(self) -> DataFrame:
        """Return each hashtag's total count and last-seen timestamp."""
        return self._totals.read()


class LifetimeLeaders(StreamJob):
    """Rank hashtags by cumulative count after each `interval`-second period containing a hashtag.

    Spark's state holds each hashtag's total and its count per interval. A late line affects all
    subsequent reports. Their totals are recomputed by subtracting later counts from the current
    total, so a batch only reads history back to its oldest line.
    """

    def __init__(
        self,
        lines: DataFrame,
        folders: Folders,
        interval: int = TREND_WINDOWS.slide,
        k: int = TOP,
        on_report: ReportCallback | None = None,
    ):
        super().__init__(lines.sparkSession, folders, report_every=interval)
        self._pin(interval=interval, k=k)
        self._interval = interval
        # Count each occurrence under its interval, and under a null window for the overall total.
        window_keys = array(Windowing(interval, interval).pane_end("ts"), lit(None))
        counts = (
            explode_line_hashtags(lines)
            .select(explode(window_keys).alias("window_end"), "hashtag")
            .groupBy("window_end", "hashtag")
            .agg(count("*").alias("hashtag_count"))
        )
        merge_max = merge_by(["window_end", "hashtag"], F.max)
        self._counts = self._table(
            "counts", counts.schema, merge_max, order="window_end"
        )
        self._risers = Leaderboard(self._path("risers"), counts, "hashtag", k=k)
        self._leaders = Leaderboard(self._path("top"), counts, "hashtag", k=k)
        view = CountsView(
            self.spark, "hashtags", lambda time: self._counts.read_at([time])
        )
        self._reporter = Reporter(
            self.spark, self._path("reports"), self._leaders, on_report, view
        )
        self._on_each_batch("counts", counts, self._absorb)

    def result(self) -> DataFrame:
        """Return the top hashtags and their cumulative counts as of each `report_at`."""
        return self._leaders.read().withColumnRenamed("window_end", "report_at")

    def report(self, until: int) -> None:
        """Report new and updated rankings. Each report's SQL view holds its interval's counts."""
        self._reporter.report(until)

    def _absorb(self, updated_counts: DataFrame, batch_id: int) -> None:
        totals = (
            self._counts.upsert(updated_counts, batch_id)
            .where(col("window_end").isNull())
            .select("hashtag", col("hashtag_count").alias("total"))
        )
        updated_span = self._counts.span(after_batch=batch_id - 1)
        if updated_span is None:
            return
        k, since = self._leaders.k, updated_span.low

        latest_first = Window.partitionBy("hashtag").orderBy(desc("window_end"))
        later_count = F.sum("hashtag_count").over(latest_first) - col("hashtag_count")
        cumulative_counts = (
            self._counts.read(since)
            .join(totals, "hashtag")
            .select(
                "window_end",
                "hashtag",
                (col("total") - later_count).alias("hashtag_count"),
            )
        )
        # Of the hashtags seen in an interval, only the top k by total can enter its ranking.
        self._risers.absorb(cumulative_counts, batch_id)

        start = self._last_report_before(since)
        previous_ranking = self._leaders.read(start).where(col("window_end") < since)
        report_times = range(start, self._counts.span().high + 1, self._interval)
        candidates = previous_ranking.union(self._risers.read(since))
        rankings = running_top_k(candidates, "window_end", "hashtag", report_times, k)
        self._leaders.absorb(rankings.drop("rank"), batch_id)

    def _last_report_before(self, time: int) -> int:
        """Return the last report time before `time`, or `time` itself if there is none."""
        stored_span = self._leaders.table.span()
        if stored_span is None or stored_span.low >= time:
            return time
        lookback = self._interval
        while True:
            recent = self._leaders.read(time - lookback).where(col("window_end") < time)
            if (
                last_report_time := recent.agg(F.max("window_end")).first()[0]
            ) is not None:
                return last_report_time
            lookback *= 100


def stream_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines and return each hashtag's cumulative count."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return RunningTotals(lines, Folders.fresh(spark, "totals")).catch_up().result()


def stream_lifetime_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines and return the cumulative top ten hashtags at each report time."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return LifetimeLeaders(lines, Folders.fresh(spark, "lifetime")).catch_up().result()
