"""Streaming jobs that track hashtag activity sessions and share-of-volume alerts."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit, nvl2

from tagtide.functions.clock import TREND_WINDOWS, Windowing
from tagtide.operators.counts import window_counts
from tagtide.operators.episodes import (
    AlertRule,
    alerting_windows,
    alerts,
    merge_spells,
    build_partial_sessions,
)
from tagtide.operators.tokens import explode_line_hashtags
from tagtide.sources.tables import SOCKET_LINES
from tagtide.sources.upserted import merge_by
from tagtide.streaming.job import Folders, StreamJob
from tagtide.streaming.leaderboard import RankingJob
from tagtide.streaming.reports import ReportProgress

log = logging.getLogger(__name__)

# Called with the hashtag and the end of the window in which its alert opened.
AlertCallback = Callable[[str, int], object]


def print_alert(hashtag: str, opened_at: int) -> None:
    """Print an alert to the console, for use as an `on_alert` callback."""
    print(f"alert at {datetime.fromtimestamp(opened_at, UTC)}: {hashtag}", flush=True)


class HashtagSessions(StreamJob):
    """Sessionize each hashtag's activity, ending a session after a gap of over `silence` seconds.

    Spark's session windows require a watermark, past which a late line could no longer merge two
    sessions. Instead, each batch stores its own sessions, which merge just like single events.
    """

    def __init__(self, lines: DataFrame, folders: Folders, silence: int = 30):
        super().__init__(lines.sparkSession, folders)
        self._pin(silence=silence)
        self._silence = silence
        self._spells = self._table(
            "spells",
            "hashtag STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, hashtag_count BIGINT",
            partial(merge_spells, silence=silence),
            order="last_seen",
        )
        self._on_each_batch("spells", explode_line_hashtags(lines), self._absorb)

    def result(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self._spells.read()

    def _absorb(self, hashtags: DataFrame, batch_id: int) -> None:
        sessions = merge_spells(
            build_partial_sessions(hashtags, self._silence), self._silence
        )
        self._spells.upsert(sessions, batch_id)


class ShareAlerts(RankingJob):
    """Open an alert when a hashtag has a large share of a window; close it when the share drops.

    An alert is persisted before `on_alert` is called, so it fires at most once, even after a
    restart or when late lines shift its start time.
    """

    def __init__(
        self,
        lines: DataFrame,
        folders: Folders,
        rule: AlertRule = AlertRule(),
        windowing: Windowing = TREND_WINDOWS,
        on_alert: AlertCallback | None = None,
        max_lateness: int | None = None,
    ):
        # The null hashtag holds the window total. It ranks first, ahead of all alert candidates.
        hashtag_and_null = explode(array("hashtag", lit(None)))
        occurrences = explode_line_hashtags(lines).withColumn(
            "hashtag", hashtag_and_null
        )
        counts = window_counts(occurrences, "hashtag", windowing, max_lateness)
        limit = rule.most_holders + 1
        super().__init__(
            counts, "hashtag", folders, k=limit, report_every=windowing.slide
        )
        self._pin(windowing=windowing)
        self._rule = rule
        self._slide = windowing.slide
        self._on_alert = on_alert
        self._covered = self._table(
            "alerts",
            "window_end BIGINT, hashtag STRING, raised BOOLEAN",
            merge_by(["window_end", "hashtag"], bool_or),
            order="window_end",
        )

    def result(self) -> DataFrame:
        """Return each alert's start, end and peak count, based on the lines processed so far."""
        return alerts(alerting_windows(self._holders(), self._slide), self._slide)

    def raised(self) -> DataFrame:
        """Return each fired alert's `hashtag` and its `opened_at` as known when it fired."""
        return _select_raised_alerts(self._covered.read())

    def report(self, until: int) -> None:
        """Fire the alerts that opened by `until` and do not overlap a previously fired alert."""
        progress = ReportProgress(self.leaders.table.last_batch, until)
        since = ReportProgress(**self._covered.notes).first_due(self.leaders.table)
        if since is None or since > until:
            return
        since -= self._slide

        # A window covered by an existing alert propagates that alert to subsequent windows.
        existing = self._covered.read(since).withColumnRenamed("raised", "known")
        candidates = (
            self._holders(since)
            .where(col("window_end") <= until)
            .join(existing, ["window_end", "hashtag"], "left")
            .withColumn("opened_at", nvl2("known", "window_end", "opened_at"))
        )
        is_new = count("known").over(Window.partitionBy("hashtag", "opened_at")) == 0
        should_fire = is_new & (col("window_end") == col("opened_at"))
        updates = alerting_windows(candidates, self._slide).select(
            "window_end", "hashtag", should_fire.alias("raised")
        )
        persisted = self._covered.upsert(
            updates, self._covered.last_batch + 1, **asdict(progress)
        )
        if self._on_alert:
            self._call_back(_select_raised_alerts(persisted))

    def _call_back(self, new_alerts: DataFrame) -> None:
        for hashtag, opened_at in new_alerts.orderBy(
            "opened_at", "hashtag"
        ).toLocalIterator():
            try:
                self._on_alert(hashtag, opened_at)
            except Exception as error:
                log.error(
                    "alert for %s at %d failed: %s",
                    hashtag,
                    opened_at,
                    type(error).__name__,
                )

    def _holders(self, since: int | None = None) -> DataFrame:
        window_total = F.max("hashtag_count").over(Window.partitionBy("window_end"))
        counts = self.leaders.read(since).withColumn("window_total", window_total)
        return self._rule.holders(counts.where(col("hashtag").isNotNull()))


def stream_hashtag_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines and return each hashtag's activity sessions."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return HashtagSessions(lines, Folders.fresh(spark, "spells")).catch_up().result()


def stream_share_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Replay the stored lines and return all alerts for hashtags with a large share of a window."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return ShareAlerts(lines, Folders.fresh(spark, "alerts"), rule).catch_up().result()


def _select_raised_alerts(df: DataFrame) -> DataFrame:
    return df.where("raised").select("hashtag", col("window_end").alias("opened_at"))
