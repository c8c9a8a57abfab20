"""Persist reports for completed windows and deliver them to a user-supplied callback."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, concat, lit, max_by, size

from tagtide.functions import layout
from tagtide.operators.counts import count_column_name
from tagtide.sources.upserted import UpsertedTable, merge_by
from tagtide.streaming.job import MAX_EPOCH_SECONDS
from tagtide.streaming.leaderboard import Leaderboard

log = logging.getLogger(__name__)

_REPORTS_SCHEMA = (
    "window_end BIGINT, entries BIGINT, top_token STRING, text STRING, error_type STRING,"
    " edition BIGINT"
)


@dataclass(frozen=True)
class CountsView:
    """Exposes one window of a counts table as a temporary SQL view."""

    spark: SparkSession
    name: str
    counts_around: Callable[[int], DataFrame]

    def offer(self, window_end: int) -> None:
        """Create or replace the temporary view with all counts for the given window."""
        window_counts = self.counts_around(window_end).where(
            col("window_end") == window_end
        )
        window_counts.drop("window_end").createOrReplaceTempView(self.name)


@dataclass(frozen=True)
class Report:
    """One window's report: its end in epoch seconds, its tokens and counts, and its full text."""

    window_end: int
    top: list[tuple[str, int]]
    text: str
    view: CountsView | None = field(repr=False, compare=False)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL with all of this window's counts exposed as the `words` or `hashtags` view."""
        if self.view is None:
            raise ValueError(
                "this job keeps only its top lists, so it cannot answer SQL"
            )
        self.view.offer(self.window_end)
        return self.view.spark.sql(statement)


ReportCallback = Callable[[Report], object]

# Adds `details`, the lines below the ranking, to windows ending at or after a given time.
AddDetails = Callable[[DataFrame, int], DataFrame]


def no_details(windows: DataFrame, since: int) -> DataFrame:
    """Add an empty `details` column, for reports with no lines below the ranking."""
    return windows.withColumn("details", array())


def print_report(report: Report) -> None:
    """Print a report to the console. Intended for use as a report callback."""
    print(report.text, end="\n\n", flush=True)


def deliver_reports(
    reports: DataFrame, callback: ReportCallback | None, view: CountsView | None = None
) -> dict[int, str]:
    """Invoke `callback` on each report in time order. Log and return error types by window end."""
    failures = {}
    if callback:
        sorted_reports = reports.select("window_end", "top", "text").orderBy(
            "window_end"
        )
        for window_end, top, text in sorted_reports.toLocalIterator():
            entries = [(entry.token, entry.amount) for entry in top]
            try:
                callback(Report(window_end, entries, text, view))
            except Exception as error:
                failures[window_end] = type(error).__name__
                log.error(
                    "report of window %d failed: %s", window_end, failures[window_end]
                )
    return failures


@dataclass(frozen=True)
class ReportProgress:
    """Reporting high-water mark: windows ending by `until` are reported as of `seen_batch`."""

    seen_batch: int = -1
    until: int = -MAX_EPOCH_SECONDS

    def first_due(self, windows: UpsertedTable) -> int | None:
        """Return a lower bound on the end times of new or updated windows, or None if none exist."""
        stored_span = windows.span()
        updated_span = windows.span(self.seen_batch)
        lower_bounds = [updated_span.low] if updated_span else []
        if stored_span and stored_span.high > self.until:
            lower_bounds.append(max(stored_span.low, self.until + 1))
        return min(lower_bounds, default=None)


class Reporter:
    """Reports each window of a leaderboard once it has ended, and again if its text changes.

    Delivery is at-least-once, with duplicates only after a restart or a failed reporting attempt.
    If the callback raises, the error is logged and delivery continues with the next window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        leaderboard: Leaderboard,
        callback: ReportCallback | None,
        view: CountsView | None = None,
    ):
        self._spark = spark
        self._leaders = leaderboard
        self._view = view
        self._callback = callback
        merge_latest = merge_by(
            ["window_end"], lambda column: max_by(column, "edition")
        )
        self.table = UpsertedTable(
            spark, path, _REPORTS_SCHEMA, merge_latest, order="window_end"
        )

    def report(self, until: int, add_details: AddDetails = no_details) -> None:
        """Report the new or updated windows ending at or before `until`."""
        progress = ReportProgress(**self.table.notes)
        next_progress = ReportProgress(self._leaders.table.last_batch, until)
        since = progress.first_due(self._leaders.table)
        if since is None or since > until:
            return

        token, k = self._leaders.token, self._leaders.k
        rankings = (
            self._leaders.read(since)
            .where(col("window_end") <= until)
            .groupBy("window_end")
            .agg(layout.ranked_list(token, count_column_name(token)).alias("top"))
        )
        lines = concat(
            layout.format_heading("window_end", token, k),
            layout.entries("top"),
            "details",
        )
        reports = add_details(rankings, since).withColumn(
            "text", array_join(lines, "\n")
        )
        reports = reports.join(
            self.table.read(since).select("text"), "text", "left_anti"
        )

        revision = self.table.last_batch + 1
        delivery_results = self._hand_over(reports).select(
            "window_end",
            size("top").cast("bigint").alias("entries"),
            col("top")[0].token.alias("top_token"),
            "text",
            "error_type",
            lit(revision).cast("bigint").alias("edition"),
        )
        self.table.upsert(delivery_results, revision, **asdict(next_progress))
        if self._view and (reported_span := self.table.span()):
            self._view.offer(reported_span.high)

    def _hand_over(self, reports: DataFrame) -> DataFrame:
        """Deliver the reports and add an `error_type` column, which is null on success."""
        failures = deliver_reports(reports, self._callback, self._view)
        if not failures:
            return reports.withColumn("error_type", lit(None).cast("string"))
        errors = pa.table(
            {"window_end": list(failures), "error_type": list(failures.values())}
        )
        return reports.join(self._spark.createDataFrame(errors), "window_end", "left")
