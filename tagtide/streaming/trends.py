"""Streaming jobs that report top words, top hashtags, distinct hashtags and top words per topic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from tagtide.functions import layout, registers
from tagtide.functions.clock import TOPIC_BATCHES, TREND_WINDOWS, Windowing, floor_to
from tagtide.operators.counts import (
    OCCURRENCES,
    WINDOWS_PER_BLOCK,
    block_start,
    block_totals,
    count_column_name,
    explode_blocks_to_windows,
)
from tagtide.operators.distinct import (
    LifetimeEstimates,
    max_registers,
    register_estimates,
)
from tagtide.operators.messages import (
    POSTS_TOPIC,
    PREVIEW_ROWS,
    first_texts,
    decode_topic_texts,
)
from tagtide.operators.ranking import TOP, first_k
from tagtide.operators.tokens import explode_line_hashtags, line_words
from tagtide.sources.tables import SOCKET_LINES, TOPIC_MESSAGES
from tagtide.sources.upserted import UpsertedTable, merge_by
from tagtide.streaming.job import Folders, StreamJob, cached
from tagtide.streaming.leaderboard import Leaderboard
from tagtide.streaming.reports import (
    CountsView,
    Report,
    ReportCallback,
    Reporter,
    no_details,
)


@dataclass(frozen=True)
class TrendOptions:
    """Windowing, ranking and reporting options for a trend job.

    If `windowing` is unset, the job uses its default windows. Every report is written to the job's
    `reports` table and passed to `on_report`, if set. Late rows are always counted unless
    `max_lateness` allows the job to expire windows that many seconds old.
    """

    windowing: Windowing | None = None
    k: int = TOP
    on_report: ReportCallback | None = None
    max_lateness: int | None = None


class TrendJob(StreamJob):
    """Maintain per-window counts for one token type and report each window's top-k tokens.

    Counts are stored at the granularity of the aggregation: one row per token and block of windows.
    """

    USUAL_WINDOWS = TREND_WINDOWS

    def __init__(
        self, spark: SparkSession, token: str, folders: Folders, options: TrendOptions
    ):
        self.windowing = options.windowing or self.USUAL_WINDOWS
        super().__init__(spark, folders, report_every=self.windowing.slide)
        self._pin(token=token, k=options.k, windowing=self.windowing)
        self._token = token
        self._blocks = self._table(
            "counts",
            f"block_start BIGINT, {token} STRING, {count_column_name(token)} ARRAY<BIGINT>",
            # Counts never decrease, so the maximum array is the latest one.
            merge_by(["block_start", token], F.max),
            order="block_start",
        )
        schema_df = self._windows(self._blocks.read_at([]))
        self.leaders = Leaderboard(self._path("top"), schema_df, token, k=options.k)
        view = CountsView(spark, f"{token}s", self._counts_around)
        reports_path = self._path("reports")
        self._reporter = Reporter(
            spark, reports_path, self.leaders, options.on_report, view
        )

    def result(self) -> DataFrame:
        """Return the top-k tokens of every window, one row per entry."""
        return self.leaders.read()

    def counts(self) -> DataFrame:
        """Return the count of each token in each window."""
        return self._windows(self._blocks.read())

    def report(self, until: int) -> None:
        """Report new and updated windows, and expose the latest window's counts as a SQL view."""
        self._reporter.report(until, self._add_details)

    def reports(self) -> DataFrame:
        """Return each window's latest report, with `error_type` set if its callback failed."""
        return self._reporter.table.read().drop("edition")

    def _count(self, tokens: DataFrame, max_lateness: int | None = None) -> DataFrame:
        measures = {count_column_name(self._token): OCCURRENCES}
        return block_totals(
            tokens, [self._token], measures, self.windowing, max_lateness
        )

    def _windows(self, blocks: DataFrame) -> DataFrame:
        return explode_blocks_to_windows(
            blocks, [count_column_name(self._token)], self.windowing
        )

    def _counts_around(self, window_end: int) -> DataFrame:
        return self._windows(
            self._blocks.read_at([block_start(window_end, self.windowing)])
        )

    def _absorb(self, updated_blocks: DataFrame, batch_id: int) -> None:
        updates = self._windows(self._blocks.upsert(updated_blocks, batch_id))
        self._absorb_details(updates, batch_id)
        self.leaders.absorb(updates, batch_id)

    def _absorb_details(self, updates: DataFrame, batch_id: int) -> None:
        """Hook for subclasses to persist the data that `_add_details` needs."""

    def _add_details(self, windows: DataFrame, since: int) -> DataFrame:
        return no_details(windows, since)


class SlidingTrends(TrendJob):
    """A trend job that accumulates counts in Spark's state store."""

    def __init__(
        self, tokens: DataFrame, token: str, folders: Folders, options: TrendOptions
    ):
        super().__init__(tokens.sparkSession, token, folders, options)
        self._on_each_batch(
            "counts", self._count(tokens, options.max_lateness), self._absorb
        )


class WordTrends(SlidingTrends):
    """Report the top ten words in `lines` over a 30-second window sliding every 10 seconds."""

    def __init__(
        self, lines: DataFrame, folders: Folders, options: TrendOptions = TrendOptions()
    ):
        super().__init__(line_words(lines), "word", folders, options)


class HashtagTrends(SlidingTrends):
    """Report the top ten hashtags in `lines` over a 30-second window sliding every 10 seconds."""

    def __init__(
        self, lines: DataFrame, folders: Folders, options: TrendOptions = TrendOptions()
    ):
        super().__init__(explode_line_hashtags(lines), "hashtag", folders, options)


class DistinctHashtagTrends(HashtagTrends):
    """`HashtagTrends` with single-register distinct count estimates, per window and cumulative."""

    def __init__(
        self, lines: DataFrame, folders: Folders, options: TrendOptions = TrendOptions()
    ):
        super().__init__(lines, folders, options)
        self._pin(with_estimates=True)
        self._lifetime = LifetimeEstimates()
        self._registers = self._table(
            "registers",
            "window_end BIGINT, register BIGINT",
            merge_by(["window_end"], F.max),
            order="window_end",
        )

    def result(self) -> DataFrame:
        """Return the top-k hashtags of every window, with both estimates on each row."""
        return (
            super()
            .result()
            .join(register_estimates(self._registers.read()), "window_end")
        )

    def _absorb_details(self, updates: DataFrame, batch_id: int) -> None:
        self._registers.upsert(
            max_registers(updates, ["window_end"], "hashtag"), batch_id
        )

    def _add_details(self, windows: DataFrame, since: int) -> DataFrame:
        self._lifetime.catch_up(self._estimates, since)
        details = layout.format_estimates(
            self._lifetime.at_window_end(), "window_estimate"
        )
        return windows.join(self._estimates(since), "window_end").withColumn(
            "details", details
        )

    def _estimates(self, since: int | None) -> DataFrame:
        estimate = registers.estimate("register").alias("window_estimate")
        return self._registers.read(since).select("window_end", estimate)


class TopicWordTrends(TrendJob):
    """Report the top ten words in each 2-second batch of one topic's `messages`.

    Each report also previews the batch's first messages and its first counts, sorted by word. A
    single query reads the topic once for all three outputs. Batches are independent, so the query
    is stateless: only messages for an already counted batch are added to that batch's stored counts.
    """

    USUAL_WINDOWS = TOPIC_BATCHES

    def __init__(
        self,
        messages: DataFrame,
        folders: Folders,
        options: TrendOptions = TrendOptions(),
        topic: str = POSTS_TOPIC,
    ):
        super().__init__(messages.sparkSession, "word", folders, options)
        self._max_lateness = options.max_lateness
        self._message_previews = self._table(
            "message_previews",
            "window_end BIGINT, rank BIGINT, partition_no INT, msg_offset BIGINT, text STRING",
            _preview_messages,
            order="window_end",
        )
        self._count_previews = self._table(
            "count_previews",
            "window_end BIGINT, rank BIGINT, word STRING, word_count BIGINT",
            lambda df: _preview_counts(merge_by(["window_end", "word"], F.max)(df)),
            order="window_end",
        )
        texts = decode_topic_texts(messages, topic).withColumn(
            "window_end", self.windowing.pane_end("ts")
        )
        self._on_each_batch("messages", texts, self._absorb_messages)

    def result(self) -> DataFrame:
        """Return the top-k words of every batch, one row per entry."""
        return super().result().withColumnRenamed("window_end", "batch_end")

    def _absorb_messages(self, texts: DataFrame, batch_id: int) -> None:
        if batch_id == self.leaders.table.last_batch:
            return
        # The leaderboard is written last, so it has no rows from this micro-batch, even on replay.
        stored_range = self.leaders.table.span()
        if stored_range and self._max_lateness is not None:
            min_window_end = (
                stored_range.high - self._max_lateness - self.windowing.slide
            )
            texts = texts.where(col("window_end") >= min_window_end)
        with cached(texts):
            previews = self._message_previews.upsert(
                _preview_messages(texts.drop("ts")), batch_id
            )
            blocks = self._count(line_words(texts.select("ts", "text"), "text"))
            if stored_range:
                blocks = self._with_earlier_counts(blocks, previews, batch_id)
            self._absorb(blocks, batch_id)

    def _with_earlier_counts(
        self, blocks: DataFrame, previews: DataFrame, batch_id: int
    ) -> DataFrame:
        ends = previews.select(
            explode(self.windowing.window_ends("window_end")).alias("end")
        )
        block_start_col = floor_to("end", self.windowing.slide * WINDOWS_PER_BLOCK)
        affected_blocks = ends.agg(collect_set(block_start_col)).first()[0]
        stored_counts = self._blocks.read_at(
            affected_blocks, batch_id
        ).withColumnRenamed("word_count", "earlier")
        totals = zip_with(
            "word_count", "earlier", lambda current, previous: current + previous
        )
        joined = blocks.join(stored_counts, ["block_start", "word"], "left")
        return joined.withColumn("word_count", coalesce(totals, "word_count")).drop(
            "earlier"
        )

    def _absorb_details(self, updates: DataFrame, batch_id: int) -> None:
        self._count_previews.upsert(_preview_counts(updates), batch_id)

    def _add_details(self, windows: DataFrame, since: int) -> DataFrame:
        def read_preview(table: UpsertedTable, section: int, line: Column) -> DataFrame:
            entry = struct(lit(section).alias("part"), "rank", line.alias("line"))
            return table.read(since).select("window_end", entry.alias("entry"))

        previews = (
            read_preview(
                self._message_previews, 1, layout.format_message_preview("text")
            )
            .union(
                read_preview(
                    self._count_previews,
                    2,
                    layout.format_count_preview("word", "word_count"),
                )
            )
            .groupBy("window_end")
            .agg(sort_array(collect_list("entry")).line.alias("details"))
        )
        return windows.join(previews, "window_end")


def word_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored lines through the word job and return each window's top ten words."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return WordTrends(lines, Folders.fresh(spark, "word-trends")).catch_up().result()


def hashtag_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored lines through the hashtag job and return each window's top ten hashtags."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return (
        HashtagTrends(lines, Folders.fresh(spark, "hashtag-trends")).catch_up().result()
    )


def distinct_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored lines and return each window's top ten hashtags and distinct estimates."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return (
        DistinctHashtagTrends(lines, Folders.fresh(spark, "distinct"))
        .catch_up()
        .result()
    )


def topic_word_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages through the topic job and return each batch's top ten words."""
    messages = TOPIC_MESSAGES.replay(spark, data_dir)
    return (
        TopicWordTrends(messages, Folders.fresh(spark, "topic-trends"))
        .catch_up()
        .result()
    )


def outage_drill(report: Report) -> None:
    """Simulate a report receiver that is down for the first 30 seconds of every ten minutes."""
    if report.window_end % 600 < 30:
        raise ConnectionError("the receiver of reports is down")


def stream_report_failures(
    spark: SparkSession, data_dir: str, on_report: ReportCallback = outage_drill
) -> DataFrame:
    """Run the hashtag job with a callback that may fail; return each report's delivery status."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    folders = Folders.fresh(spark, "report-failures")
    job = HashtagTrends(lines, folders, TrendOptions(on_report=on_report)).catch_up()
    return job.reports().select(
        "window_end",
        "entries",
        col("top_token").alias("top_hashtag"),
        when(col("error_type").isNull(), "delivered")
        .otherwise("failed")
        .alias("status"),
        "error_type",
    )


def _preview_messages(texts: DataFrame) -> DataFrame:
    return first_texts(texts, "window_end")


def _preview_counts(counts: DataFrame) -> DataFrame:
    return first_k(counts, ["window_end"], ["word"], PREVIEW_ROWS)
