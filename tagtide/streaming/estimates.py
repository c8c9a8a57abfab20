"""Streaming jobs whose state is a few bounded-size sketches per period, whatever the cardinality.

Each period has one sketch per `salt`, so no single task merges the sketches of all input tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    max_by,
)

from tagtide.functions.clock import HOUR, TREND_WINDOWS, Windowing
from tagtide.operators.counts import period_totals, explode_panes_to_windows
from tagtide.operators.distinct import hll_sketch
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.skew import salt
from tagtide.operators.tokens import explode_line_hashtags, line_words
from tagtide.sources.tables import SOCKET_LINES
from tagtide.sources.upserted import merge_by
from tagtide.streaming.job import Folders, StreamJob


class DistinctHashtagSketches(StreamJob):
    """Estimate distinct hashtag counts to within about 1% using per-pane HyperLogLog sketches."""

    def __init__(
        self,
        lines: DataFrame,
        folders: Folders,
        windowing: Windowing = TREND_WINDOWS,
        max_lateness: int | None = None,
    ):
        super().__init__(lines.sparkSession, folders)
        self._pin(pane=windowing.slide)
        self._windowing = windowing
        hashtags = explode_line_hashtags(lines).withColumn("salt", salt())
        sketch = hll_sketch("hashtag").alias("sketch")
        partials = period_totals(
            hashtags, windowing.slide, ["salt"], [sketch], max_lateness
        )
        pane_end = (col("period_start") + windowing.slide).alias("pane_end")
        sketches = partials.select(pane_end, "sketch")
        union_sketches = merge_by(["pane_end"], hll_union_agg)
        self._sketches = self._table(
            "sketches", sketches.schema, union_sketches, order="pane_end"
        )
        self._on_each_batch("sketches", sketches, self._sketches.upsert)

    def result(self) -> DataFrame:
        """Return the per-window and cumulative distinct hashtag estimates for each window."""
        windows = (
            explode_panes_to_windows(self._sketches.read(), self._windowing)
            .groupBy("window_end")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
        running_aggs = {"lifetime": (hll_union_agg, "sketch")}
        return with_running_aggregates(
            windows, running_aggs, "window_end", HOUR
        ).select(
            "window_end",
            hll_sketch_estimate("sketch").alias("window_estimate"),
            hll_sketch_estimate("lifetime").alias("lifetime_estimate"),
        )


class HeavyHitterWords(StreamJob):
    """Use a frequent-items sketch to find words that make up at least `share` of an hour's total.

    The result includes every such word, and none with less than half that share. The count error
    is less than a quarter of `share` times the hour's total word count.
    """

    def __init__(
        self,
        lines: DataFrame,
        folders: Folders,
        share: float = 0.002,
        max_lateness: int | None = None,
    ):
        super().__init__(lines.sparkSession, folders)
        self._pin(share=share)
        self._listed_share = 0.75 * share
        # The error of a sketch that tracks n items is less than 3 / n of its total count.
        self._tracked = round(16 / share)
        self._most_listed = round(2 / share)
        sketch = expr(f"approx_top_k_accumulate(word, {self._tracked})").alias("sketch")
        words = line_words(lines).withColumn("salt", salt())
        partials = period_totals(
            words, HOUR, ["salt"], [sketch, count("*").alias("n_words")], max_lateness
        )
        keep_latest = merge_by(
            ["period_start", "salt"], lambda name: max_by(name, "n_words")
        )
        self.parts = self._table(
            "sketches", partials.schema, keep_latest, order="period_start"
        )
        self._on_each_batch("sketches", partials, self.parts.upsert)

    def result(self) -> DataFrame:
        """Return each hour's heavy hitters with estimated counts and the exact hourly total."""
        hourly = self.parts.read().groupBy(col("period_start").alias("hour_start"))
        hourly = hourly.agg(
            expr(f"approx_top_k_combine(sketch, {self._tracked})").alias("sketch"),
            F.sum("n_words").alias("total_words"),
        )
        top_items = expr(f"approx_top_k_estimate(sketch, {self._most_listed})")
        item_cols = inline(top_items).alias("word", "count_estimate")
        words = hourly.select("hour_start", item_cols, "total_words")
        return words.where(
            col("count_estimate") >= self._listed_share * col("total_words")
        )


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines and estimate per-window and cumulative distinct hashtag counts."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return (
        DistinctHashtagSketches(lines, Folders.fresh(spark, "sketches"))
        .catch_up()
        .result()
    )


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored lines and return each hour's heavy-hitter words."""
    lines = SOCKET_LINES.replay(spark, data_dir)
    return (
        HeavyHitterWords(lines, Folders.fresh(spark, "heavy-words")).catch_up().result()
    )
