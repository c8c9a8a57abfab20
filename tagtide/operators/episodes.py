"""Hashtag activity intervals: sessions, runs of consecutive windows, and alerts.

A hashtag's rows are aggregated to one per time bucket before they are sorted. This limits skew:
a very popular hashtag costs no more than any other that appears in every bucket.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tagtide.functions import meets_min_ratio
from tagtide.functions.clock import MICROS_PER_SECOND, micros_between, period_start


def build_partial_sessions(hashtags: DataFrame, silence: int) -> DataFrame:
    """Aggregate occurrences into one partial session per hashtag and `silence`-second bucket."""
    buckets = hashtags.groupBy("hashtag", period_start("ts", silence).alias("slot"))
    return buckets.agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count("*").alias("hashtag_count"),
    ).drop("slot")


def merge_spells(spells: DataFrame, silence: int) -> DataFrame:
    """Merge a hashtag's sessions that overlap or are at most `silence` seconds apart."""
    hashtag_window = Window.partitionBy("hashtag").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        hashtag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        micros_between(previous_end, "first_seen") > silence * MICROS_PER_SECOND
    )
    return (
        spells.withColumn("after_silence", is_new_session)
        .withColumn("spell", count_if("after_silence").over(hashtag_window))
        .groupBy("hashtag", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("hashtag_count").alias("hashtag_count"),
        )
        .drop("spell")
    )


def with_run_id(windows: DataFrame, slide: int) -> DataFrame:
    """Add a `run` ID shared by a hashtag's rows in consecutive windows (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("hashtag").orderBy("window_end")
    )
    return windows.withColumn(
        "run", col("window_end") - row_number.cast("bigint") * slide
    )


@dataclass(frozen=True)
class AlertRule:
    """An alert opens when a hashtag reaches `open_share` of a window and `min_count` occurrences.

    It stays open while the share is at least `hold_share`. This hysteresis prevents flapping.
    """

    open_share: Fraction = Fraction(5, 100)
    hold_share: Fraction = Fraction(2, 100)
    min_count: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.hold_share <= self.open_share:
            raise ValueError("hold_share must be positive and at most open_share")

    @property
    def most_holders(self) -> int:
        """The maximum number of hashtags that can reach `hold_share` in the same window."""
        return int(1 / self.hold_share)

    def holders(self, shares: DataFrame) -> DataFrame:
        """Return the rows whose `hashtag_count` is at least `hold_share` of their `window_total`.

        `opened_at` is the `window_end` if the row also meets the opening thresholds, else null.
        """
        count = col("hashtag_count")
        total = col("window_total")
        opens_alert = meets_min_ratio(count, total, self.open_share) & (
            count >= self.min_count
        )
        opened_at = when(opens_alert, col("window_end")).alias("opened_at")
        candidates = shares.where(meets_min_ratio(count, total, self.hold_share))
        return candidates.select("window_end", "hashtag", "hashtag_count", opened_at)


def alerting_windows(candidates: DataFrame, slide: int) -> DataFrame:
    """Filter `AlertRule.holders` to the windows within an alert, with that alert's `opened_at`."""
    run_window = Window.partitionBy("hashtag", "run").orderBy("window_end")
    return (
        with_run_id(candidates, slide)
        .withColumn("opened_at", F.min("opened_at").over(run_window))
        .where(col("opened_at").isNotNull())
        .drop("run")
    )


def alerts(alert_windows: DataFrame, slide: int) -> DataFrame:
    """Aggregate `alerting_windows` to one row per alert, closed one slide after its last window."""
    return alert_windows.groupBy("hashtag", "opened_at").agg(
        (F.max("window_end") + slide).alias("closed_at"),
        F.max("hashtag_count").alias("peak_count"),
    )
