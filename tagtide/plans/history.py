"""Hashtag metrics over time: totals, bursts, time-decayed scores and lifecycles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

from tagtide.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    TOPIC_BATCHES,
    TREND_WINDOWS,
    Windowing,
    micros_between,
    period_start,
    periods,
)
from tagtide.operators.counts import (
    running_counts,
    explode_panes_to_windows,
    window_counts,
)
from tagtide.operators.deliveries import first_delivery_hashtags
from tagtide.operators.tokens import explode_line_hashtags, explode_post_hashtags
from tagtide.sources.tables import POSTS, SOCKET_LINES

ROLLUP_GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def running_hashtag_totals(
    spark: SparkSession, data_dir: str, batches: Windowing = TOPIC_BATCHES
) -> DataFrame:
    """Return each hashtag's cumulative count after every batch in which it occurs."""
    totals = running_counts(
        explode_line_hashtags(SOCKET_LINES.read(spark, data_dir)), "hashtag", batches
    )
    return totals.withColumnsRenamed(
        {"pane_end": "batch_end", "pane_count": "batch_count"}
    )


def hashtag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct posts per hashtag by minute, hour, day and overall."""
    occurrences = (
        explode_post_hashtags(POSTS.read(spark, data_dir))
        .groupBy("post_id", "hashtag", period_start("ts", MINUTE).alias("minute"))
        .count()
    )
    # Count a post only in its first minute of each period. Tracking its previous minute makes
    # the distinct counts additive, so rows can be pre-aggregated before exploding to each grain.
    prev_minute = lag("minute").over(
        Window.partitionBy("post_id", "hashtag").orderBy("minute")
    )
    minute_counts = (
        occurrences.withColumn("earlier", prev_minute)
        .groupBy("hashtag", "minute", "earlier")
        .agg(F.sum("count").alias("uses"), count("*").alias("posts"))
    )
    already_counted = col("earlier").isNotNull() & (
        (col("grain") == "all") | (col("earlier") >= col("period_start"))
    )
    return (
        minute_counts.select("*", inline(periods("minute", ROLLUP_GRAINS)))
        .groupBy("grain", "period_start", "hashtag")
        .agg(
            F.sum("uses").alias("hashtag_count"),
            F.sum(when(~already_counted, col("posts"))).alias("post_count"),
        )
    )


def hashtag_bursts(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    baseline_windows: int = 10,
    min_count: int = 3,
    min_growth: int = 5,
) -> DataFrame:
    """Detect hashtags whose count in a window spikes above their recent baseline rate.

    The baseline is the `baseline_windows` window lengths that end where the window starts.
    """
    hashtags = first_delivery_hashtags(POSTS.read(spark, data_dir), "ts")
    # Windows spaced by multiples of the window size cover the baseline without overlap.
    baseline_frame = (
        Window.partitionBy("hashtag", pmod("window_end", lit(windowing.size)))
        .orderBy("window_end")
        .rangeBetween(-baseline_windows * windowing.size, -windowing.size)
    )
    projected = col("hashtag_count") * baseline_windows
    expected = col("baseline_count") + 1
    return (
        window_counts(hashtags, "hashtag", windowing)
        .withColumn(
            "baseline_count", zeroifnull(F.sum("hashtag_count").over(baseline_frame))
        )
        .where(
            (col("hashtag_count") >= min_count) & (projected >= expected * min_growth)
        )
        .withColumn("growth", projected / expected)
    )


def decayed_hashtag_scores(
    spark: SparkSession, data_dir: str, half_life: int = 300
) -> DataFrame:
    """Score hashtags as of the latest line, using exponential decay with `half_life` in seconds."""
    lines = SOCKET_LINES.read(spark, data_dir)
    latest_ts = lines.agg(F.max("ts")).scalar()
    half_lives = micros_between("ts", latest_ts) / (half_life * MICROS_PER_SECOND)
    return (
        explode_line_hashtags(lines)
        .withColumn("weight", F.pow(0.5, half_lives))
        .groupBy("hashtag")
        .agg(
            F.sum("weight").alias("score"),
            count("*").alias("hashtag_count"),
            F.max("ts").alias("last_seen"),
        )
    )


def hashtag_lifecycle(
    spark: SparkSession, data_dir: str, windowing: Windowing = TREND_WINDOWS
) -> DataFrame:
    """Summarize each hashtag's lifecycle: its first post, peak window and last occurrence."""
    panes = (
        first_delivery_hashtags(POSTS.read(spark, data_dir), "ts")
        .groupBy("hashtag", windowing.pane_end("ts").alias("pane_end"))
        .agg(
            count("*").alias("uses"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.min(struct("ts", "post_id")).post_id.alias("first_post_id"),
        )
    )
    # Panes are disjoint, so timestamps need no tie-breaker and hash aggregation can avoid a sort.
    lifecycle_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("first_post_id", "first_seen").alias("first_post_id"),
    ]
    windows = (
        explode_panes_to_windows(panes.repartition("hashtag"), windowing)
        .groupBy("hashtag", "window_end")
        .agg(F.sum("uses").alias("uses"), *lifecycle_aggs)
        .withColumn(
            "is_peak", col("uses") == F.max("uses").over(Window.partitionBy("hashtag"))
        )
    )
    return windows.groupBy("hashtag").agg(
        (F.sum("uses") / windowing.panes).cast("bigint").alias("hashtag_count"),
        *lifecycle_aggs,
        count("*").alias("active_windows"),
        F.max("uses").alias("peak_count"),
        F.min(when(col("is_peak"), col("window_end"))).alias("peak_window_end"),
    )
