"""Measure the impact of dropping late data, to help choose a streaming job's grace period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    unix_seconds,
    when,
)

from tagtide.functions import layout
from tagtide.functions.clock import TREND_WINDOWS, Windowing
from tagtide.operators.counts import explode_panes_to_windows
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.tokens import explode_post_hashtags
from tagtide.sources.tables import POSTS

# Sentinel grace period long enough to include every post, which yields the final rankings.
_NEVER_CLOSED = 1 << 62


def grace_period_losses(
    spark: SparkSession,
    data_dir: str,
    grace_periods: Sequence[int] = (0, 10, 60, 600),
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """Compare the top hashtags at window close with the final ones, per grace period in seconds.

    Out of `n_windows`, `n_changed_lists` have a different ranking and `n_changed_leaders` have a
    different top hashtag. `n_missed_entries` counts the final entries absent at window close.
    """
    pane_end = windowing.pane_end("ts")
    grace = col("grace_seconds")
    # Posts that arrive within their own pane are never late, so aggregate them into one row.
    arrival = greatest(unix_seconds("received_at"), pane_end - 1)
    panes = (
        explode_post_hashtags(POSTS.read(spark, data_dir))
        .groupBy("hashtag", pane_end.alias("pane_end"), arrival.alias("arrival"))
        .count()
    )
    cutoffs = [*dict.fromkeys(grace_periods), _NEVER_CLOSED]
    delay = col("arrival") - col("window_end")
    on_time_counts = array(
        *(F.sum(when(delay < cutoff, col("count"))) for cutoff in cutoffs)
    )
    counts = (
        explode_panes_to_windows(panes, windowing)
        .groupBy("window_end", "hashtag")
        .agg(map_from_arrays(lit(cutoffs), on_time_counts).alias("counts"))
        .select(
            "window_end", "hashtag", explode("counts").alias("grace_seconds", "uses")
        )
        .where(col("uses").isNotNull())
    )
    rankings = (
        top_k(counts, ["window_end", "grace_seconds"], "hashtag", k, by="uses")
        .groupBy("window_end", grace)
        .agg(layout.ranked_list("hashtag", "uses").token.alias("top"))
        .groupBy("window_end")
        .agg(map_from_entries(collect_list(struct(grace, "top"))).alias("lists"))
        .withColumn("grace_seconds", explode(lit(cutoffs)))
        .where(grace != _NEVER_CLOSED)
    )
    final = col("lists")[_NEVER_CLOSED]
    early = coalesce(col("lists")[grace], array())
    return rankings.groupBy(grace).agg(
        count("*").alias("n_windows"),
        count_if(early != final).alias("n_changed_lists"),
        count_if(F.slice(early, 1, 1) != F.slice(final, 1, 1)).alias(
            "n_changed_leaders"
        ),
        F.sum(size(array_except(final, early))).alias("n_missed_entries"),
    )
