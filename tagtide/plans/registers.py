"""Single-register estimates of hashtag cardinality, and audits of their accuracy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    row_number,
    when,
)

from tagtide.functions import text
from tagtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    TREND_WINDOWS,
    Windowing,
    period_start,
    periods,
)
from tagtide.functions.registers import HASH_BITS, estimate, hash32, register
from tagtide.operators.counts import explode_panes_to_windows, window_counts
from tagtide.operators.distinct import max_registers, register_estimates
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.tokens import explode_line_hashtags, explode_post_hashtags
from tagtide.sources.scratch import materialize, new_scratch_path, write_and_reload
from tagtide.sources.tables import POSTS, SOCKET_LINES

SLOT = TREND_WINDOWS.slide
ROLLUP_GRAINS = {"slot": SLOT, "minute": MINUTE, "hour": HOUR}
ALL_LANGUAGES = "*"


def distinct_hashtag_estimates(
    spark: SparkSession, data_dir: str, windowing: Windowing = TREND_WINDOWS
) -> DataFrame:
    """Estimate per-window and cumulative distinct hashtag counts for the stored posts.

    Hashtags are never shuffled: each task emits one small integer per pane.
    """
    hashtags = explode_post_hashtags(POSTS.read(spark, data_dir))
    panes = max_registers(
        hashtags, [windowing.pane_end("ts").alias("pane_end")], "hashtag"
    )
    windows = explode_panes_to_windows(panes, windowing).groupBy("window_end")
    return register_estimates(
        materialize(windows.agg(F.max("register").alias("register")), "max")
    )


def register_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one register per language and 10-second slot, then roll up to coarser time grains."""
    group_keys = [
        text.language_or_unknown("lang").alias("lang"),
        period_start("ts", SLOT).alias("slot_start"),
    ]
    slots = max_registers(
        explode_post_hashtags(POSTS.read(spark, data_dir)), group_keys, "hashtag"
    )
    return merge_slot_registers(
        write_and_reload(slots, output or new_scratch_path(spark, "slot-registers"))
    )


def merge_slot_registers(slots: DataFrame) -> DataFrame:
    """Estimate cardinality at each grain, per language and overall, using only stored registers."""
    lang = when(col("all_langs"), ALL_LANGUAGES).otherwise(col("lang")).alias("lang")
    return (
        slots.select("*", inline(periods("slot_start", ROLLUP_GRAINS)))
        .withColumn("all_langs", explode(lit([False, True])))
        .groupBy("grain", "period_start", "all_langs", lang)
        .agg(F.max("register").alias("register"))
        .withColumn("estimate", estimate("register"))
    )


def register_error_audit(
    spark: SparkSession, data_dir: str, windowing: Windowing = TREND_WINDOWS
) -> DataFrame:
    """Compare estimated and exact distinct hashtag counts, per window and cumulatively."""
    hashtags = explode_line_hashtags(SOCKET_LINES.read(spark, data_dir))
    is_new = row_number().over(Window.partitionBy("hashtag").orderBy("window_end")) == 1
    windows = (
        window_counts(hashtags, "hashtag", windowing)
        .withColumns({"is_new": is_new, "register": register("hashtag")})
        .groupBy("window_end")
        .agg(
            count("*").alias("window_exact"),
            count_if("is_new").alias("newcomers"),
            estimate(F.max("register")).alias("window_estimate"),
        )
    )
    cumulative_aggs = {
        "lifetime_exact": (F.sum, "newcomers"),
        "lifetime_estimate": (F.max, "window_estimate"),
    }
    return with_running_aggregates(
        materialize(windows, "windows"), cumulative_aggs, "window_end", DAY
    ).select(
        "window_end",
        "window_exact",
        "window_estimate",
        (col("window_estimate") / col("window_exact")).alias("window_ratio"),
        "lifetime_exact",
        "lifetime_estimate",
        (col("lifetime_estimate") / col("lifetime_exact")).alias("lifetime_ratio"),
    )


def trailing_zero_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected distinct hashtag counts per register value, with an example."""
    hashtags = (
        explode_post_hashtags(POSTS.read(spark, data_dir)).select("hashtag").distinct()
    )
    register_values = spark.range(HASH_BITS + 1, numPartitions=1).toDF("register")
    histogram = (
        hashtags.withColumn("register", register("hashtag"))
        .unionByName(register_values, allowMissingColumns=True)
        .groupBy("register")
        .agg(count("hashtag").alias("n_hashtags"), F.min("hashtag").alias("example"))
    )
    total_hashtags = F.sum("n_hashtags").over(Window.partitionBy())
    inverse_probability = estimate(least(col("register") + 1, lit(HASH_BITS)))
    return histogram.select(
        "register",
        "n_hashtags",
        (total_hashtags / inverse_probability).alias("expected"),
        "example",
        hash32("example").alias("example_hash"),
    )
