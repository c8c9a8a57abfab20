"""Approximate aggregations using sketches whose size does not grow with the data.

Every input task builds a sketch for each hot key. Where sketches are large and keys few, they are
pre-aggregated by `salt` so that no single task has to merge them all.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    posexplode,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tagtide.functions import text
from tagtide.functions.clock import HOUR, MINUTE, micros_between, period_start
from tagtide.operators.count_min import CountMinConfig
from tagtide.operators.distinct import hll_sketch
from tagtide.operators.ranking import overall_top_k
from tagtide.operators.skew import salt
from tagtide.operators.tokens import explode_post_hashtags
from tagtide.sources.scratch import materialize, new_scratch_path, write_and_reload
from tagtide.sources.tables import FEED_SELECTIONS, POSTS

# Theta sketches of 2**12 entries: at most 32 kB each, and a standard error of 1.6%.
THETA_PRECISION = 12

DELAY_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
# With KLL sketches of this size, 99% of quantiles have a rank error below 0.04%.
KLL_SIZE = 8192


def approx_distinct_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch per language and hour, and estimate vocabulary size and growth."""
    words = POSTS.read(spark, data_dir).select(
        text.language_or_unknown("lang").alias("lang"),
        period_start("ts", HOUR).alias("hour_start"),
        salt().alias("salt"),
        posexplode(text.framed_words("text")).alias("place", "word"),
    )
    # Every text has a word at position 0, so counting those gives the input row count.
    # Hash the words first because the sketch ignores empty strings.
    sketches = (
        words.groupBy("lang", "hour_start", "salt")
        .agg(
            count_if(col("place") == 0).alias("n_rows"),
            hll_sketch(xxhash64("word")).alias("sketch"),
        )
        .groupBy("lang", "hour_start")
        .agg(F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch"))
    )
    return vocabulary_growth(
        write_and_reload(
            sketches, output or new_scratch_path(spark, "vocabulary-sketches")
        )
    )


def vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate hourly and cumulative distinct word counts using only the stored sketches."""
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("lang").orderBy("hour_start")
    )
    return sketches.select(
        "lang",
        "hour_start",
        "n_rows",
        hll_sketch_estimate("sketch").alias("hour_estimate"),
        hll_sketch_estimate(running_sketch).alias("running_estimate"),
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's exact count and estimated number of distinct users."""
    hashtags = explode_post_hashtags(POSTS.read(spark, data_dir))
    partials = hashtags.withColumn("salt", salt()).groupBy("hashtag", "salt")
    partials = partials.agg(
        count("*").alias("uses"), hll_sketch("user_id").alias("sketch")
    )
    return partials.groupBy("hashtag").agg(
        F.sum("uses").alias("hashtag_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reach_estimate"),
    )


def approx_hashtag_counts(
    spark: SparkSession,
    data_dir: str,
    sketch: CountMinConfig = CountMinConfig(),
    output: str | None = None,
) -> DataFrame:
    """Write a count-min sketch of all hashtags, then estimate the counts of the tracked ones.

    The sketch may slightly overcount but never undercounts.
    """
    summary = sketch.summarize(
        explode_post_hashtags(POSTS.read(spark, data_dir)), "hashtag"
    )
    counters = write_and_reload(
        summary, output or new_scratch_path(spark, "hashtag-counters")
    )
    terms = FEED_SELECTIONS.read(spark, data_dir).select(
        explode("terms").alias("hashtag")
    )
    estimates = sketch.estimate(
        counters, terms.where(text.has_number_sign("hashtag")), "hashtag"
    )
    return estimates.withColumn("total_hashtags", sketch.total(counters))


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of the top `k` hashtags."""
    hashtags = explode_post_hashtags(POSTS.read(spark, data_dir))
    top_hashtags = sorted(overall_top_k(hashtags, "hashtag", k))
    audiences = (
        hashtags.where(col("hashtag").isin(top_hashtags))
        .withColumn("salt", salt())
        .groupBy("hashtag", "salt")
        .agg(theta_sketch_agg("user_id", THETA_PRECISION).alias("sketch"))
        .groupBy("hashtag")
        .agg(theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
        .withColumn("place", array_position(lit(top_hashtags), col("hashtag")))
    )
    audiences = materialize(audiences, "audiences")

    preceding_positions = sequence(lit(0), col("place") - 1)
    pairs = (
        audiences.toDF("hashtag_b", "b", "place")
        .withColumn("place", explode(preceding_positions))
        .join(audiences.toDF("hashtag_a", "a", "place"), "place")
    )
    union_estimate = theta_sketch_estimate(theta_union("a", "b", THETA_PRECISION))
    intersection_estimate = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "hashtag_a",
        "hashtag_b",
        least(intersection_estimate, union_estimate).alias("shared_estimate"),
        union_estimate.alias("union_estimate"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate post delay quantiles per arrival minute, to help choose the allowed lateness."""
    delay = micros_between("ts", "received_at")
    minute = period_start("received_at", MINUTE).alias("minute_start")
    delays = POSTS.read(spark, data_dir).select(
        minute, salt().alias("salt"), delay.alias("delay")
    )
    partials = delays.groupBy("minute_start", "salt").agg(
        count("*").alias("n_rows"),
        kll_sketch_agg_bigint("delay", KLL_SIZE).alias("sketch"),
        F.max("delay").alias("max_micros"),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", KLL_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        merged_sketch, lit([*DELAY_QUANTILES.values()])
    )
    return partials.groupBy("minute_start").agg(
        F.sum("n_rows").alias("n_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        F.max("max_micros").alias("max_micros"),
    )
