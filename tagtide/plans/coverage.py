"""Select a small watch list of hashtags to maximize post coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    col,
    explode,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tagtide.functions import text
from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.skew import lookup_join
from tagtide.sources.scratch import materialize, materialize_counted
from tagtide.sources.tables import POSTS

_PICKS = "ARRAY<STRUCT<hashtag: STRING, post_count: BIGINT, new_posts: BIGINT>>"


def watch_list_by_coverage(
    spark: SparkSession, data_dir: str, n_picks: int = 20
) -> DataFrame:
    """Build a hashtag watch list per language using the greedy maximum coverage algorithm.

    Posts are pre-aggregated by hashtag set. Each iteration picks, for every language, the hashtag
    that occurs in the most uncovered posts. `covered_share` is relative to posts with hashtags.
    """
    hashtags = sort_array(array_distinct(text.hashtags("text"))).alias("hashtags")
    lang = text.language_or_unknown("lang").alias("lang")
    posts = first_deliveries(POSTS.read(spark, data_dir), lang, hashtags)
    hashtag_sets = posts.where(size("hashtags") > 0).groupBy("lang", "hashtags").count()
    hashtag_sets = materialize(hashtag_sets, "hashtag-sets")
    watch_lists = hashtag_sets.groupBy("lang").agg(
        F.sum("count").alias("tagged_posts"), array().cast(_PICKS).alias("picks")
    )
    for pick_no in range(1, n_picks + 1):
        watch_lists, n_extended = materialize_counted(
            _with_next_pick(watch_lists, hashtag_sets),
            "watch-lists",
            size("picks") == pick_no,
        )
        if not n_extended:
            break

    picks = watch_lists.select(
        "lang", "tagged_posts", posexplode("picks").alias("place", "pick")
    )
    covered_posts = F.sum("pick.new_posts").over(
        Window.partitionBy("lang").orderBy("place")
    )
    return picks.select(
        "lang",
        (col("place") + 1).cast("bigint").alias("pick_no"),
        "pick.*",
        (covered_posts / col("tagged_posts")).alias("covered_share"),
    )


def _with_next_pick(watch_lists: DataFrame, hashtag_sets: DataFrame) -> DataFrame:
    uncovered_count = when(~arrays_overlap("hashtags", "picks.hashtag"), col("count"))
    pick = struct("hashtag", "post_count", "new_posts")
    best_picks = (
        lookup_join(hashtag_sets, watch_lists, ["lang"])
        .withColumn("missed", uncovered_count)
        .select("lang", "count", "missed", explode("hashtags").alias("hashtag"))
        .groupBy("lang", "hashtag")
        .agg(F.sum("count").alias("post_count"), F.sum("missed").alias("new_posts"))
        .where(col("new_posts") > 0)
        .groupBy("lang")
        .agg(min_by(pick, struct(-col("new_posts"), "hashtag")).alias("pick"))
    )
    extended = array_compact(array_append("picks", col("pick")))
    return (
        watch_lists.join(best_picks, "lang", "left")
        .withColumn("picks", extended)
        .drop("pick")
    )
