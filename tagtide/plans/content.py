"""Reports on content words: lower-case tokens excluding stop words, hashtags, mentions and URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, when

from tagtide.functions import text
from tagtide.functions.clock import HOUR, MINUTE, period_start
from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.skew import lookup_join
from tagtide.operators.tokens import post_words, remove_stop_words
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import POSTS, STOP_WORDS


def content_words_by_language(
    spark: SparkSession, data_dir: str, k: int = TOP
) -> DataFrame:
    """Return the `k` most frequent content words per language and minute."""
    group_cols = ["lang", "minute_start"]
    posts = POSTS.read(spark, data_dir).withColumns(
        {
            "lang": text.language_or_unknown("lang"),
            "minute_start": period_start("ts", MINUTE),
        }
    )
    # Pre-aggregate raw tokens so each is normalized only once per language and minute.
    counts = (
        post_words(posts)
        .where(text.is_prose("word"))
        .groupBy(*group_cols, "word")
        .count()
        .withColumn("word", explode(text.extract_letter_runs("word")))
        .groupBy(*group_cols, text.lower_case("word").alias("word"))
        .agg(F.sum("count").alias("word_count"))
    )
    return top_k(
        remove_stop_words(counts, STOP_WORDS.read(spark, data_dir)),
        group_cols,
        "word",
        k,
    )


def trend_context_words(
    spark: SparkSession, data_dir: str, n_hashtags: int = TOP, n_words: int = 5
) -> DataFrame:
    """Return the top co-occurring content words, by post count, for each hour's top hashtags."""
    tagged_text = when(text.has_number_sign("text"), col("text")).alias("text")
    hour = period_start("ts", HOUR).alias("hour_start")
    tagged_posts = (
        first_deliveries(POSTS.read(spark, data_dir), hour, "lang", tagged_text)
        .where(col("text").isNotNull())
        .select(
            "hour_start",
            text.language_or_unknown("lang").alias("lang"),
            "text",
            array_distinct(text.hashtags("text")).alias("hashtag"),
        )
    )
    hashtags = materialize(tagged_posts, "tagged-posts").withColumn(
        "hashtag", explode("hashtag")
    )

    trend_keys = ["hour_start", "hashtag"]
    top_hashtags = top_k(
        hashtags.groupBy(*trend_keys).count(),
        ["hour_start"],
        "hashtag",
        n_hashtags,
        "count",
    )
    counts_by_language = (
        lookup_join(
            hashtags,
            materialize(top_hashtags.select(*trend_keys), "leaders"),
            trend_keys,
        )
        .withColumn("word", explode(text.extract_distinct_words("text")))
        .groupBy(*trend_keys, "lang", "word")
        .count()
    )
    counts = (
        remove_stop_words(counts_by_language, STOP_WORDS.read(spark, data_dir))
        .groupBy(*trend_keys, "word")
        .agg(F.sum("count").alias("post_count"))
    )
    top_words = top_k(counts, trend_keys, "word", n_words, by="post_count")
    return top_words.withColumnRenamed("rank", "word_rank")
