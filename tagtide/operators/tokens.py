"""Tokenize text into one row per word or hashtag, on batch or streaming DataFrames.

A *line* is tokenized as is. The `text` of a post is first split into lines, so line breaks also
act as word delimiters. All other columns are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tagtide.functions import text


def line_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Explode each line or message into one row per `word`."""
    return lines.withColumn("word", explode(text.words(column))).drop(column)


def post_words(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per `word`."""
    return posts.withColumn("word", explode(text.framed_words("text"))).drop("text")


def explode_line_hashtags(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per `hashtag`. Lines without hashtags are not tokenized."""
    words = line_words(lines.where(text.has_number_sign("line")))
    return words.where(text.has_number_sign("word")).withColumnRenamed(
        "word", "hashtag"
    )


def explode_post_hashtags(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per `hashtag`."""
    tagged_posts = posts.where(text.has_number_sign("text"))
    return tagged_posts.withColumn("hashtag", explode(text.hashtags("text"))).drop(
        "text"
    )


def remove_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose lower-case `word` is a stop word of their `lang`."""
    normalized_stop_words = stop_words.select(
        "lang", text.lower_case("word").alias("word")
    )
    return words.join(normalized_stop_words, ["lang", "word"], "left_anti")
