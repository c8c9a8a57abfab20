"""Reports on raw words: space-delimited tokens with no normalization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from tagtide.functions import text
from tagtide.functions.clock import TREND_WINDOWS, Windowing
from tagtide.operators.counts import OCCURRENCES, Measure, window_counts, window_totals
from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.running import generate_series
from tagtide.operators.tokens import explode_line_hashtags, line_words, post_words
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import POSTS, SOCKET_LINES

# Hashtags that make up at least 0.5% of a window's words.
PROMINENT_HASHTAGS_SQL = """
    SELECT window_end, hashtag, hashtag_count, window_words
    FROM hashtags
    JOIN (SELECT window_end, sum(word_count) AS window_words FROM words GROUP BY window_end)
        USING (window_end)
    WHERE 200 * hashtag_count >= window_words
"""


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's tokens with their line number, position in the line and hashtag flag."""
    return (
        first_deliveries(POSTS.read(spark, data_dir), "text")
        .select("post_id", posexplode(text.lines("text")).alias("line_no", "line"))
        .select(
            "post_id",
            "line_no",
            posexplode(text.words("line")).alias("token_no", "token"),
        )
        .withColumns(
            {name: col(name).cast("bigint") + 1 for name in ("line_no", "token_no")}
        )
        .withColumn("is_hashtag", text.has_number_sign("token"))
    )


def sliding_word_counts(
    spark: SparkSession, data_dir: str, windowing: Windowing = TREND_WINDOWS
) -> DataFrame:
    """Every word's count in every sliding window of the stored posts."""
    return window_counts(post_words(POSTS.read(spark, data_dir)), "word", windowing)


def top_words(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """The most frequent words in every sliding window of the stored posts."""
    return top_k(
        sliding_word_counts(spark, data_dir, windowing), ["window_end"], "word", k
    )


def top_words_by_window_size(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (20, 30),
    slide: int = TREND_WINDOWS.slide,
    k: int = TOP,
) -> DataFrame:
    """Compute the top `k` words for several window sizes in a single pass over the lines.

    `in_both` flags words that rank in the top `k` for every size at that window end.
    """
    windowings_desc = [Windowing(size, slide) for size in sorted(sizes, reverse=True)]
    measures = {
        str(windowing.size): Measure(
            where=f"second >= {{window_end}} - {windowing.size}"
        )
        for windowing in windowings_desc
    }
    lines = SOCKET_LINES.read(spark, data_dir).withColumn("second", unix_seconds("ts"))
    counts = (
        window_totals(line_words(lines), ["word"], measures, windowings_desc[0])
        .unpivot(["window_end", "word"], list(measures), "window_seconds", "word_count")
        .withColumn("window_seconds", col("window_seconds").cast("bigint"))
        .where(col("word_count") > 0)
    )
    n_rankings = count("*").over(Window.partitionBy("window_end", "word"))
    ranked = top_k(counts, ["window_seconds", "window_end"], "word", k)
    return ranked.withColumn("in_both", n_rankings == len(measures))


def sql_over_counts(
    spark: SparkSession,
    data_dir: str,
    statement: str = PROMINENT_HASHTAGS_SQL,
    windowing: Windowing = TREND_WINDOWS,
) -> DataFrame:
    """Run an SQL statement over the window counts of the stored lines.

    The statement can query the temp views `words(window_end, word, word_count)` and
    `hashtags(window_end, hashtag, hashtag_count)`, which are replaced on each call.
    """
    lines = SOCKET_LINES.read(spark, data_dir)
    window_counts(line_words(lines), "word", windowing).createOrReplaceTempView("words")
    window_counts(
        explode_line_hashtags(lines), "hashtag", windowing
    ).createOrReplaceTempView("hashtags")
    return spark.sql(statement)


def window_traffic(
    spark: SparkSession, data_dir: str, windowing: Windowing = TREND_WINDOWS
) -> DataFrame:
    """Count lines, words and hashtags per window, zero-filling gaps between non-empty windows."""
    lines = SOCKET_LINES.read(spark, data_dir)
    hashtag_count = when(text.has_number_sign("word"), col("word_count"))
    word_stats = (
        window_counts(line_words(lines), "word", windowing)
        .groupBy("window_end")
        .agg(
            F.sum("word_count").alias("n_words"),
            F.sum(hashtag_count).alias("n_hashtags"),
            count("*").alias("distinct_words"),
            count(hashtag_count).alias("distinct_hashtags"),
        )
    )
    line_counts = materialize(
        window_totals(lines, [], {"n_lines": OCCURRENCES}, windowing), "lines"
    )
    combined = (
        generate_series(line_counts, "window_end", windowing.slide)
        .unionByName(line_counts, allowMissingColumns=True)
        .unionByName(word_stats, allowMissingColumns=True)
    )
    totals = (F.sum(zeroifnull(name)).alias(name) for name in combined.columns[1:])
    return combined.groupBy("window_end").agg(*totals)


def path_count_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between the transports that carry the posts.

    The line transport splits words at line breaks, UTF-8 messages do not, and ASCII messages also
    drop every post containing a non-ASCII character.
    """
    posts = POSTS.read(spark, data_dir).select(
        "text", text.unfolded("text").alias("unfolded")
    )
    # Single-line text is identical on the line and message transports, so tokenize it only once.
    is_single_line = col("unfolded") == col("text")
    message_variant = _text_variant_struct(
        col("text"), is_single_line, lit(True), text.is_ascii("text")
    )
    line_variant = _text_variant_struct(
        col("unfolded"), lit(True), lit(False), lit(False)
    )
    variants = posts.select(
        inline(array(message_variant, when(~is_single_line, line_variant)))
    )

    transports = ("line", "utf8", "ascii")
    count_cols = [f"{transport}_count" for transport in transports]
    return (
        line_words(variants, "text")
        .groupBy("word")
        .agg(
            *(
                count_if(transport).alias(name)
                for transport, name in zip(transports, count_cols)
            )
        )
        .where(least(*count_cols) != greatest(*count_cols))
    )


def _text_variant_struct(
    content: Column, on_line: Column, on_utf8: Column, on_ascii: Column
) -> Column:
    return struct(
        content.alias("text"),
        on_line.alias("line"),
        on_utf8.alias("utf8"),
        on_ascii.alias("ascii"),
    )
