"""Top-k hashtag rankings from stored posts and socket lines, and rank changes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    translate,
    when,
)

from tagtide.functions import geo, layout, text
from tagtide.functions.clock import HOUR, TREND_WINDOWS, Windowing, period_start
from tagtide.operators.counts import (
    OCCURRENCES,
    pane_counts,
    window_counts,
    window_totals,
)
from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.distinct import max_registers, register_estimates
from tagtide.operators.episodes import with_run_id
from tagtide.operators.ranking import TOP, top_k, top_k_for_long_windows
from tagtide.operators.selection import any_of
from tagtide.operators.tokens import explode_line_hashtags, explode_post_hashtags
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import POSTS, SOCKET_LINES

LAST_HOUR = Windowing(size=HOUR, slide=TREND_WINDOWS.slide)


def sliding_hashtag_counts(
    spark: SparkSession, data_dir: str, windowing: Windowing = TREND_WINDOWS
) -> DataFrame:
    """Every hashtag's count in every sliding window of the stored posts."""
    return window_counts(
        explode_post_hashtags(POSTS.read(spark, data_dir)), "hashtag", windowing
    )


def top_hashtags(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """The most frequent hashtags in every sliding window of the stored posts."""
    return top_k(
        sliding_hashtag_counts(spark, data_dir, windowing), ["window_end"], "hashtag", k
    )


def long_window_top_hashtags(
    spark: SparkSession, data_dir: str, windowing: Windowing = LAST_HOUR, k: int = TOP
) -> DataFrame:
    """Return the exact top `k` socket-line hashtags (default: 1-hour window, 10-second slide)."""
    panes = pane_counts(
        explode_line_hashtags(SOCKET_LINES.read(spark, data_dir)), "hashtag", windowing
    )
    return top_k_for_long_windows(panes, "hashtag", windowing, k)


def normalized_top_hashtags(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """Return the top `k` hashtags per window after normalising case, punctuation and Unicode.

    `spellings` is the number of distinct case variants of the hashtag in that window.
    """
    has_number_sign = any_of(col("text").contains(sign) for sign in text.NUMBER_SIGNS)
    text_with_ascii_signs = translate(
        "text", text.NUMBER_SIGNS, "#" * len(text.NUMBER_SIGNS)
    )
    # NFKC never composes across spaces, so only hashtag tokens need normalising; most are ASCII.
    spellings = (
        POSTS.read(spark, data_dir)
        .where(has_number_sign)
        .select("ts", explode(text.hashtags(text_with_ascii_signs)).alias("word"))
        .select(
            "ts",
            explode(text.extract_strict_hashtags(text.normalize_nfkc("word"))).alias(
                "spelling"
            ),
        )
    )
    counts = (
        window_counts(spellings, "spelling", windowing)
        .groupBy("window_end", text.lower_case("spelling").alias("hashtag"))
        .agg(
            F.sum("spelling_count").alias("hashtag_count"),
            count("*").alias("spellings"),
        )
    )
    return top_k(counts, ["window_end"], "hashtag", k)


def top_hashtags_by_area(
    spark: SparkSession, data_dir: str, degrees: int = 10, k: int = TOP
) -> DataFrame:
    """Return the top `k` hashtags per hour and geographic grid cell, from deduplicated posts."""
    geotagged_hashtags = when(geo.inside(geo.WORLD), text.hashtags("text")).alias(
        "hashtags"
    )
    posts = first_deliveries(
        POSTS.read(spark, data_dir), "lon", "lat", "ts", geotagged_hashtags
    )
    hashtags = posts.select(
        geo.cell_west("lon", degrees).alias("cell_west"),
        geo.cell_south("lat", degrees).alias("cell_south"),
        period_start("ts", HOUR).alias("hour_start"),
        explode("hashtags").alias("hashtag"),
    )
    counts = hashtags.groupBy(*hashtags.columns).agg(count("*").alias("hashtag_count"))
    return top_k(counts, ["cell_west", "cell_south", "hour_start"], "hashtag", k)


def top_hashtags_by_authors(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """Rank hashtags per window by distinct authors, so a single account cannot create a trend."""
    hashtags = explode_post_hashtags(
        POSTS.read(spark, data_dir).where(col("user_id").isNotNull())
    )
    counts = (
        window_totals(
            hashtags, ["hashtag", "user_id"], {"uses": OCCURRENCES}, windowing
        )
        .groupBy("window_end", "hashtag")
        .agg(
            count("*").alias("n_authors"),
            F.sum("uses").alias("hashtag_count"),
            F.max("uses").alias("top_author_count"),
        )
    )
    return top_k(counts, ["window_end"], "hashtag", k, by="n_authors")


def rank_changes(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """Classify top-k rank changes since the previous window as new, out, up, down or same."""
    ranked = top_k(
        _count_line_hashtags(spark, data_dir, windowing), ["window_end"], "hashtag", k
    )
    offset = col("age")
    rank = col("rank")
    previous_rank = col("previous_rank")
    ranks = (
        ranked.withColumn("age", explode(array(lit(0), lit(windowing.slide))))
        .groupBy((col("window_end") + offset).alias("window_end"), "hashtag")
        .agg(
            F.min(when(offset == 0, rank)).alias("rank"),
            F.min(when(offset > 0, rank)).alias("previous_rank"),
        )
    )
    movement = (
        when(previous_rank.isNull(), "new")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return ranks.withColumn("movement", movement)


def top_ten_streaks(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """Return each hashtag's runs of consecutive top-k windows, with best rank and peak count."""
    ranked = top_k(
        _count_line_hashtags(spark, data_dir, windowing), ["window_end"], "hashtag", k
    )
    streaks = with_run_id(ranked, windowing.slide).groupBy("hashtag", "run")
    return streaks.agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        count("*").alias("n_windows"),
        F.min("rank").alias("best_rank"),
        F.max("hashtag_count").alias("peak_count"),
    ).drop("run")


def trend_report_text(
    spark: SparkSession,
    data_dir: str,
    windowing: Windowing = TREND_WINDOWS,
    k: int = TOP,
) -> DataFrame:
    """Render report lines per window: banner, title, top hashtags and distinct-count estimates."""
    counts = materialize(
        _count_line_hashtags(spark, data_dir, windowing), "hashtag-counts"
    )
    ranked_lists = (
        top_k(counts, ["window_end"], "hashtag", k)
        .groupBy("window_end")
        .agg(layout.ranked_list("hashtag", "hashtag_count").alias("top"))
    )
    estimates = register_estimates(max_registers(counts, ["window_end"], "hashtag"))
    report = concat(
        layout.format_heading("window_end", "hashtag", k),
        layout.entries("top"),
        layout.format_estimates("lifetime_estimate", "window_estimate"),
    )
    return (
        ranked_lists.join(estimates, "window_end")
        .select("window_end", posexplode(report).alias("line_no", "report_line"))
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
    )


def _count_line_hashtags(
    spark: SparkSession, data_dir: str, windowing: Windowing
) -> DataFrame:
    return window_counts(
        explode_line_hashtags(SOCKET_LINES.read(spark, data_dir)), "hashtag", windowing
    )
