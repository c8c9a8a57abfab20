"""Filter and route stored posts by feed selection: language, plus keyword or bounding box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tagtide.functions import text
from tagtide.operators.ranking import first_k
from tagtide.operators.routing import match_selections
from tagtide.operators.selection import DEFAULT_SELECTION, Selection
from tagtide.sources.scratch import new_scratch_path, write_and_reload
from tagtide.sources.tables import FEED_SELECTIONS, POSTS


def select_posts(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return all deliveries matching `selection`, with `by_keyword` and `by_box` match flags."""
    selected = POSTS.read(spark, data_dir).where(selection.matches())
    return selected.select(
        "post_id",
        "received_at",
        "text",
        coalesce(selection.by_keyword(), lit(False)).alias("by_keyword"),
        coalesce(selection.by_box(), lit(False)).alias("by_box"),
    )


def selection_funnel(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count the deliveries that pass the keyword, bounding-box and ASCII filters, per language."""
    match_flags = POSTS.read(spark, data_dir).select(
        text.language_or_unknown("lang").alias("lang"),
        selection.by_keyword().alias("keyword"),
        selection.by_box().alias("box"),
        text.is_ascii("text").alias("is_ascii"),
    )
    has_keyword = col("keyword")
    in_box = col("box")
    is_ascii = col("is_ascii")
    predicates = {
        "n_keyword": has_keyword,
        "n_box": in_box,
        "n_either": has_keyword | in_box,
        "n_both": has_keyword & in_box,
        "n_ascii": is_ascii,
        "n_either_ascii": (has_keyword | in_box) & is_ascii,
    }
    match_counts = (
        count_if(predicate).alias(name) for name, predicate in predicates.items()
    )
    return match_flags.groupBy("lang").agg(count("*").alias("n_rows"), *match_counts)


def route_posts_to_selections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each post once to the output partition of every feed selection it matches.

    Keeps the earliest matching delivery. Returns the (`selection_id`, `post_id`) pairs written.
    """
    posts = POSTS.read(spark, data_dir)
    selections = FEED_SELECTIONS.read(spark, data_dir)
    dedup_keys = ["selection_id", "post_id"]
    routed = first_k(
        match_selections(posts, selections), dedup_keys, ["received_at"], 1
    ).drop("rank")
    output_path = output or new_scratch_path(spark, "routed-posts")
    return write_and_reload(routed, output_path, partition_by="selection_id").select(
        *dedup_keys
    )
