"""Repost attribution, with repost counts and delays."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    explode,
    greatest,
    left,
    lit,
    regexp_replace,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.skew import lookup_join
from tagtide.session import default_settings
from tagtide.sources.scratch import materialize, new_scratch_path, write_and_reload
from tagtide.sources.tables import POSTS

REPOST_HEAD = r"\ART @[A-Za-z0-9_]+: "
ELLIPSIS = "…"

# Truncated text is looked up by its anchor: its longest prefix with one of these lengths.
_ANCHOR_LENGTHS = (1, 8, 32)
# Allowing more concurrent writers than `is_repost` values avoids a sort in the partitioned write.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": 3}


def trace_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repost's source post, its delay, and the source's total repost count.

    A repost is `RT @name: ` followed by a body. Its source is the earliest original, posted no
    later than the repost, whose text equals the body. A body ending in an ellipsis is matched by
    prefix. All three values are null if no source matches.
    """
    posts = _materialize_by_repost_flag(
        first_deliveries(POSTS.read(spark, data_dir), "ts", "text")
    )
    reposts = posts.where("is_repost")

    # Materialize the join inputs so that AQE can split partitions skewed by viral posts.
    sources = materialize(_find_repost_sources(posts), "sources")
    source = when(col("source.ts") <= col("ts"), col("source"))
    attributed = reposts.join(sources, "text", "left").select(
        "post_id",
        source.post_id.alias("source_post_id"),
        (unix_micros("ts") - unix_micros(source.ts)).alias("delay_micros"),
    )
    attributed = materialize(attributed, "traced")
    repost_counts = attributed.groupBy("source_post_id").agg(
        count("*").alias("source_reposts")
    )
    with_counts = attributed.join(
        materialize(repost_counts, "spread"), "source_post_id", "left"
    )
    return with_counts.select(*attributed.columns, "source_reposts")


def _materialize_by_repost_flag(posts: DataFrame) -> DataFrame:
    """Materialize `posts` partitioned by `is_repost` to enable partition pruning.

    Strips the `RT @name: ` prefix from each repost's `text` and drops posts with null text.
    """
    spark = posts.sparkSession
    body = when(col("is_repost"), regexp_replace("text", REPOST_HEAD, ""))
    flagged_posts = (
        posts.where(col("text").isNotNull())
        .withColumn("is_repost", col("text").rlike(REPOST_HEAD))
        .withColumn("text", body.otherwise(col("text")))
    )
    with default_settings(spark, _UNSORTED_WRITE):
        return write_and_reload(
            flagged_posts, new_scratch_path(spark, "posts"), partition_by="is_repost"
        )


def _find_repost_sources(posts: DataFrame) -> DataFrame:
    """Return each repost `text` that matches an original, with the earliest match as `source`."""
    is_repost = col("is_repost")
    source = when(~is_repost, struct("ts", "post_id"))
    texts = posts.select("text", source.alias("source"), "is_repost")
    truncated_originals = _generate_original_prefixes(
        texts.where(is_repost), texts.where(~is_repost)
    )
    return (
        texts.where(~col("text").isin("", ELLIPSIS))
        .unionByName(truncated_originals, allowMissingColumns=True)
        .groupBy("text")
        .agg(F.min("source").alias("source"), bool_or(is_repost).alias("quoted"))
        .where(col("quoted") & col("source").isNotNull())
        .drop("quoted")
    )


def _generate_original_prefixes(reposts: DataFrame, originals: DataFrame) -> DataFrame:
    """Truncate each original to the length of every truncated repost that shares its anchor.

    This turns prefix matching into an equi-join on text and avoids comparing posts pairwise.
    """
    length = F.length("text") - 1
    truncations = (
        reposts.where(col("text").endswith(ELLIPSIS) & (length > 0))
        .select(_anchor_key(length).alias("anchor"), length.alias("length"))
        .distinct()
    )
    truncations, max_lengths = _materialize_with_max_lengths(truncations)
    # A large lookup table forces a shuffle, so trim originals to the text needed for matching.
    prefixes = array(*(left("text", lit(n)) for n in max_lengths)).cast("array<string>")
    candidates = originals.withColumn("text", explode(array_distinct(prefixes)))
    return (
        lookup_join(
            candidates.withColumn("anchor", _anchor_key(F.length("text"))),
            truncations,
            ["anchor"],
        )
        .where(F.length("text") >= col("length"))
        .select(concat(left("text", "length"), lit(ELLIPSIS)).alias("text"), "source")
    )


def _materialize_with_max_lengths(
    truncations: DataFrame,
) -> tuple[DataFrame, list[int]]:
    """Materialize `truncations`, observing the maximum `length` for each anchor length in use."""
    observation = Observation()
    length = col("length")
    max_lengths = (
        F.max(when(_anchor_length(length) == n, length)) for n in _ANCHOR_LENGTHS
    )
    materialized = materialize(
        truncations.observe(observation, array(*max_lengths).alias("longest")), "cuts"
    )
    return materialized, [n for n in observation.get["longest"] if n is not None]


def _anchor_key(length: Column) -> Column:
    """Return the hashed join key used to look up the first `length` characters of `text`."""
    return xxhash64(left("text", _anchor_length(length)))


def _anchor_length(length: Column) -> Column:
    return greatest(*(when(length >= n, n) for n in _ANCHOR_LENGTHS))
