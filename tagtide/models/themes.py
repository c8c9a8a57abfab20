"""Cluster posts into themes by their words, to find trends that have no hashtag."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tagtide.functions import text
from tagtide.functions.clock import MINUTE, period_start
from tagtide.models.post_blocks import (
    Block,
    partition_by_block,
    map_blocks,
    pack_posts,
    with_values,
    word_sums,
)
from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.ranking import top_k
from tagtide.operators.tokens import remove_stop_words
from tagtide.session import default_settings
from tagtide.sources.scratch import DoubleBuffer, materialize
from tagtide.sources.tables import POSTS, STOP_WORDS, empty_dataframe

# Fitting converges when an iteration improves total similarity by less than this fraction.
TOLERANCE = 2e-4
WORDS_PER_NAME = 5

_SEEDING_STEPS = 4
# Without this, Spark keeps every iteration's shuffle files until garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_VECTOR_SCHEMA = "post_id {id}, word STRING, weight DOUBLE"
_SHARES_SCHEMA = "minute_start BIGINT, theme_no BIGINT, theme_words STRING, n_posts BIGINT, share DOUBLE"


@dataclass(frozen=True)
class Centroids:
    """A materialized table of each `word`'s summed weight per theme, and the centroid L2 norms."""

    sums: DataFrame
    lengths: list[float]

    @classmethod
    def of(cls, members: DataFrame, n_themes: int) -> Self:
        """Compute centroids from rows with a `word`, its `weight` and its post's `theme_no`."""
        sums = ", ".join(
            f"sum(if(theme_no = {theme + 1}, weight, 0))" for theme in range(n_themes)
        )
        sums_df = members.groupBy("word").agg(
            expr(f"array({sums})").cast("array<float>").alias("sums")
        )
        sums_df, observation = _observe_centroid_norms(sums_df, n_themes)
        return cls(materialize(sums_df, "centres"), **observation.get)

    def moved(self, vectors: DataFrame, buffer: DoubleBuffer) -> Self:
        """Recompute centroids from their `members`, aggregating per block before the shuffle."""
        norms = self.lengths
        sums_df = word_sums(
            self._met(vectors),
            lambda block: _assign_nearest_centroids(block, norms)[0],
            len(norms),
        )
        sums_df, observation = _observe_centroid_norms(sums_df, len(norms))
        return type(self)(buffer.materialize(sums_df), **observation.get)

    def nearest(self, vectors: DataFrame) -> DataFrame:
        """Return each post's nearest `theme_no` and `similarity`. Ties go to the lower number."""
        norms = self.lengths

        def assign_posts(block: Block) -> dict:
            themes, similarities = _assign_nearest_centroids(block, norms)
            nonzero_indices = np.flatnonzero(block.lengths)
            return {
                "post_id": block.post_ids.take(nonzero_indices),
                "theme_no": themes[nonzero_indices] + 1,
                "similarity": similarities[nonzero_indices],
            }

        schema = "post_id {id}, theme_no BIGINT, similarity DOUBLE"
        return map_blocks(self._met(vectors), assign_posts, schema)

    def members(self, vectors: DataFrame) -> DataFrame:
        """Return one row per post and word in `vectors`, with the post's nearest `theme_no`."""
        norms = self.lengths

        def label_rows(block: Block) -> dict:
            is_nonzero = block.lengths > 0
            themes = np.repeat(
                _assign_nearest_centroids(block, norms)[0][is_nonzero],
                block.sizes[is_nonzero],
            )
            return {**block.rows(is_nonzero), "theme_no": themes + 1}

        return map_blocks(
            self._met(vectors), label_rows, f"{_VECTOR_SCHEMA}, theme_no BIGINT"
        )

    def _met(self, vectors: DataFrame) -> DataFrame:
        return with_values(vectors, self.sums, "sums", len(self.lengths))


@dataclass(frozen=True)
class ThemeModel:
    """A cosine k-means model that clusters posts by their TF-IDF vectors.

    Short posts cover one topic, so each is assigned a single theme. Rare words are not pruned:
    `idf` and the centroids are tables keyed by word. `names` holds each theme's top words.
    `posts` are the training posts, whose materialized `vectors` are reused when assigning them.
    """

    idf: DataFrame
    centres: Centroids
    names: list[str]
    posts: DataFrame | None = None
    vectors: DataFrame | None = None

    @classmethod
    def fit(
        cls, posts: DataFrame, n_themes: int, tolerance: float = TOLERANCE
    ) -> Self | None:
        """Fit on materialized posts with a `post_id` and distinct `words`.

        Returns None if no post has any words.
        """
        n_posts = posts.where(size("words") > 0).count()
        if not n_posts:
            return None
        by_word = posts.select(explode("words").alias("word")).groupBy("word")
        idf = materialize(
            by_word.agg(log((n_posts + 1) / count("*")).alias("idf")), "idf"
        )
        spark = posts.sparkSession
        vectors = _build_tfidf_vectors(posts, idf)
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF), held_by_post(
            vectors
        ) as cached:
            # The sum of the centroid norms equals the total similarity of posts to their centroids.
            centroids, score, buffer = (
                _init_centroids(cached, n_themes),
                0.0,
                DoubleBuffer(spark),
            )
            while True:
                centroids = centroids.moved(cached, buffer)
                previous_score, score = score, sum(centroids.lengths)
                if score <= (1 + tolerance) * previous_score:
                    return cls(idf, centroids, _names(centroids), posts, vectors)

    def assign(self, posts: DataFrame) -> DataFrame:
        """Replace `words` with a 1-based `theme_no`, or null if no word is in the vocabulary."""
        vectors = (
            self.vectors
            if posts is self.posts
            else _build_tfidf_vectors(posts, self.idf)
        )
        with default_settings(posts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            themes = materialize(
                self.centres.nearest(vectors).drop("similarity"), "post-themes"
            )
        return posts.drop("words").join(themes, "post_id", "left")


def word_themes(
    spark: SparkSession, data_dir: str, n_themes: int = 40, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each learned theme's top words, post count and share of posts per minute.

    Posts are deduplicated. Counts and shares include only posts with at least one non-stop word.
    """
    minute = period_start("ts", MINUTE).alias("minute_start")
    words = first_deliveries(
        POSTS.read(spark, data_dir), minute, "lang", "text"
    ).select(
        "post_id",
        "minute_start",
        text.language_or_unknown("lang").alias("lang"),
        explode(text.extract_distinct_words("text")).alias("word"),
    )
    # Tokenizing emoji leaves sequences of Unicode marks that contain no letters.
    has_letter = text.is_ascii("word") | col("word").rlike(r"\p{L}")
    content_words = remove_stop_words(
        words.where(has_letter), STOP_WORDS.read(spark, data_dir)
    )
    by_post = content_words.groupBy("post_id", "minute_start").agg(
        collect_list("word").alias("words")
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        posts = materialize(by_post, "post-words")
    model = ThemeModel.fit(posts, n_themes, tolerance)
    if model is None:
        return empty_dataframe(spark, _SHARES_SCHEMA)

    theme_counts = model.assign(posts).groupBy("minute_start", "theme_no").count()
    return theme_counts.select(
        "minute_start",
        "theme_no",
        element_at(lit(model.names), col("theme_no").cast("int")).alias("theme_words"),
        col("count").alias("n_posts"),
        (col("count") / F.sum("count").over(Window.partitionBy("minute_start"))).alias(
            "share"
        ),
    )


def _build_tfidf_vectors(posts: DataFrame, idf: DataFrame) -> DataFrame:
    """Build the posts' TF-IDF unit vectors in blocks. Words without an `idf` get zero weight."""
    blocks = partition_by_block(pack_posts(posts.select("post_id", "words")))
    return with_values(
        blocks, idf.select("word", array("idf").alias("weights")), "weights", 1
    )


@contextmanager
def held_by_post(vectors: DataFrame) -> Iterator[DataFrame]:
    """Cache vectors in blocks of whole posts, so iterations do not have to repartition them.

    Accepts blocks, or one row per `post_id` and `word` with its `weight`. If an executor is lost,
    its partitions are reloaded from the materialized blocks.
    """
    if "block" not in vectors.columns:
        aggregates = collect_list("word").alias("words"), collect_list("weight").alias(
            "weights"
        )
        valid_rows = vectors.dropna(subset=["word", "weight"])
        vectors = partition_by_block(
            pack_posts(valid_rows.groupBy("post_id").agg(*aggregates))
        )
    cached = vectors.sortWithinPartitions("block").persist()
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _observe_centroid_norms(
    sums_df: DataFrame, n_themes: int
) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports the centroid norms as `lengths` after materialization."""
    norms_sql = ", ".join(
        f"sqrt(sum(pow(sums[{theme}], 2)))" for theme in range(n_themes)
    )
    observation = Observation()
    return (
        sums_df.observe(observation, expr(f"array({norms_sql})").alias("lengths")),
        observation,
    )


def _assign_nearest_centroids(
    block: Block, norms: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each post's nearest theme (0-based) and its similarity. Empty themes score zero."""
    scales = np.array([1 / norm if norm else 0.0 for norm in norms])
    return block.nearest(
        block.values("sums", np.float32).reshape(-1, len(norms)) * scales
    )


def _init_centroids(vectors: DataFrame, n_themes: int) -> Centroids:
    """Sample posts in batches as initial centroids, favouring those far from existing seeds."""
    similarities = vectors.select(
        explode("post_ids").alias("post_id"), lit(0.0).alias("similarity")
    )
    uniform_draw = (pmod(xxhash64("post_id"), lit(1 << 40)) + 1) / (1 << 40)
    sampling_key = -log(uniform_draw) / greatest(
        (1 - col("similarity")) ** 2, lit(1e-12)
    )
    seed_ids = []

    def select_seed_rows(block: Block) -> dict:
        is_seed = pc.is_in(block.post_ids, pa.array(seed_ids, block.post_ids.type))
        return block.rows(is_seed.to_numpy(zero_copy_only=False))

    for step in range(1, min(_SEEDING_STEPS, n_themes) + 1):
        n_new_seeds = math.ceil(n_themes * step / min(_SEEDING_STEPS, n_themes)) - len(
            seed_ids
        )
        seed_ids += [
            row.post_id
            for row in similarities.orderBy(sampling_key).limit(n_new_seeds).collect()
        ]
        theme_no = array_position(lit(seed_ids), col("post_id"))
        members = map_blocks(vectors, select_seed_rows, _VECTOR_SCHEMA).withColumn(
            "theme_no", theme_no
        )
        centroids = Centroids.of(members, n_themes)
        similarities = centroids.nearest(vectors)
    return centroids


def _names(centroids: Centroids) -> list[str]:
    weights = centroids.sums.select("word", posexplode("sums").alias("theme", "weight"))
    top_words = top_k(
        weights.where("weight > 0"), ["theme"], "word", WORDS_PER_NAME, by="weight"
    )
    words_by_theme = [[] for _ in centroids.lengths]
    for row in sorted(top_words.collect()):
        words_by_theme[row.theme].append(row.word)
    return [" ".join(words) for words in words_by_theme]
