"""Suggest popular hashtags from a post's words, so that untagged posts can be linked to trends."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    lit,
    posexplode,
    sort_array,
)

from tagtide.functions import text
from tagtide.operators.deliveries import first_deliveries
from tagtide.operators.ranking import overall_top_k, top_k
from tagtide.operators.skew import MAX_MODEL_BYTES, lookup_join
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import POSTS, empty_dataframe

HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class HashtagModel:
    """A naive Bayes model over `candidates`, the most frequent hashtags in the training posts.

    `evidence` has an array of `weights` per `word`: the log ratio of observed to expected
    co-occurrences with each candidate. `prior` holds each candidate's log count.
    """

    candidates: list[str]
    prior: list[float]
    evidence: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame, n_candidates: int = 50) -> Self | None:
        """Fit on posts with `text` and distinct `hashtags`. Return None if none has a hashtag."""
        post_hashtags = posts.select(explode("hashtags").alias("hashtag"), "text")
        counts = overall_top_k(post_hashtags, "hashtag", n_candidates)
        if not counts:
            return None
        candidates = list(counts)
        total = sum(counts.values())
        weights = (
            _smoothed_log_ratio(label, n / total)
            for label, n in enumerate(counts.values())
        )
        word_weights = (
            post_hashtags.where(col("hashtag").isin(candidates))
            .withColumn("label", array_position(lit(candidates), col("hashtag")) - 1)
            .select("label", explode(text.extract_distinct_words("text")).alias("word"))
            .groupBy("word", "label")
            .agg(count("*").alias("posts"))
            .groupBy("word")
            .agg(array(*weights).cast("array<float>").alias("weights"))
        )
        prior = [math.log(n) for n in counts.values()]
        return cls(candidates, prior, materialize(word_weights, "hashtag-model"))

    def suggest(self, posts: DataFrame, k: int = 3) -> DataFrame:
        """Return the top `k` candidates per `post_id`, scored on `text` excluding its hashtags."""
        n = len(self.candidates)
        words = posts.select(
            "post_id", explode_outer(text.extract_distinct_words("text")).alias("word")
        )
        sums = (expr(f"coalesce(sum(weights[{label}]), 0)") for label in range(n))
        scores = array(
            *(total + prior for total, prior in zip(sums, self.prior, strict=True))
        )
        top_candidates = (
            lookup_join(words, self.evidence, ["word"], MAX_MODEL_BYTES, how="left")
            .groupBy("post_id")
            .agg(scores.alias("scores"))
            .withColumn("bar", element_at(sort_array("scores"), -min(k, n)))
            .select("post_id", "bar", posexplode("scores").alias("label", "score"))
            .where(col("score") >= col("bar"))
            .select(
                "post_id", lit(self.candidates)[col("label")].alias("hashtag"), "score"
            )
        )
        return top_k(top_candidates, ["post_id"], "hashtag", k, by="score").drop(
            "score"
        )


def hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the posts and suggest three hashtags for each holdout post."""
    hashtags = array_distinct(text.hashtags("text"))
    posts = first_deliveries(POSTS.read(spark, data_dir), "text").withColumn(
        "hashtags", hashtags
    )
    is_holdout = col("post_id") % HOLDOUT_MODULUS == 0
    model = HashtagModel.fit(materialize(posts.where(~is_holdout), "training-posts"))
    if model is None:
        return empty_dataframe(spark, "post_id BIGINT, rank BIGINT, hashtag STRING")
    return model.suggest(posts.where(is_holdout))


def _smoothed_log_ratio(label: int, class_prior: float) -> Column:
    """Aggregate the log ratio of observed to expected posts, add-one smoothed for rare words."""
    observed = f"sum(CASE WHEN label = {label} THEN posts ELSE 0 END)"
    return expr(f"log1p({observed}) - log1p(sum(posts) * {class_prior:e})")
