"""Score accounts for bot-like behaviour to decide which ones to mute in trend reports."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    percentile_approx,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tagtide.functions import text
from tagtide.functions.clock import MINUTE, period_start
from tagtide.operators.deliveries import first_deliveries
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import POSTS

MUTE_SCORE = 6.0

# Minimum spread per feature, since most accounts may have identical values.
_MIN_SPREADS = {"pace": 0.25, "repetition": 0.05, "tagging": 0.25}
# Pseudocount of ordinary posts, which smooths the ratios of accounts with few posts.
_PLAIN_POSTS = 5
# Z-score of the 90th percentile of a normal distribution.
_UPPER_DECILE_Z = 1.2816


@dataclass(frozen=True)
class FeatureBaseline:
    """The median and spread of each feature, robust to up to 10% automated accounts."""

    medians: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(cls, accounts: DataFrame) -> Self:
        """Fit the baseline on the output of `compute_account_features` for all accounts."""
        quantiles = accounts.agg(
            *(percentile_approx(name, [0.5, 0.9]) for name in _MIN_SPREADS)
        )
        medians, spreads = {}, {}
        for (name, min_spread), values in zip(
            _MIN_SPREADS.items(), quantiles.first(), strict=True
        ):
            medians[name], p90 = values or (0.0, 0.0)
            spreads[name] = max((p90 - medians[name]) / _UPPER_DECILE_Z, min_spread)
        return cls(medians, spreads)

    def score(self, accounts: DataFrame) -> DataFrame:
        """Add `score`, the L2 norm of the positive z-scores, and `main_sign`, the top feature."""
        z_scores = {
            name: greatest((col(name) - median) / self.spreads[name], lit(0.0))
            for name, median in self.medians.items()
        }
        signals = (
            struct(z.alias("by"), lit(name).alias("habit"))
            for name, z in z_scores.items()
        )
        score = sqrt(sum(z * z for z in z_scores.values()))
        top_feature = when(score > 0, greatest(*signals).habit)
        return accounts.withColumns({"score": score, "main_sign": top_feature})


def compute_account_features(posts: DataFrame) -> DataFrame:
    """Compute `n_posts` and three features per non-null `user_id` from deduplicated posts.

    `pace` is the log of posts per active minute, `repetition` is the fraction of posts that repeat
    the words of another post by the account, and `tagging` is the number of hashtags per post.
    """
    deduplicated_posts = first_deliveries(
        posts,
        "user_id",
        period_start("ts", MINUTE).alias("minute"),
        xxhash64(text.extract_distinct_words("text")).alias("wording"),
        size(text.hashtags("text")).alias("n_hashtags"),
    )
    n_posts = count("*")
    by_account = deduplicated_posts.where(col("user_id").isNotNull()).groupBy("user_id")
    return by_account.agg(
        n_posts.alias("n_posts"),
        log((n_posts + _PLAIN_POSTS) / (count_distinct("minute") + _PLAIN_POSTS)).alias(
            "pace"
        ),
        ((n_posts - count_distinct("wording")) / (n_posts + _PLAIN_POSTS)).alias(
            "repetition"
        ),
        # Exclude the post with the most hashtags so that a single outlier cannot flag an account.
        ((F.sum("n_hashtags") - F.max("n_hashtags")) / (n_posts + _PLAIN_POSTS)).alias(
            "tagging"
        ),
    )


def suspect_accounts(
    spark: SparkSession, data_dir: str, mute_threshold: float = MUTE_SCORE
) -> DataFrame:
    """Return each account's features, anomaly score and `mute` flag."""
    accounts = materialize(
        compute_account_features(POSTS.read(spark, data_dir)), "accounts"
    )
    scored = FeatureBaseline.fit(accounts).score(accounts)
    return scored.withColumn("mute", col("score") >= mute_threshold)
