"""Rebuild the trend history and post archive tables from the stored posts.

Each job is idempotent: a rerun on the same table writes only the hourly or daily partitions that
have changed. An interrupted run leaves the table unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tagtide.functions import geo
from tagtide.functions.clock import (
    HOUR,
    TREND_WINDOWS,
    in_time_range,
    floor_to,
    utc_date,
)
from tagtide.operators.counts import window_counts
from tagtide.operators.deliveries import last_deliveries
from tagtide.operators.ranking import top_k
from tagtide.operators.selection import any_of
from tagtide.operators.tokens import explode_post_hashtags
from tagtide.sources.scratch import new_scratch_path
from tagtide.sources.tables import POSTS
from tagtide.sources.versioned import VersionedTable


def backfill_top_hashtags(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hours: Sequence[int] | None = None,
) -> DataFrame:
    """Write each window's top hashtags to a table partitioned by hour, and return the full table.

    If `hours` is given (start times in epoch seconds), recompute and overwrite only those hours.
    """
    if any(hour % HOUR for hour in hours or ()):
        raise ValueError(
            f"hours must start at multiples of {HOUR} seconds, got {hours}"
        )
    posts = POSTS.read_checked(spark, POSTS.path(data_dir))
    if hours is not None:
        # An hour's first windows overlap the previous hour.
        lookback = TREND_WINDOWS.size
        posts = posts.where(
            any_of(in_time_range("ts", hour - lookback, hour + HOUR) for hour in hours)
        )

    counts = window_counts(explode_post_hashtags(posts), "hashtag", TREND_WINDOWS)
    top_hashtags = top_k(counts, ["window_end"], "hashtag")
    top_hashtags = top_hashtags.withColumn("hour_start", floor_to("window_end", HOUR))
    if hours is not None:
        top_hashtags = top_hashtags.where(col("hour_start").isin(*hours))

    history = VersionedTable(
        spark, output or new_scratch_path(spark, "trend-history"), "hour_start"
    )
    history.refresh(top_hashtags, hours)
    return history.read()


def archive_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each post's latest delivery to an archive partitioned by day, and return the archive.

    Coordinates are set to null unless both are present and within valid bounds.
    """
    has_valid_coords = geo.inside(geo.WORLD)
    coordinates = (
        when(has_valid_coords, col(name)).alias(name) for name in ("lon", "lat")
    )
    latest = last_deliveries(
        POSTS.read(spark, data_dir),
        "ts",
        "received_at",
        "user_id",
        "text",
        "lang",
        *coordinates,
    )
    archive = VersionedTable(
        spark, output or new_scratch_path(spark, "post-archive"), "post_date"
    )
    archive.refresh(latest.withColumn("post_date", utc_date("ts")))
    return archive.read()
