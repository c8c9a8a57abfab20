"""Parse the raw JSON feed, quarantine rejected lines and report on feed health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, trim, when, zeroifnull

from tagtide.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    TREND_WINDOWS,
    Windowing,
    micros_between,
    period_start,
)
from tagtide.operators.feed import MALFORMED, parse_feed
from tagtide.operators.running import with_running_aggregates
from tagtide.sources.scratch import materialize, new_scratch_path, write_and_reload
from tagtide.sources.tables import FEED_LINES

PARSED_POSTS_SCHEMA = {
    "line_id": "BIGINT",
    "post_id": "BIGINT",
    "ts": "TIMESTAMP",
    "user_id": "BIGINT",
    "text": "STRING",
    "lang": "STRING",
    "lon": "DOUBLE",
    "lat": "DOUBLE",
}


def feed_parse_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every feed line with non-null text to a new, typed posts table, and return it.

    Duplicates and edits are kept as separate rows. Missing or mistyped fields are null.
    """
    accepted = parse_feed(FEED_LINES.read(spark, data_dir)).where(
        col("text").isNotNull()
    )
    posts = accepted.select(
        *(col(name).cast(dtype) for name, dtype in PARSED_POSTS_SCHEMA.items())
    )
    return write_and_reload(posts, output or new_scratch_path(spark, "parsed-posts"))


def feed_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the lines that yield no text, partitioned by rejection reason, and return them."""
    rejected = parse_feed(FEED_LINES.read(spark, data_dir)).where(col("text").isNull())
    quarantine = output or new_scratch_path(spark, "quarantine")
    return write_and_reload(
        rejected.select("line_id", "reason", "raw"), quarantine, partition_by="reason"
    )


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, keep-alives, malformed and other lines per connection and minute.

    Also report withheld posts, computed as the per-minute delta of the source's running total.
    """
    line_type = (
        when(col("reason").isNull(), "posts")
        .when(trim("raw") == "", "blank")
        .when(col("reason") == MALFORMED, "malformed")
        .otherwise("other")
    )
    line_types = ("posts", "blank", "malformed", "other")
    minute_counts = (
        parse_feed(FEED_LINES.read(spark, data_dir))
        .withColumn("kind", line_type)
        .groupBy(
            "connection_id", period_start("received_at", MINUTE).alias("minute_start")
        )
        .agg(
            *(count_if(col("kind") == name).alias(f"n_{name}") for name in line_types),
            F.max("withheld_total").alias("total"),
        )
    )
    running_window = Window.partitionBy("connection_id").orderBy("minute_start")
    prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    delta = zeroifnull(F.max("total").over(running_window)) - zeroifnull(
        F.max("total").over(prior_window)
    )
    return minute_counts.withColumn("withheld", delta).drop("total")


def feed_outages(
    spark: SparkSession,
    data_dir: str,
    silence: int = 10,
    windowing: Windowing = TREND_WINDOWS,
) -> DataFrame:
    """Return feed gaps longer than `silence` seconds, with the number of empty windows in each."""
    # No outage fits inside a bucket of `silence` seconds, so its min and max timestamps suffice.
    buckets = (
        FEED_LINES.read(spark, data_dir)
        .groupBy(period_start("received_at", silence).alias("slot"))
        .agg(
            F.min("received_at").alias("first_after"),
            F.max("received_at").alias("last"),
        )
    )
    aggregates = {"last_before": (F.max, "last")}
    gaps = with_running_aggregates(
        materialize(buckets, "slots"), aggregates, "slot", DAY, include_current=False
    )

    first_empty_end = windowing.pane_end("last_before") + windowing.size
    next_nonempty_end = windowing.pane_end("first_after")
    n_empty_windows = ((next_nonempty_end - first_empty_end) / windowing.slide).cast(
        "bigint"
    )
    return gaps.select(
        "last_before",
        "first_after",
        micros_between("last_before", "first_after").alias("gap_micros"),
        greatest(n_empty_windows, lit(0)).alias("empty_windows"),
    ).where(col("gap_micros") > silence * MICROS_PER_SECOND)
