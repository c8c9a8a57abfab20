"""Reports on stored messages consumed from a message log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tagtide.functions.clock import TOPIC_BATCHES, Windowing
from tagtide.operators.counts import window_counts
from tagtide.operators.messages import (
    POSTS_TOPIC,
    PREVIEW_ROWS,
    decode_utf8,
    first_texts,
    decode_topic_texts,
)
from tagtide.operators.ranking import TOP, top_k
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.tokens import line_words
from tagtide.sources.tables import TOPIC_MESSAGES

OFFSETS_PER_BLOCK = 1 << 16

_PARTITION = ("topic", "partition_no")


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and return each one's fetch count, decode status and text."""
    raw_messages = TOPIC_MESSAGES.read(spark, data_dir)
    messages = raw_messages.groupBy(*_PARTITION, "msg_offset", "msg_value").agg(
        count("*").alias("fetches"), decode_utf8().alias("text")
    )
    status = (
        when(col("msg_value").isNull(), "no_value")
        .when(col("text").isNull(), "bad_utf8")
        .otherwise("ok")
    )
    return messages.select(
        *_PARTITION, "msg_offset", "fetches", status.alias("status"), "text"
    )


def topic_offset_audit(
    spark: SparkSession, data_dir: str, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count missing, duplicate and out-of-order messages per topic partition.

    Offsets are scanned in blocks, so even the largest partition is distributed across the cluster.
    """
    messages = (
        TOPIC_MESSAGES.read(spark, data_dir)
        .groupBy(*_PARTITION, "msg_offset", "ts")
        .count()
    )
    running_aggs = {
        "previous_offset": (F.max, "msg_offset"),
        "latest_ts": (F.max, "ts"),
    }
    with_previous = with_running_aggregates(
        messages,
        running_aggs,
        "msg_offset",
        offsets_per_block,
        _PARTITION,
        include_current=False,
    )
    gap_size = col("msg_offset") - col("previous_offset") - 1
    return with_previous.groupBy(*_PARTITION).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("n_messages"),
        F.sum(col("count") - 1).alias("n_repeats"),
        count_if(gap_size > 0).alias("n_gaps"),
        F.sum(zeroifnull(gap_size)).alias("n_missing"),
        count_if(col("ts") < col("latest_ts")).alias("n_out_of_order"),
    )


def batch_word_counts(
    spark: SparkSession,
    data_dir: str,
    topic: str = POSTS_TOPIC,
    windowing: Windowing = TOPIC_BATCHES,
) -> DataFrame:
    """Count each word per batch of a topic. No state carries over between batches."""
    words = line_words(
        decode_topic_texts(TOPIC_MESSAGES.read(spark, data_dir), topic), "text"
    )
    return window_counts(words, "word", windowing).withColumnRenamed(
        "window_end", "batch_end"
    )


def batch_top_words(
    spark: SparkSession, data_dir: str, topic: str = POSTS_TOPIC, k: int = TOP
) -> DataFrame:
    """Return the top `k` words per batch of a stored topic, matching the topic job's output."""
    return top_k(batch_word_counts(spark, data_dir, topic), ["batch_end"], "word", k)


def batch_previews(
    spark: SparkSession, data_dir: str, topic: str = POSTS_TOPIC, k: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `k` messages per batch of a topic, with a `has_more` flag."""
    texts = decode_topic_texts(TOPIC_MESSAGES.read(spark, data_dir), topic)
    batched = texts.withColumn("batch_end", TOPIC_BATCHES.pane_end("ts"))
    has_more = F.max("rank").over(Window.partitionBy("batch_end")) > k
    return (
        first_texts(batched, "batch_end", k + 1)
        .select(
            "batch_end",
            col("rank").alias("preview_no"),
            "text",
            has_more.alias("has_more"),
        )
        .where(col("preview_no") <= k)
    )
