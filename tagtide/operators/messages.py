"""Topic messages: the value is a post's UTF-8 text, including line breaks; the key is unused."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_validate_utf8

from tagtide.functions import ColumnOrName, as_column
from tagtide.operators.ranking import first_k

POSTS_TOPIC = "posts"
PREVIEW_ROWS = 10


def decode_utf8(value: ColumnOrName = "msg_value") -> Column:
    """Decode a message value to text, returning null if it is missing or invalid UTF-8."""
    return try_validate_utf8(as_column(value).cast("string"))


def decode_topic_texts(messages: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Decode a topic's valid messages into `partition_no`, `msg_offset`, `ts` and `text`."""
    return (
        messages.where(col("topic") == topic)
        .select("partition_no", "msg_offset", "ts", decode_utf8().alias("text"))
        .where(col("text").isNotNull())
    )


def to_keyless_messages(texts: DataFrame, topic: Column) -> DataFrame:
    """Encode each text as a message with a null key. The inverse of `decode_topic_texts`."""
    return texts.select(
        "partition_no",
        "msg_offset",
        "ts",
        lit(None).cast("binary").alias("msg_key"),
        col("text").cast("binary").alias("msg_value"),
        topic.alias("topic"),
    )


def first_texts(texts: DataFrame, batch_col: str, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return each batch's first `k` decoded texts by partition and offset, numbered in `rank`."""
    return first_k(texts, [batch_col], ["partition_no", "msg_offset"], k)
