"""Streaming sources for text with no event time. Each line is timestamped on arrival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagtide.sources.tables import BATCH_BYTES, file_stream_reader, to_stream_path


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream UTF-8 lines from a TCP server as `ts` and `line` columns.

    A socket is a single connection and cannot be replayed, so in-flight lines are lost when the
    job stops. Land the lines in files or a topic if that matters or the volume is large.
    """
    reader = spark.readStream.format("socket").options(
        host=host, port=port, includeTimestamp=True
    )
    return reader.load().select(
        col("timestamp").alias("ts"), col("value").alias("line")
    )


def read_text_stream(
    spark: SparkSession,
    path: str,
    batch_bytes: int = BATCH_BYTES,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Stream lines from the UTF-8 text files at `path`, with the file modification time as `ts`.

    A file's byte order mark is skipped. If the files are partitioned into `<column>=<value>`
    folders, list those columns in `partition_cols`.
    """
    schema = ", ".join(f"{column} STRING" for column in ("line", *partition_cols))
    lines = file_stream_reader(spark, schema, batch_bytes).text(
        to_stream_path(spark, path)
    )
    return lines.select(col("_metadata.file_modification_time").alias("ts"), "*")


def as_feed_lines(lines: DataFrame) -> DataFrame:
    """Convert timestamped raw JSON lines to the feed table schema, with null IDs."""
    null_id = lit(None).cast("bigint")
    return lines.select(
        null_id.alias("line_id"),
        null_id.alias("connection_id"),
        col("ts").alias("received_at"),
        col("line").alias("raw"),
    )
