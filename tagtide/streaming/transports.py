"""Jobs that ingest text from a socket into files, publish it to a topic, or consume it."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagtide.operators.messages import (
    POSTS_TOPIC,
    to_keyless_messages,
    decode_topic_texts,
)
from tagtide.sources.files import StoragePath
from tagtide.sources.live import read_socket_stream
from tagtide.sources.tables import SOCKET_LINES, TOPIC_MESSAGES
from tagtide.sources.topics import FolderLog, KafkaLog, MessageLog
from tagtide.streaming.fan_out import FanOutReports
from tagtide.streaming.job import Folders, StreamJob


class LineReceiver(StreamJob):
    """Append one connection's lines to the output directory, after those of earlier connections.

    A socket source is not replayable, so jobs cannot resume from it, and each would need its own
    connection. Any number of jobs can stream from the directory and resume.
    """

    def __init__(self, socket_stream: DataFrame, folders: Folders):
        super().__init__(socket_stream.sparkSession, folders)
        StoragePath(self.spark, folders.output).make_folder()
        self._on_each_batch(f"connection-{uuid.uuid4().hex}", socket_stream, self._land)

    def follow(self) -> DataFrame:
        """Return the ingested lines as a streaming DataFrame."""
        return SOCKET_LINES.follow(self.spark, self.folders.output)

    def result(self) -> DataFrame:
        """Return every ingested `line` with its `ts`."""
        return self.spark.read.schema(SOCKET_LINES.schema).parquet(self.folders.output)

    def _land(self, lines: DataFrame, batch_id: int) -> None:
        lines.write.parquet(self.folders.output, mode="append")


class TopicPublisher(StreamJob):
    """Publish a stream of `decode_topic_texts` rows to a topic as keyless messages."""

    def __init__(self, texts: DataFrame, folders: Folders, log: MessageLog, topic: str):
        super().__init__(texts.sparkSession, folders)
        self._log, self._topic = log, topic
        self._add_query("messages", log.publish(to_keyless_messages(texts, lit(topic))))

    def result(self) -> DataFrame:
        """Return the messages in the topic."""
        return self._log.read(self.spark, self._topic)


class TopicConsumer(StreamJob):
    """Store each message of a stream exactly once, resuming from the checkpointed offsets."""

    def __init__(self, messages: DataFrame, folders: Folders):
        super().__init__(messages.sparkSession, folders)
        writer = messages.writeStream.format("parquet").option("path", folders.output)
        self._add_query("offsets", writer)

    def result(self) -> DataFrame:
        """Return the messages consumed so far."""
        return self.spark.read.schema(TOPIC_MESSAGES.schema).parquet(
            self.folders.output
        )


def live_socket_ingest(
    spark: SparkSession,
    data_dir: str,
    address: tuple[str, int] | None = None,
    seconds: int = 60,
) -> DataFrame:
    """Ingest lines into files and return their word, hashtag and distinct-count reports.

    If `address` is a (host, port) pair, read from that socket for `seconds` and timestamp lines
    on arrival. Otherwise, replay the recorded lines in `data_dir` through the same pipeline.
    """
    folders = Folders.fresh(spark, "socket-ingest")
    lines = (
        read_socket_stream(spark, *address)
        if address
        else SOCKET_LINES.replay(spark, data_dir)
    )
    receiver = LineReceiver(lines, folders.of("received"))

    def create_report_job() -> FanOutReports:
        return FanOutReports(receiver.follow(), folders.of("reports"))

    if address:
        create_report_job().fed_by(receiver).run(seconds)
    else:
        receiver.catch_up()
    return create_report_job().catch_up().result()


def live_topic_relay(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str = POSTS_TOPIC,
    group: str = "tagtide",
    output: str | None = None,
) -> DataFrame:
    """Publish the stored post messages without keys, consume them as `group`, and return the texts.

    The topic is hosted on the Kafka `servers`, or in a directory if none are given. Rerunning with
    the same `output` resumes the publisher and consumer group from their checkpointed offsets;
    a new group starts from the beginning.
    """
    folders = Folders.under(output) if output else Folders.fresh(spark, "topic-relay")
    log = (
        KafkaLog(servers, group) if servers else FolderLog(folders.of("topics").output)
    )
    texts = decode_topic_texts(TOPIC_MESSAGES.replay(spark, data_dir))
    publisher = TopicPublisher(texts, folders.of("publisher"), log, topic)
    consumer = TopicConsumer(log.subscribe(spark, topic), folders.of(f"groups/{group}"))
    return decode_topic_texts(consumer.fed_by(publisher).catch_up().result(), topic)
