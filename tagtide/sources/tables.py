"""The input tables and their declared schemas.

A *data folder* holds each table as `<name>.parquet`, either one file or a folder of files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tagtide.sources.files import StoragePath

# A stream processes its backlog in micro-batches of about this size and checkpoints after each.
BATCH_BYTES = 1 << 40


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table that supports batch and streaming reads."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return this table's path within a data folder."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at `path`, validating it against the declared schema."""
        df = spark.read.parquet(path)
        actual_types = dict(df.dtypes)
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(
                f"{path} is not a {self.name} table: {'; '.join(mismatches)}"
            )
        return df.select(*expected_types)

    def follow(
        self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream existing and newly arriving Parquet files from `path`."""
        return file_stream_reader(spark, self.schema, batch_bytes).parquet(
            to_stream_path(spark, path)
        )

    def replay(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder as a stream."""
        return self.follow(spark, self.path(data_dir))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)


def file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week old."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="1000000d")


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file `path` to a glob, since file streams accept only folders or globs."""
    if not StoragePath(spark, path).is_file():
        return path
    folder, slash, name = path.rpartition("/")
    return f"{folder}{slash}{{{name}}}"


POSTS = Table(
    "posts",
    "post_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, user_id BIGINT,"
    " text STRING, lang STRING, lon DOUBLE, lat DOUBLE",
)
FEED_LINES = Table(
    "feed_lines",
    "line_id BIGINT, connection_id BIGINT, received_at TIMESTAMP, raw STRING",
)
SOCKET_LINES = Table("socket_lines", "ts TIMESTAMP, line STRING")
# `topic` comes last because file streams append partition columns to the end of the schema.
TOPIC_MESSAGES = Table(
    "topic_messages",
    "partition_no INT, msg_offset BIGINT, ts TIMESTAMP, msg_key BINARY, msg_value BINARY,"
    " topic STRING",
)
FEED_SELECTIONS = Table(
    "feed_selections",
    "selection_id BIGINT, langs ARRAY<STRING>,"
    " boxes ARRAY<STRUCT<west: DOUBLE, south: DOUBLE, east: DOUBLE, north: DOUBLE>>,"
    " terms ARRAY<STRING>, match_all BOOLEAN",
)
STOP_WORDS = Table("stop_words", "lang STRING, word STRING")
