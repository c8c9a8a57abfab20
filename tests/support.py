"""Helpers to build small tables and to compare results."""

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# 2024-01-01 00:00:00 UTC. Test timestamps are given as offsets in seconds from this time.
START_EPOCH_SECONDS = 1704067200

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_BOUNDING_BOX_TYPE = pa.struct(
    [(side, pa.float64()) for side in ("west", "south", "east", "north")]
)
_TABLE_SCHEMAS = {
    "posts": {
        "post_id": pa.int64(),
        "ts": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "lon": pa.float64(),
        "lat": pa.float64(),
    },
    "feed_lines": {
        "line_id": pa.int64(),
        "connection_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        "raw": pa.string(),
    },
    "socket_lines": {"ts": _TIMESTAMP_TYPE, "line": pa.string()},
    "topic_messages": {
        "msg_offset": pa.int64(),
        "topic": pa.string(),
        "partition_no": pa.int32(),
        "ts": _TIMESTAMP_TYPE,
        "ts_type": pa.int32(),
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "feed_selections": {
        "selection_id": pa.int64(),
        "langs": pa.list_(pa.string()),
        "boxes": pa.list_(_BOUNDING_BOX_TYPE),
        "terms": pa.list_(pa.string()),
        "match_all": pa.bool_(),
    },
    "stop_words": {"lang": pa.string(), "word": pa.string()},
}
TABLES = tuple(_TABLE_SCHEMAS)


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_SECONDS, UTC) + timedelta(seconds=seconds)


def post(
    post_id, seconds, text, received=None, user_id=1, lang="en", lon=None, lat=None
) -> tuple:
    received_at = at(seconds if received is None else received)
    return post_id, at(seconds), received_at, user_id, text, lang, lon, lat


def make_feed_line(line_id, seconds, raw, connection_id=1) -> tuple:
    return line_id, connection_id, at(seconds), raw


def line(seconds, text) -> tuple:
    return at(seconds), text


def message(offset, seconds, value, topic="posts", partition_no=0, key=None) -> tuple:
    return offset, topic, partition_no, at(seconds), 0, key, value


def append_rows(
    data_dir: Path | str, table: str, rows: Iterable[tuple] | pa.Table
) -> str:
    """Append rows to a table in `data_dir` as a new Parquet file and return the table's path."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = _to_arrow_table(rows, pa.schema(_TABLE_SCHEMAS[table]))
    filename = f"{uuid.uuid4().hex}.parquet"
    # Streams ignore hidden files, so write to one and rename it to prevent partial reads.
    pq.write_table(rows, table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate the expression for each input value, supplied as column `x`."""
    df = create_dataframe(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    expected_rows = [
        tuple(map(_approx_if_float, row)) for row in collect_sorted_rows(expected)
    ]
    assert collect_sorted_rows(actual) == expected_rows


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-300)
        if isinstance(value, float)
        else value
    )


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
