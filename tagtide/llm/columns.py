"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, matching the behavior of `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"


def as_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name), lit("")).cast("binary")


def as_text(col_name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(col(col_name), lit("")))


def row_key(*content_cols: str) -> Column:
    """Build a join key that handles null or duplicate `doc_id`s and sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it matches no lowercased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_values(function: Callable, column: Column, return_type: str) -> Column:
    """Apply `function` to each value of `column` using an Arrow UDF."""
    return map_value_batches(partial(map, function), column, return_type)


def map_value_batches(
    function: Callable[[Iterable], Iterable], column: Column, return_type: str
) -> Column:
    """Like `map_values`, but `function` takes a batch of values and yields one result per value."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(list(function(value.as_py() for value in batch)), arrow_type)

    return arrow_udf(apply, spark_type)(column)
