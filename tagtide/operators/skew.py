"""Salting and join utilities for large tables with skewed keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

MAX_BROADCAST_BYTES = 4 << 20
# Models are joined to every word of every post, which justifies a higher broadcast threshold.
MAX_MODEL_BYTES = 64 << 20
NUM_SALTS = 64


def measure_json_bytes(*tables: DataFrame) -> int:
    """Return the total JSON size of `tables` in bytes, as Spark's estimates are unreliable."""
    size = octet_length(to_json(struct("*"))).alias("size")
    sizes = reduce(DataFrame.union, (table.select(size) for table in tables))
    return sizes.agg(F.sum("size")).first()[0] or 0


def salt() -> Column:
    """Return a partition-based salt below `NUM_SALTS` that can spread even duplicate rows."""
    return spark_partition_id() % NUM_SALTS


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join, salted to spread each key's `rows` across tasks."""
    all_salts = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    salt_col = "_salt"
    while salt_col in map(str.lower, rows.columns + lookup.columns):
        salt_col = f"_{salt_col}"
    replicated = lookup.withColumn(salt_col, all_salts).hint("merge")
    return (
        rows.withColumn(salt_col, salt())
        .join(replicated, [*keys, salt_col], how)
        .drop(salt_col)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
    known_bytes: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a materialized `lookup` if it fits in `max_bytes`, else use a salted join."""
    if (
        measure_json_bytes(lookup) if known_bytes is None else known_bytes
    ) <= max_bytes:
        return rows.join(broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how)
