"""Running aggregates and series over time or offset ranges too large for one task or array."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from tagtide.functions.clock import floor_to

# An aggregate function that can also merge its own partial results, such as F.sum or F.max.
Merge = Callable[[str], Column]

_STEPS_PER_ROW = 10_000


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, tuple[Merge, str]],
    order_col: str,
    block_length: int,
    within: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates partitioned by `within` and ordered by `order_col`.

    `order_col` must be an integer column that is unique within each group. `aggregates` maps each
    new column to its function and input column. The range is split into blocks of `block_length`
    that are scanned in parallel. Each block is seeded with one extra row that aggregates all
    preceding blocks, so the cross-block window sorts only one row per block in a single task.
    """
    blocks = df.withColumn("_block", floor_to(order_col, block_length))
    blocks = blocks.withColumns(
        {name: col(source) for name, (_, source) in aggregates.items()}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    block_window = Window.partitionBy(*within).orderBy("_block")
    seed_rows = (
        blocks.groupBy(*within, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(
            *within,
            lead("_block").over(block_window).alias("_block"),
            *(expr.over(block_window).alias(name) for name, expr in agg_exprs.items()),
        )
    )

    running_window = (
        Window.partitionBy(*within, "_block")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where(col(order_col).isNotNull())
        .drop("_block")
    )


def generate_series(df: DataFrame, column: str, step: int) -> DataFrame:
    """Return one row per value from an integer column's min to its max, in increments of `step`."""
    stride = step * _STEPS_PER_ROW
    bounds = df.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    chunks = bounds.withColumn("first", explode(sequence("first", "last", lit(stride))))
    chunks = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "first"
    )
    chunk_end = least("last", col("first") + (stride - step))
    return chunks.select(explode(sequence("first", chunk_end, lit(step))).alias(column))
