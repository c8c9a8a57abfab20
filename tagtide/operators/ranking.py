"""Top-k rankings. Ties are always broken by token in ascending UTF-8 byte order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from tagtide.functions import ColumnOrName
from tagtide.functions.clock import Windowing, floor_to
from tagtide.operators.counts import count_column_name

TOP = 10

_TICKS_PER_BLOCK = 160


def first_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group in the given order, numbered in `rank`.

    Spark applies the limit on both sides of the shuffle, so each task emits at most `k` rows
    per group, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("rank", row_number).where(col("rank") <= k)
    other_cols = [name for name in df.columns if name not in (*group_cols, "rank")]
    return top_rows.select(*group_cols, col("rank").cast("bigint"), *other_cols)


def top_k(
    counts: DataFrame,
    group_cols: Sequence[str],
    token_col: str,
    k: int = TOP,
    by: str | None = None,
) -> DataFrame:
    """Return the top `k` tokens of each group, ranked by count or by the `by` column."""
    return first_k(
        counts, group_cols, [desc(by or count_column_name(token_col)), token_col], k
    )


def overall_top_k(
    tokens: DataFrame, token_col: str, k: int, weight: str | None = None
) -> dict[str, int]:
    """Collect the global top `k` tokens by row count or total `weight`, in descending order."""
    counts = tokens.groupBy(token_col).agg(F.sum(weight or lit(1)).alias("count"))
    return dict(counts.orderBy(desc("count"), token_col).limit(k).collect())


def top_k_for_long_windows(
    panes: DataFrame, token_col: str, windowing: Windowing, k: int = TOP
) -> DataFrame:
    """Compute the exact top `k` per window from `pane_counts`, for windows of hundreds of panes.

    Exploding every count to every window would multiply the vocabulary by the number of panes.
    A token's count changes only when one of its panes enters or leaves, so it reduces to a few
    constant-count intervals from a `first` to a `last` window. Among intervals with the same
    bounds, only the top `k` can rank. They are pruned once whole and again after being split into
    blocks of windows, so the number of rows left to explode is independent of vocabulary size.
    """
    count_col = count_column_name(token_col)
    slide = windowing.slide
    entry_delta = struct(col("pane_end").alias("first"), col(count_col).alias("change"))
    exit_delta = struct(
        (col("pane_end") + windowing.size).alias("first"),
        (-col(count_col)).alias("change"),
    )
    running_window = Window.partitionBy(token_col).orderBy("first")
    intervals = (
        panes.select(token_col, inline(array(entry_delta, exit_delta)))
        .select(
            "first",
            (lead("first").over(running_window) - slide).alias("last"),
            token_col,
            F.sum("change").over(running_window).alias(count_col),
        )
        .where((col("first") <= col("last")) & (col(count_col) > 0))
    )

    block_length = math.isqrt(windowing.panes) * slide
    block_starts = sequence(floor_to("first", block_length), "last", lit(block_length))
    block_intervals = (
        top_k(intervals, ["first", "last"], token_col, k)
        .withColumn("block", explode(block_starts))
        .withColumn("first", greatest("first", "block"))
        .withColumn("last", least("last", col("block") + (block_length - slide)))
    )
    window_end = explode(sequence("first", "last", lit(slide))).alias("window_end")
    candidates = top_k(block_intervals, ["first", "last"], token_col, k).select(
        window_end, token_col, count_col
    )
    return top_k(candidates, ["window_end"], token_col, k)


def running_top_k(
    totals: DataFrame, time_col: str, token_col: str, time_range: range, k: int = TOP
) -> DataFrame:
    """Return the top `k` at each time in `totals`, carrying each token's maximum total forward.

    `time_range` covers the possible values of `time_col`. Only each time's own top `k` can ever
    rank, so `totals` should be pruned to those and materialized. The top `k` of a prefix are among
    the top `k` of its parts, so blocks of times can be processed recursively and in parallel.
    """
    tick = ((col(time_col) - time_range.start) / time_range.step).cast("bigint")
    changes = totals.select(tick.alias("tick"), token_col, count_column_name(token_col))
    next_ticks = changes.select((col("tick") + 1).alias("tick")).distinct()
    top_tokens = _top_k_before_tick(
        next_ticks, changes, len(time_range) + 1, token_col, k
    )
    tick_time = (col("tick") - 1) * time_range.step + time_range.start
    return top_tokens.select(
        tick_time.alias(time_col), "rank", token_col, count_column_name(token_col)
    )


def _top_k_before_tick(
    ticks: DataFrame, changes: DataFrame, n_ticks: int, token_col: str, k: int
) -> DataFrame:
    """For each tick, return the top `k` among the changes at all earlier ticks."""
    count_col = count_column_name(token_col)
    block = floor(col("tick") / _TICKS_PER_BLOCK)

    def top_k_per_tick(df: DataFrame) -> DataFrame:
        max_counts = df.groupBy("tick", token_col).agg(
            F.max(count_col).alias(count_col)
        )
        return top_k(max_counts, ["tick"], token_col, k)

    candidates = changes.select(
        block.alias("block"), col("tick").alias("since"), token_col, count_col
    )
    if n_ticks > _TICKS_PER_BLOCK:
        blocks = ticks.select(block.alias("tick")).distinct()
        n_blocks = math.ceil(n_ticks / _TICKS_PER_BLOCK)
        block_changes = top_k_per_tick(changes.withColumn("tick", block))
        prefix_top_k = _top_k_before_tick(blocks, block_changes, n_blocks, token_col, k)
        candidates = candidates.union(
            prefix_top_k.select("tick", lit(-1), token_col, count_col)
        )
    joined = ticks.withColumn("block", block).join(candidates, "block")
    return top_k_per_tick(joined.where(col("since") < col("tick")))
