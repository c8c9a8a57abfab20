"""Token counts over tumbling and sliding windows of `ts`.

`token` names the column to count, such as "word" or "hashtag". Its count is `<token>_count`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from tagtide.functions.clock import Windowing, floor_to, period_start

WINDOWS_PER_BLOCK = 12


@dataclass(frozen=True)
class Measure:
    """An SQL `aggregate` over a window's rows, optionally filtered by a `where` predicate.

    The predicate may contain a `{window_end}` placeholder.
    """

    aggregate: str = "count(*)"
    where: str = "true"


OCCURRENCES = Measure()


def count_column_name(token_col: str) -> str:
    """Return the name of the count column for a token column."""
    return f"{token_col}_count"


def window_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    windowing: Windowing,
    max_lateness: int | None = None,
) -> DataFrame:
    """Aggregate `measures` by `window_end` and `keys`, keeping rows where the first is non-zero."""
    blocks = block_totals(df, keys, measures, windowing, max_lateness)
    return explode_blocks_to_windows(blocks, [*measures], windowing)


def block_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    windowing: Windowing,
    max_lateness: int | None = None,
) -> DataFrame:
    """Aggregate `measures` by `block_start` and `keys` into arrays with one element per window.

    Grouping by a sliding window would copy every row to each of its windows. This groups by a
    block of consecutive windows with one counter for each, so most rows are hashed once, and a
    key is shuffled and stored in streaming state once per block.

    For streams, use update output mode. Late rows are always counted unless `max_lateness` sets a
    watermark, which allows state eviction that many seconds behind the latest event time.
    """
    size, slide = windowing.size, windowing.slide
    block_length = slide * WINDOWS_PER_BLOCK
    block_starts = sequence(
        floor_to("_first_end", block_length), "_last_end", lit(block_length)
    )
    bucketed = (
        df.withColumn("_first_end", windowing.pane_end("ts"))
        .withColumn("_last_end", col("_first_end") + (size - slide))
        .withColumn("_block", explode(block_starts))
        .withColumn("_block_time", timestamp_seconds("_block"))
    )
    if max_lateness is not None:
        delay = max_lateness + block_length + size
        bucketed = bucketed.withWatermark("_block_time", f"{delay} seconds")

    def build_aggregate_sql(measure: Measure, offset: int) -> str:
        window_end = f"(_block + {offset})"
        in_window = f"{window_end} >= _first_end AND {window_end} <= _last_end"
        predicate = measure.where.format(window_end=window_end)
        return f"{measure.aggregate} FILTER (WHERE {in_window} AND ({predicate}))"

    offsets = range(0, block_length, slide)
    aggregates = (
        expr(
            f"array({', '.join(build_aggregate_sql(measure, offset) for offset in offsets)}) AS `{name}`"
        )
        for name, measure in measures.items()
    )
    blocks = bucketed.groupBy("_block_time", *keys).agg(*aggregates)
    return blocks.select(
        unix_seconds("_block_time").alias("block_start"), *keys, *measures
    )


def block_start(window_end: int, windowing: Windowing) -> int:
    """Return the start of the block that contains `window_end`."""
    return window_end - window_end % (windowing.slide * WINDOWS_PER_BLOCK)


def explode_blocks_to_windows(
    blocks: DataFrame, measures: Sequence[str], windowing: Windowing
) -> DataFrame:
    """Explode `block_totals` into one row per `window_end` where the first measure is non-zero."""
    keys = [name for name in blocks.columns if name not in ("block_start", *measures)]
    return (
        blocks.select("*", posexplode(measures[0]).alias("_place", "_amount"))
        .where("_amount != 0")
        .select(
            expr(f"block_start + _place * {windowing.slide} AS window_end"),
            *keys,
            *(expr(f"`{name}`[_place] AS `{name}`") for name in measures),
        )
    )


def period_totals(
    df: DataFrame,
    seconds: int,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    max_lateness: int | None = None,
) -> DataFrame:
    """Aggregate by `period_start` and `keys`. See `block_totals` for `max_lateness`."""
    bucketed = df.withColumn(
        "period_start", timestamp_seconds(period_start("ts", seconds))
    )
    if max_lateness is not None:
        bucketed = bucketed.withWatermark(
            "period_start", f"{max_lateness + seconds} seconds"
        )
    totals = bucketed.groupBy("period_start", *keys).agg(*aggregates)
    return totals.withColumn("period_start", unix_seconds("period_start"))


def window_counts(
    tokens: DataFrame,
    token_col: str,
    windowing: Windowing,
    max_lateness: int | None = None,
) -> DataFrame:
    """Count occurrences per `window_end` and token in a batch or streaming DataFrame."""
    return window_totals(
        tokens,
        [token_col],
        {count_column_name(token_col): OCCURRENCES},
        windowing,
        max_lateness,
    )


def pane_counts(tokens: DataFrame, token_col: str, windowing: Windowing) -> DataFrame:
    """Count occurrences per `pane_end` and token, leaving at most one row per token and pane."""
    panes = tokens.groupBy(windowing.pane_end("ts").alias("pane_end"), token_col)
    return panes.agg(count("*").alias(count_column_name(token_col)))


def explode_panes_to_windows(panes: DataFrame, windowing: Windowing) -> DataFrame:
    """Explode each row into one per `window_end` whose window contains its `pane_end`."""
    return panes.withColumn("window_end", explode(windowing.window_ends("pane_end")))


def running_counts(
    tokens: DataFrame, token_col: str, windowing: Windowing
) -> DataFrame:
    """Return each token's `pane_count` and cumulative count for every `pane_end` it occurs in."""
    count_col = count_column_name(token_col)
    running_window = Window.partitionBy(token_col).orderBy("pane_end")
    return pane_counts(tokens, token_col, windowing).select(
        "pane_end",
        token_col,
        col(count_col).alias("pane_count"),
        F.sum(count_col).over(running_window).alias(count_col),
    )
