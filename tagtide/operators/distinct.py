"""Per-window and cumulative distinct counts, estimated from mergeable sketches."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, hll_sketch_agg, when

from tagtide.functions import ColumnOrName, registers
from tagtide.functions.clock import DAY
from tagtide.operators.running import with_running_aggregates

# 2**14 registers: 8 kB at most per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14


def hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate values into a HyperLogLog sketch, ignoring nulls and empty strings."""
    return hll_sketch_agg(value, HLL_PRECISION)


def max_registers(
    tokens: DataFrame, keys: Sequence[ColumnOrName], token_col: str
) -> DataFrame:
    """Return the maximum `register` over the tokens in each group."""
    hashed = tokens.select(*keys, registers.hash32(token_col).alias("hash"))
    groups = hashed.groupBy(*hashed.columns[:-1])
    return groups.agg(F.max(registers.trailing_zeros("hash")).alias("register"))


def register_estimates(window_registers: DataFrame) -> DataFrame:
    """Compute `window_estimate` and `lifetime_estimate` from one `register` per `window_end`."""
    aggregates = {"lifetime_register": (F.max, "register")}
    return with_running_aggregates(
        window_registers, aggregates, "window_end", DAY
    ).select(
        "window_end",
        registers.estimate("register").alias("window_estimate"),
        registers.estimate("lifetime_register").alias("lifetime_estimate"),
    )


class LifetimeEstimates:
    """Tracks the cumulative estimate over time, so a running job need not rescan its history.

    There are only 33 possible estimates, so it is enough to store the first window of each.
    """

    def __init__(self, first_windows: Iterable[tuple[int, int]] = ()):
        self.first_windows = dict(first_windows)

    def note(self, estimate: int, window_end: int) -> None:
        """Record a window's estimate, keeping the earliest `window_end` for each value."""
        self.first_windows[estimate] = min(
            window_end, self.first_windows.get(estimate, window_end)
        )

    def catch_up(
        self, read_windows: Callable[[int | None], DataFrame], since: int
    ) -> None:
        """Load each `window_estimate` from `since` onward, or all of them if the state is empty."""
        by_estimate = read_windows(since if self.first_windows else None).groupBy(
            "window_estimate"
        )
        for estimate, window_end in by_estimate.agg(F.min("window_end")).collect():
            self.note(estimate, window_end)

    def at_window_end(self) -> Column:
        """Return the maximum estimate as of a row's `window_end`; null before the first window."""
        end = col("window_end")
        candidates = (
            when(end >= first_end, estimate)
            for estimate, first_end in self.first_windows.items()
        )
        return array_max(array(*candidates).cast("array<bigint>"))
