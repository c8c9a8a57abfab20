"""Time arithmetic in epoch seconds, so results are independent of the session time zone."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tagtide.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def floor_to(number: ColumnOrName, step: int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    return as_column(number) - pmod(number, lit(step))


def period_start(ts: ColumnOrName, seconds: int) -> Column:
    """Truncate `ts` to the start of its UTC period of the given length, in epoch seconds."""
    return floor_to(unix_seconds(ts), seconds)


def periods(epoch_seconds: ColumnOrName, grains: Mapping[str, int]) -> Column:
    """Return an array of (`grain`, `period_start`) structs: one per grain, plus ('all', 0)."""
    starts = {
        grain: floor_to(epoch_seconds, seconds) for grain, seconds in grains.items()
    }
    starts["all"] = lit(0).cast("bigint")
    return array(
        *(
            struct(lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in starts.items()
        )
    )


def micros_between(start_ts: ColumnOrName, end_ts: ColumnOrName) -> Column:
    """Return the number of microseconds from `start_ts` to `end_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def in_time_range(ts: ColumnOrName, start: int, end: int) -> Column:
    """Check whether `ts` is in [start, end), in a form that allows Parquet predicate pushdown."""
    ts = as_column(ts)
    return (ts >= timestamp_seconds(lit(start))) & (ts < timestamp_seconds(lit(end)))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date((period_start(ts, DAY) / DAY).cast("int"))


def format_utc(epoch_seconds: ColumnOrName) -> Column:
    """Format epoch seconds as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", epoch_seconds, epoch).cast("string")


@dataclass(frozen=True)
class Windowing:
    """Half-open sliding windows of `size` seconds, one ending at every multiple of `slide`.

    A window is identified by its end time. A *pane* is the `slide`-second interval between two
    consecutive window ends: each row belongs to exactly one pane, and each window consists of
    `size / slide` complete panes.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.size <= 0 or self.size % self.slide:
            raise ValueError(f"size must be a positive multiple of slide, got {self}")

    @property
    def panes(self) -> int:
        """The number of panes per window, which is also the number of windows per row."""
        return self.size // self.slide

    def pane_end(self, ts: ColumnOrName) -> Column:
        """Return the end of the pane containing `ts`, which is also the end of its first window."""
        return period_start(ts, self.slide) + self.slide

    def window_ends(self, pane_end: ColumnOrName) -> Column:
        """Return an array of the end times of all windows that contain a pane."""
        return array(
            *(
                as_column(pane_end) + offset
                for offset in range(0, self.size, self.slide)
            )
        )


# Trends use 30-second windows sliding every 10 seconds; topics use 2-second tumbling windows.
TREND_WINDOWS = Windowing(size=30, slide=10)
TOPIC_BATCHES = Windowing(size=2, slide=2)
