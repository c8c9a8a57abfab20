from datetime import date

import pytest
from pyspark.sql.functions import struct, unix_seconds

from tagtide.functions.clock import TREND_WINDOWS, Windowing, utc_date, format_utc
from tests.support import START_EPOCH_SECONDS, at, evaluate_expression


def test_boundary_timestamp_belongs_to_next_pane(spark):
    timestamps = [
        at(0),
        at(9.999999),
        at(10),
        at(-START_EPOCH_SECONDS - 0.5),
        at(-START_EPOCH_SECONDS - 10.5),
    ]
    pane_ends = evaluate_expression(
        spark, TREND_WINDOWS.pane_end("x"), "TIMESTAMP", timestamps
    )
    assert pane_ends == [
        START_EPOCH_SECONDS + 10,
        START_EPOCH_SECONDS + 10,
        START_EPOCH_SECONDS + 20,
        0,
        -10,
    ]


def test_dates_and_formatted_timestamps_use_utc(spark):
    expression = struct(utc_date("x"), format_utc(unix_seconds("x")))
    assert evaluate_expression(
        spark, expression, "TIMESTAMP", [at(0), at(-1), at(-START_EPOCH_SECONDS - 1)]
    ) == [
        (date(2024, 1, 1), "2024-01-01 00:00:00"),
        (date(2023, 12, 31), "2023-12-31 23:59:59"),
        (date(1969, 12, 31), "1969-12-31 23:59:59"),
    ]


@pytest.mark.parametrize(("size", "slide"), [(25, 10), (10, 0), (0, 10), (5, 10)])
def test_window_size_must_be_positive_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple of slide"):
        Windowing(size, slide)
