import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tagtide.functions.clock import Windowing
from tagtide.operators.counts import pane_counts, running_counts, window_counts
from tagtide.operators.ranking import running_top_k, top_k, top_k_for_long_windows
from tagtide.operators.running import generate_series, with_running_aggregates
from tagtide.plans.topic import topic_offset_audit
from tagtide.plans.topic_sql import TOPIC_OFFSET_AUDIT
from tagtide.plans.words import sql_over_counts, top_words_by_window_size
from tests import brute_force
from tests.support import (
    START_EPOCH_SECONDS,
    assert_tables_equal,
    at,
    run_duckdb_query,
    create_dataframe,
    append_rows,
    line,
    collect_sorted_rows,
)


def generate_word_occurrences(seconds: int, n: int = 1500) -> list[tuple[float, str]]:
    """Generate (epoch seconds, word) pairs before and after the Unix epoch.

    One hot key accounts for about a third of the rows. The other words drift over time and
    produce tied counts.
    """
    rng = random.Random(seconds)
    times = [rng.randrange(-seconds, seconds) / 2 for _ in range(n)]
    drifting_words = [
        f"w{int(40 * time / seconds) + rng.randrange(30)}" for time in times
    ]
    return [
        (time, "hot" if rng.random() < 1 / 3 else word)
        for time, word in zip(times, drifting_words)
    ]


def create_tokens_df(spark, occurrences):
    rows = [
        (at(epoch_seconds - START_EPOCH_SECONDS), word)
        for epoch_seconds, word in occurrences
    ]
    return create_dataframe(spark, "ts TIMESTAMP, word STRING", rows)


@pytest.mark.parametrize(("size", "slide"), [(30, 10), (20, 10), (2, 2), (210, 7)])
def test_window_counts_match_brute_force(spark, size, slide):
    occurrences = generate_word_occurrences(600)
    windows = brute_force.window_counts(occurrences, size, slide)
    expected = sorted(
        (end, *entry) for end, counts in windows.items() for entry in counts.items()
    )
    actual_df = window_counts(
        create_tokens_df(spark, occurrences), "word", Windowing(size, slide)
    )
    assert collect_sorted_rows(actual_df) == expected


def test_top_k_breaks_ties_by_utf8_byte_order(spark):
    sorted_words = ["", "B", "a", "é", "\uffff", "\U0001f600"]
    counts_df = create_dataframe(
        spark,
        "g INT, word STRING, word_count INT",
        [(0, w, 1) for w in sorted_words[::-1]],
    )
    assert [
        row[2] for row in collect_sorted_rows(top_k(counts_df, ["g"], "word", k=5))
    ] == sorted_words[:5]


@pytest.mark.parametrize(("size", "slide"), [(3600, 10), (370, 10), (5, 5)])
def test_top_k_for_long_windows_matches_brute_force(spark, size, slide):
    occurrences = generate_word_occurrences(9000)
    windowing = Windowing(size, slide)
    panes_df = pane_counts(create_tokens_df(spark, occurrences), "word", windowing)
    expected = brute_force.top(brute_force.window_counts(occurrences, size, slide), k=3)
    assert (
        collect_sorted_rows(top_k_for_long_windows(panes_df, "word", windowing, k=3))
        == expected
    )


@pytest.mark.parametrize("seconds", [600, 20_000, 600_000])
def test_running_top_k_matches_brute_force(spark, seconds):
    occurrences = generate_word_occurrences(seconds, n=600)
    panes = brute_force.window_counts(occurrences, 10, 10)
    pane_ends = sorted(panes)
    cumulative_counts = dict(
        zip(pane_ends, accumulate((panes[end] for end in pane_ends), Counter.__add__))
    )

    totals_df = running_counts(
        create_tokens_df(spark, occurrences), "word", Windowing(10, 10)
    )
    times = range(pane_ends[0], pane_ends[-1] + 1, 10)
    assert collect_sorted_rows(
        running_top_k(totals_df, "pane_end", "word", times, k=3)
    ) == brute_force.top(cumulative_counts, 3)


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_accumulate_across_blocks_and_gaps(spark, include_current):
    positions = [-30, -29, -1, 0, 9, 10, 500, 501]
    df = create_dataframe(
        spark,
        "g INT, place INT, n BIGINT",
        [(g, p, 1) for g in (0, 1) for p in positions],
    )
    actual_df = with_running_aggregates(
        df, {"total": (F.sum, "n")}, "place", 10, ["g"], include_current
    )
    totals = [*range(1, 9)] if include_current else [None, *range(1, 8)]
    assert collect_sorted_rows(actual_df) == [
        (g, p, 1, total) for g in (0, 1) for p, total in zip(positions, totals)
    ]


def test_generate_series_fills_long_range(spark):
    bounds_df = create_dataframe(spark, "t BIGINT", [(-30,), (250_000,)])
    assert collect_sorted_rows(generate_series(bounds_df, "t", 10)) == [
        (t,) for t in range(-30, 250_001, 10)
    ]
    assert collect_sorted_rows(generate_series(bounds_df.limit(0), "t", 10)) == []


def test_offset_audit_is_independent_of_block_size(spark, odd_dir):
    audit_df = topic_offset_audit(spark, odd_dir, offsets_per_block=4)
    assert_tables_equal(audit_df, run_duckdb_query(odd_dir, TOPIC_OFFSET_AUDIT))


def test_window_sizes_slide_and_k_are_configurable(spark, tmp_path):
    append_rows(tmp_path, "socket_lines", [line(0, "a a"), line(5, "b")])
    actual_df = top_words_by_window_size(
        spark, str(tmp_path), sizes=(5, 10), slide=5, k=1
    )
    assert collect_sorted_rows(actual_df) == [
        (5, START_EPOCH_SECONDS + 5, 1, "a", 2, True),
        (5, START_EPOCH_SECONDS + 10, 1, "b", 1, False),
        (10, START_EPOCH_SECONDS + 5, 1, "a", 2, True),
        (10, START_EPOCH_SECONDS + 10, 1, "a", 2, False),
        (10, START_EPOCH_SECONDS + 15, 1, "b", 1, False),
    ]


def test_each_sql_run_replaces_count_tables(spark, tmp_path):
    statement = (
        "SELECT (SELECT count(DISTINCT word) FROM words), max(hashtag) FROM hashtags"
    )
    for name, text, expected in [("one", "#a b", (2, "#a")), ("two", "#c", (1, "#c"))]:
        append_rows(tmp_path / name, "socket_lines", [line(0, text)])
        assert collect_sorted_rows(
            sql_over_counts(spark, str(tmp_path / name), statement)
        ) == [expected]
