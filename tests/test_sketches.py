"""Test that estimates stay within their error bounds on edge cases and saturated sketches."""

import math
import random

import pytest

from tagtide.plans import sketches, sketches_sql
from tagtide.streaming import estimates
from tests.bounds import (
    assert_distinct_hashtags,
    assert_heavy_words,
    is_within_tolerance,
)
from tests.support import run_duckdb_query, append_rows, line, post, collect_sorted_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write synthetic posts with enough words, hashtags and accounts to saturate every sketch."""
    rng = random.Random(4)
    input_dir = tmp_path_factory.mktemp("crowded")
    posts, lines = [], []
    for n in range(30_000):
        popular_tags = (f"#t{int(rng.paretovariate(0.7))}" for _ in range(2))
        text = " ".join(
            [
                *popular_tags,
                f"#once{n}",
                *(f"w{rng.randrange(10**6)}" for _ in range(3)),
            ]
        )
        second = rng.uniform(-40, 40)
        posts.append(
            post(n, second, text, second + rng.expovariate(0.2), rng.randrange(20_000))
        )
        lines.append(line(second, text))
    for part in range(3):
        append_rows(input_dir, "posts", posts[part::3])
        append_rows(input_dir, "socket_lines", lines[part::3])
    terms = [f"#{prefix}{n}" for prefix in ("t", "once", "never") for n in range(200)]
    append_rows(
        input_dir, "feed_selections", [(1, None, None, [*terms, "plain", None], False)]
    )
    return str(input_dir)


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def pair_estimates_with_exact(result_df, input_dir, exact_sql, n_exact_cols):
    """Assert the first `n_exact_cols` columns match; return the rest as (estimated, exact) pairs."""
    approx_rows = collect_sorted_rows(result_df)
    exact_rows = collect_sorted_rows(run_duckdb_query(input_dir, exact_sql))
    assert exact_rows
    assert [row[:n_exact_cols] for row in approx_rows] == [
        row[:n_exact_cols] for row in exact_rows
    ]
    return [
        (approx[n_exact_cols:], exact[n_exact_cols:])
        for approx, exact in zip(approx_rows, exact_rows)
    ]


def test_distinct_words(spark, tables):
    result_df = sketches.approx_distinct_words(spark, tables)
    for approx_row, exact_row in pair_estimates_with_exact(
        result_df, tables, sketches_sql.EXACT_DISTINCT_WORDS, 3
    ):
        assert all(
            is_within_tolerance(estimate, exact, 0.05, 3)
            for estimate, exact in zip(approx_row, exact_row)
        )


def test_hashtag_reach(spark, tables):
    result_df = sketches.approx_hashtag_reach(spark, tables)
    for (estimate,), (exact,) in pair_estimates_with_exact(
        result_df, tables, sketches_sql.EXACT_HASHTAG_REACH, 2
    ):
        assert is_within_tolerance(estimate, exact, 0.05, 1)
        assert (estimate == 0) == (exact == 0)


def test_tracked_counts_are_never_underestimated(spark, tables):
    result_df = sketches.approx_hashtag_counts(spark, tables)
    errors = []
    for approx_row, exact_row in pair_estimates_with_exact(
        result_df, tables, sketches_sql.EXACT_TRACKED_COUNTS, 1
    ):
        (estimate, total), (exact, exact_total) = approx_row, exact_row
        assert total == exact_total
        errors.append((estimate - exact) / total)
    assert 0 <= min(errors) <= max(errors) <= 0.001
    assert sum(error <= 0.0001 for error in errors) >= 0.99 * len(errors)


def test_audience_overlap(spark, tables):
    result_df = sketches.approx_audience_overlap(spark, tables)
    pairs = pair_estimates_with_exact(
        result_df, tables, sketches_sql.EXACT_AUDIENCE_OVERLAP, 2
    )
    assert len(pairs) == math.comb(50, 2)
    for (intersection, union), (exact_intersection, exact_union) in pairs:
        assert 0 <= intersection <= union
        assert max(
            abs(intersection - exact_intersection), abs(union - exact_union)
        ) <= max(exact_union / 10, 3)


def test_audience_overlap_handles_empty_audiences(spark, tmp_path):
    append_rows(
        tmp_path, "posts", [post(1, 0, "#a #b", user_id=None), post(2, 0, "#c")]
    )
    overlaps = collect_sorted_rows(
        sketches.approx_audience_overlap(spark, str(tmp_path))
    )
    assert overlaps == [("#a", "#b", 0, 0), ("#a", "#c", 0, 1), ("#b", "#c", 0, 1)]


def test_delay_quantiles(spark, tables):
    result_df = sketches.approx_delay_quantiles(spark, tables)
    for approx_row, (delays,) in pair_estimates_with_exact(
        result_df, tables, sketches_sql.SORTED_DELAYS, 1
    ):
        n, *quantiles, max_delay = approx_row
        assert (n, max_delay) == (len(delays), delays[-1])
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((q - 0.002) * n)
            max_rank = math.ceil((q + 0.002) * n)
            assert value in delays[max(min_rank - 1, 0) : max_rank]


def test_streaming_distinct_hashtags(spark, tables):
    assert_distinct_hashtags(estimates.approx_distinct_hashtags(spark, tables), tables)


def test_streaming_heavy_hitter_words(spark, tables):
    assert_heavy_words(estimates.approx_heavy_words(spark, tables), tables)
