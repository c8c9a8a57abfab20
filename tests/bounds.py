"""Assertions that the streaming estimates stay within their error bounds."""

from pyspark.sql import DataFrame

from tagtide.streaming import estimates_sql
from tests.support import run_duckdb_query, collect_sorted_rows


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float, abs_tol: int
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def assert_distinct_hashtags(result: DataFrame, data_dir: str) -> None:
    actual = collect_sorted_rows(result)
    expected = collect_sorted_rows(
        run_duckdb_query(data_dir, estimates_sql.EXACT_DISTINCT_HASHTAGS)
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for (_, *estimates), (_, *exact_counts) in zip(actual, expected):
        assert min(estimates) >= 1
        assert all(
            is_within_tolerance(estimate, exact, 0.05, 1)
            for estimate, exact in zip(estimates, exact_counts)
        )


def assert_heavy_words(result: DataFrame, data_dir: str) -> None:
    counts = collect_sorted_rows(
        run_duckdb_query(data_dir, estimates_sql.EXACT_HOURLY_WORD_COUNTS)
    )
    exact = {(hour, word): (count, total) for hour, word, count, total in counts}
    actual = collect_sorted_rows(result)
    heavy_hitters = {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for hour, word, estimate, total in actual:
        count, exact_total = exact[hour, word]
        assert total == exact_total
        assert abs(estimate - count) <= 0.001 * total <= count
