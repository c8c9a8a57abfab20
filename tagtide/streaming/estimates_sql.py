"""DuckDB reference queries for the exact counts that `estimates` approximates."""

from tagtide.plans.registers_sql import REGISTER_ERROR_AUDIT
from tagtide.plans.shared_sql import LINE_WORDS, period_start_sql

EXACT_DISTINCT_HASHTAGS = f"""
    SELECT window_end, window_exact, lifetime_exact FROM ({REGISTER_ERROR_AUDIT})
"""

EXACT_HOURLY_WORD_COUNTS = f"""
    SELECT *, sum(word_count) OVER (PARTITION BY hour_start)::BIGINT AS total_words
    FROM (
        SELECT {period_start_sql(3600)} AS hour_start, word, count(*) AS word_count
        FROM {LINE_WORDS} GROUP BY ALL
    )
"""
