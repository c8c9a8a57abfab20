"""DuckDB reference queries for the final results of the `trends` jobs."""

from tagtide.plans.shared_sql import (
    LINE_HASHTAG_COUNTS,
    LINE_WORD_COUNTS,
    TOP_LINE_HASHTAGS,
    register_estimates_sql,
    top,
)
from tagtide.plans.topic_sql import BATCH_TOP_WORDS

WORD_TRENDS_JOB = f"FROM {top(LINE_WORD_COUNTS, 'word')}"

HASHTAG_TRENDS_JOB = f"FROM {TOP_LINE_HASHTAGS}"

DISTINCT_HASHTAGS_JOB = f"""
    FROM {TOP_LINE_HASHTAGS} JOIN {register_estimates_sql(LINE_HASHTAG_COUNTS)} USING (window_end)
"""

TOPIC_WORD_TRENDS_JOB = BATCH_TOP_WORDS

STREAM_REPORT_FAILURES = f"""
    SELECT window_end, count(*) AS entries, arg_min(hashtag, rank) AS top_hashtag,
        CASE WHEN is_down THEN 'failed' ELSE 'delivered' END AS status,
        CASE WHEN is_down THEN 'ConnectionError' END AS error_type
    FROM (SELECT *, (window_end % 600 + 600) % 600 < 30 AS is_down FROM {TOP_LINE_HASHTAGS})
    GROUP BY window_end, is_down
"""
