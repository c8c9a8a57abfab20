"""DuckDB reference queries for the final results of `deliveries`."""

from tagtide.plans.shared_sql import (
    FIRST_DELIVERY_HASHTAGS,
    POST_HASHTAGS,
    explode_windows,
    top,
    window_counts,
)

STREAM_REVISED_WINDOW_COUNTS = f"""
    SELECT window_end, hashtag, count(*) AS hashtag_count, max(received_at) AS last_received_at
    FROM {explode_windows(POST_HASHTAGS)} GROUP BY ALL
"""

STREAM_LATE_POSTS = f"""
    WITH uses AS (
        SELECT *, epoch_us(received_at) >= (window_end + 60) * 1000000 AS late
        FROM {explode_windows(POST_HASHTAGS)}
    ), counts AS (
        SELECT window_end, hashtag, count(*) FILTER (NOT late) AS hashtag_count,
            count(*) FILTER (late) AS late_count
        FROM uses GROUP BY window_end, hashtag HAVING hashtag_count > 0
    )
    FROM {top("counts", "hashtag")}
"""

STREAM_COUNT_ONCE = (
    f"FROM {top(window_counts(FIRST_DELIVERY_HASHTAGS, 'hashtag'), 'hashtag')}"
)
