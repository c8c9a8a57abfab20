"""DuckDB reference queries for the final results of `episodes`."""

from tagtide.plans.shared_sql import LINE_HASHTAG_COUNTS, LINE_HASHTAGS

STREAM_HASHTAG_SPELLS = f"""
    WITH pauses AS (
        SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY hashtag ORDER BY ts)) AS pause
        FROM {LINE_HASHTAGS}
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 30000000) OVER (PARTITION BY hashtag ORDER BY ts) AS n
        FROM pauses
    )
    SELECT hashtag, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS hashtag_count
    FROM numbered GROUP BY hashtag, n
"""

STREAM_SHARE_ALERTS = f"""
    WITH holding AS (
        SELECT *, sum(hashtag_count) OVER (PARTITION BY window_end) AS total
        FROM {LINE_HASHTAG_COUNTS} QUALIFY 50 * hashtag_count >= total
    ), fading AS (
        SELECT hashtag, window_end + 10 AS closed_at FROM holding
        EXCEPT
        SELECT hashtag, window_end FROM holding
    ), runs AS (
        SELECT holding.*, closed_at,
            min(window_end) FILTER (hashtag_count >= 3 AND 20 * hashtag_count >= total)
                OVER (PARTITION BY holding.hashtag, closed_at) AS opened_at
        FROM holding ASOF JOIN fading ON holding.hashtag = fading.hashtag AND window_end < closed_at
    )
    SELECT hashtag, opened_at, closed_at, max(hashtag_count) AS peak_count
    FROM runs WHERE window_end >= opened_at GROUP BY ALL
"""
