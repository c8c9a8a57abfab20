"""DuckDB reference queries for the final results of `fan_out`."""

from tagtide.plans.shared_sql import (
    LINE_HASHTAG_COUNTS,
    LINE_WORD_COUNTS,
    MATCHED_POSTS,
    TOP_LINE_HASHTAGS,
    TOPIC_TEXTS,
    register_estimates_sql,
    hashtags,
    explode_windows,
    period_start_sql,
    top,
)

STREAM_FAN_OUT = f"""
    SELECT 'words' AS report, window_end, rank, word AS token, word_count AS amount
    FROM {top(LINE_WORD_COUNTS, "word")}
    UNION ALL
    SELECT 'hashtags', * FROM {TOP_LINE_HASHTAGS}
    UNION ALL
    SELECT 'distinct', window_end, 1, NULL, window_estimate FROM {register_estimates_sql(LINE_HASHTAG_COUNTS)}
"""

STREAM_MERGED_SOURCES = f"""
    WITH texts AS (
        SELECT 'socket' AS source, ts, line AS text FROM socket_lines
        UNION ALL
        SELECT 'topic', ts, text FROM {TOPIC_TEXTS}
    ), counts AS (
        SELECT window_end, hashtag, count(*) AS hashtag_count,
            count(*) FILTER (source = 'socket') AS socket_count,
            count(*) FILTER (source = 'topic') AS topic_count
        FROM {explode_windows(hashtags("texts"))} GROUP BY window_end, hashtag
    )
    FROM {top("counts", "hashtag")}
"""

STREAM_SELECTION_TRENDS = f"""
    WITH counts AS (
        SELECT selection_id, {period_start_sql(60)} AS minute_start, hashtag, count(*) AS hashtag_count
        FROM {hashtags(MATCHED_POSTS)} GROUP BY ALL
    )
    FROM {top("counts", "hashtag", within="selection_id, minute_start")}
"""
