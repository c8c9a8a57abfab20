"""DuckDB SQL equivalents of the final results of `lifetime`."""

from tagtide.plans.shared_sql import LINE_HASHTAGS, top, window_counts

STREAM_HASHTAG_TOTALS = f"""
    SELECT hashtag, count(*) AS hashtag_count, max(ts) AS last_seen
    FROM {LINE_HASHTAGS} GROUP BY hashtag
"""

STREAM_LIFETIME_LEADERBOARD = f"""
    WITH intervals AS {window_counts(LINE_HASHTAGS, "hashtag", size=10)},
    totals AS (
        SELECT report_at, hashtag, sum(hashtag_count)::BIGINT AS hashtag_count
        FROM (SELECT DISTINCT window_end AS report_at FROM intervals)
        JOIN intervals ON window_end <= report_at GROUP BY ALL
    )
    FROM {top("totals", "hashtag", within="report_at")}
"""
