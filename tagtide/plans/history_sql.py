"""DuckDB reference queries for `history`."""

from tagtide.plans.shared_sql import (
    FIRST_DELIVERY_HASHTAGS,
    LINE_HASHTAGS,
    POST_HASHTAGS,
    period_start_sql,
    window_counts,
)

RUNNING_HASHTAG_TOTALS = f"""
    SELECT *, sum(batch_count) OVER (PARTITION BY hashtag ORDER BY batch_end)::BIGINT
        AS hashtag_count
    FROM (
        SELECT {period_start_sql(2)} + 2 AS batch_end, hashtag, count(*) AS batch_count
        FROM {LINE_HASHTAGS} GROUP BY ALL
    )
"""

HASHTAG_ROLLUP = f"""
    SELECT grain, period_start, hashtag, count(*) AS hashtag_count,
        count(DISTINCT post_id) AS post_count
    FROM (
        SELECT post_id, hashtag, unnest(['minute', 'hour', 'day', 'all']) AS grain,
            unnest([{period_start_sql(60)}, {period_start_sql(3600)}, {period_start_sql(86400)}, 0]) AS period_start
        FROM {POST_HASHTAGS}
    )
    GROUP BY ALL
"""

HASHTAG_BURSTS = f"""
    WITH uses AS {FIRST_DELIVERY_HASHTAGS},
    baselines AS (
        SELECT window_end + 30 AS window_end, hashtag, hashtag_count AS earlier
        FROM {window_counts("uses", "hashtag", size=300)}
    )
    SELECT window_end, hashtag, hashtag_count, coalesce(earlier, 0) AS baseline_count,
        10 * hashtag_count / (baseline_count + 1) AS growth
    FROM {window_counts("uses", "hashtag")} LEFT JOIN baselines USING (window_end, hashtag)
    WHERE hashtag_count >= 3 AND 10 * hashtag_count >= 5 * (baseline_count + 1)
"""

DECAYED_HASHTAG_SCORES = f"""
    SELECT hashtag,
        sum(pow(0.5, ((SELECT epoch_us(max(ts)) FROM socket_lines) - epoch_us(ts)) / 3e8)) AS score,
        count(*) AS hashtag_count, max(ts) AS last_seen
    FROM {LINE_HASHTAGS} GROUP BY hashtag
"""

HASHTAG_LIFECYCLE = f"""
    WITH uses AS {FIRST_DELIVERY_HASHTAGS},
    lives AS (
        SELECT hashtag, count(*) AS hashtag_count, min(ts) AS first_seen, max(ts) AS last_seen,
            first(post_id ORDER BY ts, post_id) AS first_post_id
        FROM uses GROUP BY hashtag
    ), peaks AS (
        SELECT hashtag, count(*) AS active_windows, max(hashtag_count) AS peak_count,
            first(window_end ORDER BY hashtag_count DESC, window_end) AS peak_window_end
        FROM {window_counts("uses", "hashtag")} GROUP BY hashtag
    )
    FROM lives JOIN peaks USING (hashtag)
"""
