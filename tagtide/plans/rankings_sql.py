"""DuckDB SQL equivalents of the queries in `rankings`."""

from tagtide.plans.shared_sql import (
    FIRST_DELIVERY_HASHTAGS,
    LINE_HASHTAG_COUNTS,
    LINE_HASHTAGS,
    HAS_VALID_COORDINATES,
    POST_HASHTAG_COUNTS,
    POST_HASHTAGS,
    TOP_LINE_HASHTAGS,
    register_estimates_sql,
    explode_windows,
    period_start_sql,
    top,
    window_counts,
)

SLIDING_HASHTAG_COUNTS = f"FROM {POST_HASHTAG_COUNTS}"

TOP_HASHTAGS = f"FROM {top(POST_HASHTAG_COUNTS, 'hashtag')}"

LONG_WINDOW_TOP_HASHTAGS = f"""
    FROM {top(window_counts(LINE_HASHTAGS, "hashtag", size=3600), "hashtag")}
"""

TOP_HASHTAGS_BY_AREA = f"""
    WITH counts AS (
        SELECT least(floor(lon / 10) * 10, 170)::BIGINT AS cell_west,
            least(floor(lat / 10) * 10, 80)::BIGINT AS cell_south,
            {period_start_sql(3600)} AS hour_start, hashtag, count(*) AS hashtag_count
        FROM {FIRST_DELIVERY_HASHTAGS} WHERE {HAS_VALID_COORDINATES} GROUP BY ALL
    )
    FROM {top("counts", "hashtag", within="cell_west, cell_south, hour_start")}
"""

TOP_HASHTAGS_BY_AUTHORS = f"""
    WITH authors AS (
        SELECT window_end, hashtag, user_id, count(*) AS uses
        FROM {explode_windows(POST_HASHTAGS)} WHERE user_id IS NOT NULL GROUP BY ALL
    ), counts AS (
        SELECT window_end, hashtag, count(*) AS n_authors, sum(uses)::BIGINT AS hashtag_count,
            max(uses) AS top_author_count
        FROM authors GROUP BY ALL
    )
    FROM {top("counts", "hashtag", by="n_authors")}
"""

RANK_CHANGES = f"""
    WITH ranked AS (SELECT window_end, hashtag, rank FROM {TOP_LINE_HASHTAGS}),
    earlier AS (SELECT window_end + 10 AS window_end, hashtag, rank AS previous_rank FROM ranked)
    SELECT window_end, hashtag, rank, previous_rank,
        CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
             WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
             ELSE 'same' END AS movement
    FROM ranked FULL JOIN earlier USING (window_end, hashtag)
"""

TOP_TEN_STREAKS = f"""
    WITH ranked AS (
        SELECT *, window_end - 10 * row_number() OVER (PARTITION BY hashtag ORDER BY window_end)
            AS streak
        FROM {TOP_LINE_HASHTAGS}
    )
    SELECT hashtag, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
        count(*) AS n_windows, min(rank) AS best_rank, max(hashtag_count) AS peak_count
    FROM ranked GROUP BY hashtag, streak
"""

TREND_REPORT_TEXT = f"""
    WITH reports AS (
        SELECT window_end,
            [
                '----------- ' || epoch_ms(window_end * 1000) || ' -----------',
                '*** Top 10 Hashtags ***'
            ] || list(hashtag || '|' || hashtag_count ORDER BY rank) || [
                'distinct since start: ' || max(lifetime_estimate),
                'distinct in window: ' || max(window_estimate)
            ] AS report
        FROM {TOP_LINE_HASHTAGS} JOIN {register_estimates_sql(LINE_HASHTAG_COUNTS)} USING (window_end)
        GROUP BY window_end
    )
    SELECT window_end, generate_subscripts(report, 1) AS line_no, unnest(report) AS report_line
    FROM reports
"""
