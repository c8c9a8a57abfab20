"""DuckDB reference queries for `feed`."""

from tagtide.plans.shared_sql import PARSED_FEED, period_start_sql

FEED_PARSE_POSTS = f"""
    SELECT line_id, post_id, ts, user_id, text, lang, lon, lat
    FROM {PARSED_FEED} WHERE reason IS NULL
"""

FEED_REJECTS = (
    f"SELECT line_id, reason, raw FROM {PARSED_FEED} WHERE reason IS NOT NULL"
)

FEED_CONNECTION_HEALTH = f"""
    WITH minutes AS (
        SELECT connection_id, {period_start_sql(60, "received_at")} AS minute_start,
            count(*) FILTER (reason IS NULL) AS n_posts,
            count(*) FILTER (trim(raw, ' ') = '') AS n_blank,
            count(*) FILTER (reason = 'malformed' AND trim(raw, ' ') <> '') AS n_malformed,
            count(*) FILTER (reason <> 'malformed') AS n_other,
            coalesce(max(track), 0) AS track
        FROM {PARSED_FEED} GROUP BY ALL
    ), totals AS (
        SELECT *, max(track) OVER (PARTITION BY connection_id ORDER BY minute_start) AS total
        FROM minutes
    )
    SELECT * EXCLUDE (track, total),
        total - lag(total, 1, 0) OVER (PARTITION BY connection_id ORDER BY minute_start) AS withheld
    FROM totals
"""

FEED_OUTAGES = f"""
    WITH gaps AS (
        SELECT lag(received_at) OVER (ORDER BY received_at) AS last_before,
            received_at AS first_after
        FROM (SELECT DISTINCT received_at FROM feed_lines)
    )
    SELECT *, epoch_us(first_after) - epoch_us(last_before) AS gap_micros,
        len(generate_series({period_start_sql(10, "last_before")} + 40, {period_start_sql(10, "first_after")}, 10))
            AS empty_windows
    FROM gaps WHERE gap_micros > 10000000
"""
