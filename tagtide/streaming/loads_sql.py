"""DuckDB SQL equivalents of the final results of `loads`."""

from tagtide.plans.shared_sql import (
    TEXT_WORDS,
    explode_windows,
    period_start_sql,
    register,
    top,
)

_LOAD = f"{period_start_sql(600, 'received_at')} AS load_start"
_WORDS = explode_windows(
    f"(SELECT ts, {_LOAD}, unnest({TEXT_WORDS}) AS token FROM posts)"
)
_OCCURRENCES = f"""(
    SELECT 'words' AS report, * FROM {_WORDS}
    UNION ALL
    SELECT 'hashtags', * FROM {_WORDS} WHERE contains(token, '#')
)"""

STREAM_BOUNDED_LATENESS = f"""
    WITH loads AS (
        SELECT {_LOAD}, max({period_start_sql(1)}) - 60 AS closes FROM posts GROUP BY ALL
    ), uses AS (
        SELECT *, (SELECT min(load_start) FROM loads WHERE window_end <= closes) AS closed_by
        FROM {_OCCURRENCES}
    ), counts AS (
        SELECT report, window_end, token, count(*) AS token_count,
            sum(count(*)) OVER (PARTITION BY report, window_end)::BIGINT AS window_total, closed_by
        FROM uses WHERE closed_by IS NULL OR load_start <= closed_by
        GROUP BY report, window_end, token, closed_by
    )
    FROM {top("counts", "token", within="report, window_end")}
"""

STREAM_LIVE_REPORTS = f"""
    WITH counts AS (
        SELECT loads.load_start, report, window_end, token, count(*) AS token_count
        FROM {_OCCURRENCES} uses
        JOIN (SELECT DISTINCT {_LOAD} FROM posts) loads ON uses.load_start <= loads.load_start
        GROUP BY ALL
    ), entries AS (
        SELECT *, token || '|' || token_count AS entry
        FROM {top("counts", "token", within="load_start, report, window_end")}
    ), lists AS (
        SELECT load_start, window_end,
            string_agg(entry, ' ' ORDER BY rank) FILTER (report = 'words') AS top_words,
            coalesce(string_agg(entry, ' ' ORDER BY rank) FILTER (report = 'hashtags'), '')
                AS top_hashtags
        FROM entries GROUP BY load_start, window_end
    ), estimates AS (
        SELECT load_start, window_end,
            1::BIGINT << max({register("token")}) FILTER (report = 'hashtags') AS window_estimate
        FROM counts GROUP BY load_start, window_end
    ), reports AS (
        SELECT *, max(window_estimate) OVER (PARTITION BY load_start ORDER BY window_end)
            AS lifetime_estimate
        FROM lists JOIN estimates USING (load_start, window_end)
    )
    SELECT min(load_start) AS load_start, * EXCLUDE (load_start) FROM reports GROUP BY ALL
"""
