"""DuckDB reference query for `lateness`."""

from tagtide.plans.shared_sql import (
    POST_HASHTAG_COUNTS,
    POST_HASHTAGS,
    explode_windows,
    top,
)

_GRACE_PERIODS = "unnest([0, 10, 60, 600]::BIGINT[]) AS grace_seconds"

GRACE_PERIOD_LOSSES = f"""
    WITH on_time AS (
        SELECT grace_seconds, window_end, hashtag, count(*) AS hashtag_count
        FROM (SELECT *, {_GRACE_PERIODS} FROM {explode_windows(POST_HASHTAGS)})
        WHERE epoch_us(received_at) < (window_end + grace_seconds) * 1000000 GROUP BY ALL
    ), compared AS (
        SELECT grace_seconds, window_end, final.rank, early.rank IS NULL AS missed,
            early.rank IS DISTINCT FROM final.rank AS moved
        FROM (SELECT *, {_GRACE_PERIODS} FROM {top(POST_HASHTAG_COUNTS, "hashtag")}) AS final
        LEFT JOIN {top("on_time", "hashtag", within="grace_seconds, window_end")} AS early
            USING (grace_seconds, window_end, hashtag)
    )
    SELECT grace_seconds, count(DISTINCT window_end) AS n_windows,
        count(DISTINCT window_end) FILTER (moved) AS n_changed_lists,
        count(*) FILTER (moved AND rank = 1) AS n_changed_leaders,
        count(*) FILTER (missed) AS n_missed_entries
    FROM compared GROUP BY grace_seconds
"""
