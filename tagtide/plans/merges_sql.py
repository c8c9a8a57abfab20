"""DuckDB SQL equivalents of the queries in `merges`."""

from tagtide.plans.shared_sql import (
    LAST_DELIVERIES,
    PARSED_FEED,
    POST_HASHTAGS,
    explode_windows,
    period_start_sql,
)

_DELETED_IDS = f"(SELECT deleted_id FROM {PARSED_FEED} WHERE deleted_id IS NOT NULL)"

MERGE_FEED_INTO_POSTS = f"""
    WITH fed AS (
        FROM {PARSED_FEED} WHERE reason IS NULL AND post_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, line_id DESC) = 1
    )
    SELECT post_id, coalesce(fed.text, kept.text) AS text,
        CASE WHEN fed.text IS NULL THEN 'stored' WHEN kept.text IS NULL THEN 'inserted'
             ELSE 'updated' END AS origin
    FROM {LAST_DELIVERIES} AS kept FULL JOIN fed USING (post_id)
    WHERE post_id NOT IN {_DELETED_IDS}
"""

UPSERT_HASHTAG_TOTALS = f"""
    SELECT hashtag, sum(uses)::BIGINT AS hashtag_count, min(hour) AS first_load,
        max(hour) AS last_load, arg_max(uses, hour) AS last_load_count
    FROM (
        SELECT hashtag, {period_start_sql(3600, "received_at")} AS hour, count(*) AS uses
        FROM {POST_HASHTAGS} GROUP BY ALL
    )
    GROUP BY hashtag
"""

RETRACT_DELETED_POSTS = f"""
    SELECT window_end, hashtag, count(*) AS count_before,
        count(*) FILTER (post_id NOT IN {_DELETED_IDS}) AS count_after
    FROM {explode_windows(POST_HASHTAGS)} GROUP BY window_end, hashtag HAVING count_after < count_before
"""
