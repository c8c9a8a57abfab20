"""DuckDB reference queries for `archive`."""

from tagtide.plans.shared_sql import (
    LAST_DELIVERIES,
    HAS_VALID_COORDINATES,
    POST_HASHTAG_COUNTS,
    top,
)

BACKFILL_TOP_HASHTAGS = f"""
    SELECT *, floor(window_end / 3600)::BIGINT * 3600 AS hour_start
    FROM {top(POST_HASHTAG_COUNTS, "hashtag")}
"""

ARCHIVE_POSTS = f"""
    SELECT post_id, ts, received_at, user_id, text, lang,
        CASE WHEN located THEN lon END AS lon, CASE WHEN located THEN lat END AS lat,
        deliveries, make_timestamp(epoch_us(ts))::DATE AS post_date
    FROM (SELECT *, {HAS_VALID_COORDINATES} AS located FROM {LAST_DELIVERIES})
"""
