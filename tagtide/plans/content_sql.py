"""DuckDB reference queries for `content`."""

from tagtide.plans.shared_sql import (
    FIRST_DELIVERIES,
    FIRST_DELIVERY_HASHTAGS,
    content_words,
    period_start_sql,
    top,
)

CONTENT_WORDS_BY_LANGUAGE = f"""
    WITH counts AS (
        SELECT lang, {period_start_sql(60)} AS minute_start, word, count(*) AS word_count
        FROM {content_words("posts")} GROUP BY ALL
    )
    FROM {top("counts", "word", within="lang, minute_start")}
"""

TREND_CONTEXT_WORDS = f"""
    WITH uses AS (
        SELECT DISTINCT post_id, {period_start_sql(3600)} AS hour_start, hashtag
        FROM {FIRST_DELIVERY_HASHTAGS}
    ), usage AS (
        SELECT hour_start, hashtag, count(*) AS hashtag_count FROM uses GROUP BY ALL
    ), together AS (
        SELECT hour_start, hashtag, word, count(DISTINCT post_id) AS post_count
        FROM uses
        JOIN {top("usage", "hashtag", within="hour_start")} USING (hour_start, hashtag)
        JOIN {content_words(FIRST_DELIVERIES)} USING (post_id)
        GROUP BY ALL
    )
    SELECT hour_start, hashtag, rank AS word_rank, word, post_count
    FROM {top("together", "word", within="hour_start, hashtag", by="post_count", k=5)}
"""
