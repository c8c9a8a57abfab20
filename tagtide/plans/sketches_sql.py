"""DuckDB reference queries for the exact values that `sketches` estimates."""

from tagtide.plans.shared_sql import POST_HASHTAGS, POST_WORDS, period_start_sql

EXACT_DISTINCT_WORDS = f"""
    WITH seen AS (
        SELECT DISTINCT coalesce(lang, 'und') AS lang, {period_start_sql(3600)} AS hour, word
        FROM {POST_WORDS}
    ), hours AS (
        SELECT coalesce(lang, 'und') AS lang, {period_start_sql(3600)} AS hour_start, count(*) AS n_rows
        FROM posts GROUP BY 1, 2
    )
    SELECT lang, hour_start, n_rows, count(*) FILTER (hour = hour_start) AS in_hour,
        count(DISTINCT word) FILTER (hour <= hour_start) AS so_far
    FROM hours JOIN seen USING (lang) GROUP BY lang, hour_start, n_rows
"""

EXACT_HASHTAG_REACH = f"""
    SELECT hashtag, count(*) AS hashtag_count, count(DISTINCT user_id) AS reach
    FROM {POST_HASHTAGS} GROUP BY hashtag
"""

EXACT_TRACKED_COUNTS = f"""
    WITH uses AS {POST_HASHTAGS},
    tracked AS (SELECT DISTINCT unnest(terms) AS hashtag FROM feed_selections)
    SELECT hashtag, count(post_id) AS hashtag_count, (SELECT count(*) FROM uses) AS total_hashtags
    FROM tracked LEFT JOIN uses USING (hashtag) WHERE contains(hashtag, '#') GROUP BY hashtag
"""

EXACT_AUDIENCE_OVERLAP = f"""
    WITH leaders AS (
        SELECT hashtag, list_distinct(list(user_id)) AS audience
        FROM {POST_HASHTAGS} GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 50
    )
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b,
        len(list_intersect(a.audience, b.audience)) AS shared,
        len(a.audience) + len(b.audience) - shared AS either
    FROM leaders AS a JOIN leaders AS b ON a.hashtag < b.hashtag
"""

SORTED_DELAYS = f"""
    SELECT {period_start_sql(60, "received_at")} AS minute_start,
        list_sort(list(epoch_us(received_at) - epoch_us(ts))) AS delays
    FROM posts GROUP BY ALL
"""
