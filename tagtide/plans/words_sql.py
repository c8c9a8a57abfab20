"""DuckDB reference queries for the reports in `words`."""

from tagtide.plans.shared_sql import (
    FIRST_DELIVERIES,
    IS_ASCII,
    LINE_WORD_COUNTS,
    LINE_WORDS,
    TEXT_LINES,
    POST_WORDS,
    explode_windows,
    top,
    window_counts,
)

POST_TOKENS = f"""
    WITH framed AS (SELECT post_id, {TEXT_LINES} AS parts FROM {FIRST_DELIVERIES}),
    split AS (
        SELECT post_id, generate_subscripts(parts, 1) AS line_no,
            string_split(unnest(parts), ' ') AS tokens
        FROM framed
    )
    SELECT *, contains(token, '#') AS is_hashtag
    FROM (
        SELECT post_id, line_no, generate_subscripts(tokens, 1) AS token_no, unnest(tokens) AS token
        FROM split
    )
"""

SLIDING_WORD_COUNTS = f"FROM {window_counts(POST_WORDS, 'word')}"

TOP_WORDS = f"FROM {top(window_counts(POST_WORDS, 'word'), 'word')}"

TOP_WORDS_BY_WINDOW_SIZE = f"""
    SELECT *, count(*) OVER (PARTITION BY window_end, word) = 2 AS in_both
    FROM (
        SELECT 20::BIGINT AS window_seconds, *
        FROM {top(window_counts(LINE_WORDS, "word", size=20), "word")}
        UNION ALL
        SELECT 30, * FROM {top(LINE_WORD_COUNTS, "word")}
    )
"""

SQL_OVER_COUNTS = f"""
    SELECT window_end, word AS hashtag, word_count AS hashtag_count,
        sum(word_count) OVER (PARTITION BY window_end)::BIGINT AS window_words
    FROM {LINE_WORD_COUNTS} QUALIFY contains(word, '#') AND 200 * word_count >= window_words
"""

WINDOW_TRAFFIC = f"""
    WITH of_lines AS (
        SELECT window_end, count(*) AS n_lines FROM {explode_windows("socket_lines")} GROUP BY ALL
    ), every_window AS (
        SELECT unnest(generate_series(min(window_end), max(window_end), 10)) AS window_end
        FROM of_lines
    )
    SELECT window_end, coalesce(max(n_lines), 0) AS n_lines, count(word) AS n_words,
        count(word) FILTER (contains(word, '#')) AS n_hashtags,
        count(DISTINCT word) AS distinct_words,
        count(DISTINCT word) FILTER (contains(word, '#')) AS distinct_hashtags
    FROM every_window
    LEFT JOIN of_lines USING (window_end)
    LEFT JOIN {explode_windows(LINE_WORDS)} USING (window_end)
    GROUP BY window_end
"""

PATH_COUNT_DIFFERENCES = f"""
    WITH seen AS (
        SELECT 'line' AS path, word FROM {POST_WORDS}
        UNION ALL SELECT 'utf8', unnest(string_split(text, ' ')) FROM posts
        UNION ALL SELECT 'ascii', unnest(string_split(text, ' ')) FROM posts WHERE {IS_ASCII}
    )
    SELECT word, count(*) FILTER (path = 'line') AS line_count,
        count(*) FILTER (path = 'utf8') AS utf8_count,
        count(*) FILTER (path = 'ascii') AS ascii_count
    FROM seen GROUP BY word HAVING line_count <> utf8_count OR utf8_count <> ascii_count
"""
