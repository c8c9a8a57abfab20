"""DuckDB SQL equivalents of the queries in `selections`."""

from tagtide.plans.shared_sql import (
    IN_DEFAULT_BOX,
    IS_ASCII,
    IS_SELECTED,
    MATCHED_POSTS,
)

SELECT_POSTS = f"""
    SELECT post_id, received_at, text, contains(text, '#') AS by_keyword, {IN_DEFAULT_BOX} AS by_box
    FROM posts WHERE {IS_SELECTED}
"""

SELECTION_FUNNEL = f"""
    WITH tested AS (
        SELECT coalesce(lang, 'und') AS lang, contains(text, '#') AS keyword,
            {IN_DEFAULT_BOX} AS box, {IS_ASCII} AS is_ascii
        FROM posts
    )
    SELECT lang, count(*) AS n_rows,
        count(*) FILTER (keyword) AS n_keyword,
        count(*) FILTER (box) AS n_box,
        count(*) FILTER (keyword OR box) AS n_either,
        count(*) FILTER (keyword AND box) AS n_both,
        count(*) FILTER (is_ascii) AS n_ascii,
        count(*) FILTER ((keyword OR box) AND is_ascii) AS n_either_ascii
    FROM tested GROUP BY ALL
"""

ROUTE_POSTS_TO_SELECTIONS = (
    f"SELECT DISTINCT selection_id, post_id FROM {MATCHED_POSTS}"
)
