"""DuckDB SQL equivalents of the queries in `network`."""

from tagtide.plans.shared_sql import FIRST_DELIVERY_HASHTAGS

_USES_AND_PAIRS = f"""
    uses AS MATERIALIZED (SELECT DISTINCT post_id, hashtag FROM {FIRST_DELIVERY_HASHTAGS}),
    usage AS MATERIALIZED (SELECT hashtag, count(*) AS post_count FROM uses GROUP BY ALL),
    pairs AS MATERIALIZED (
        SELECT hashtag_a, hashtag_b, posts_both, a.post_count AS posts_a, b.post_count AS posts_b
        FROM (
            SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts_both
            FROM uses AS a JOIN uses AS b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag
            GROUP BY ALL HAVING posts_both >= 2
        )
        JOIN usage AS a ON a.hashtag = hashtag_a JOIN usage AS b ON b.hashtag = hashtag_b
    )
"""

HASHTAG_PAIRS = f"""
    WITH {_USES_AND_PAIRS}
    SELECT *, posts_both * (SELECT count(DISTINCT post_id) FROM uses) / (posts_a * posts_b) AS lift
    FROM pairs WHERE hashtag_a < hashtag_b
"""

HASHTAG_STORY_GROUPS = f"""
    WITH RECURSIVE {_USES_AND_PAIRS},
    links AS MATERIALIZED (FROM pairs WHERE 10 * posts_both >= posts_a + posts_b - posts_both),
    reached(hashtag, other) AS (
        SELECT hashtag_a, hashtag_a FROM links
        UNION
        SELECT hashtag, hashtag_b FROM reached JOIN links ON hashtag_a = other
    )
    SELECT hashtag, min(other) AS group_tag, count(*) AS group_size, post_count
    FROM reached JOIN usage USING (hashtag) GROUP BY ALL
"""

HASHTAG_CENTRALITY = f"""
    WITH RECURSIVE {_USES_AND_PAIRS},
    links AS MATERIALIZED (
        SELECT hashtag_a, hashtag_b, count(DISTINCT hashtag_a) OVER () AS n,
            posts_both / sum(posts_both) OVER (PARTITION BY hashtag_a) AS portion
        FROM pairs
    ),
    scores(step, hashtag, n_links, score) AS (
        SELECT 0, hashtag_a, count(*), 1 / max(n) FROM links GROUP BY hashtag_a
        UNION ALL
        SELECT step + 1, hashtag_b, count(*), 0.15 / max(n) + 0.85 * sum(score * portion)
        FROM scores JOIN links ON hashtag_a = hashtag WHERE step < 20 GROUP BY step, hashtag_b
    )
    SELECT hashtag, n_links, score FROM scores WHERE step = 20
"""

TRACKED_TERM_EXPANSION = f"""
    WITH RECURSIVE {_USES_AND_PAIRS},
    reached(selection_id, hashtag, hops, via_term) USING KEY (selection_id, hashtag) AS (
        SELECT DISTINCT selection_id, hashtag, 0::BIGINT, hashtag
        FROM (SELECT selection_id, unnest(terms) AS hashtag FROM feed_selections)
        SEMI JOIN usage USING (hashtag)
        UNION ALL
        SELECT reached.selection_id, hashtag_b, min(reached.hops) + 1, min(reached.via_term)
        FROM reached
        JOIN pairs ON hashtag_a = reached.hashtag AND 10 * posts_both >= posts_a
        ANTI JOIN recurring.reached AS known
            ON known.selection_id = reached.selection_id AND known.hashtag = hashtag_b
        GROUP BY reached.selection_id, hashtag_b
    )
    FROM reached
"""
