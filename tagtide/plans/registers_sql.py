"""DuckDB SQL equivalents of the queries in `registers`."""

from tagtide.plans.shared_sql import (
    LINE_HASHTAG_COUNTS,
    POST_HASHTAG_COUNTS,
    POST_HASHTAGS,
    register_estimates_sql,
    hash32,
    period_start_sql,
    register,
)

DISTINCT_HASHTAG_ESTIMATES = f"FROM {register_estimates_sql(POST_HASHTAG_COUNTS)}"

REGISTER_ROLLUP = f"""
    WITH periods AS (
        SELECT unnest(['slot', 'minute', 'hour', 'all']) AS grain,
            unnest([{period_start_sql(10)}, {period_start_sql(60)}, {period_start_sql(3600)}, 0]) AS period_start,
            coalesce(lang, 'und') AS lang, {register("hashtag")} AS register
        FROM {POST_HASHTAGS}
    )
    SELECT *, 1::BIGINT << register AS estimate
    FROM (
        SELECT grain, period_start, false AS all_langs, lang, max(register) AS register
        FROM periods GROUP BY ALL
        UNION ALL
        SELECT grain, period_start, true, '*', max(register) FROM periods GROUP BY ALL
    )
"""

REGISTER_ERROR_AUDIT = f"""
    WITH counts AS {LINE_HASHTAG_COUNTS},
    debuts AS (SELECT min(window_end) AS debut FROM counts GROUP BY hashtag),
    exact AS (
        SELECT window_end, count(*) AS window_exact,
            (SELECT count(*) FROM debuts WHERE debut <= window_end) AS lifetime_exact
        FROM counts GROUP BY window_end
    )
    SELECT window_end, window_exact, window_estimate,
        window_estimate / window_exact AS window_ratio,
        lifetime_exact, lifetime_estimate, lifetime_estimate / lifetime_exact AS lifetime_ratio
    FROM exact JOIN {register_estimates_sql("counts")} USING (window_end)
"""

TRAILING_ZERO_HISTOGRAM = f"""
    WITH seen AS (SELECT DISTINCT hashtag, {register("hashtag")} AS register FROM {POST_HASHTAGS})
    SELECT register, count(hashtag) AS n_hashtags,
        (SELECT count(*) FROM seen) / pow(2, least(register + 1, 32)) AS expected,
        min(hashtag) AS example, {hash32("min(hashtag)")} AS example_hash
    FROM range(33) AS every(register) LEFT JOIN seen USING (register) GROUP BY register
"""
