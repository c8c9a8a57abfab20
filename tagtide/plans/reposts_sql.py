"""DuckDB SQL equivalent of the query in `reposts`."""

from tagtide.plans.shared_sql import FIRST_DELIVERIES

TRACE_REPOSTS = f"""
    WITH marked AS (
        SELECT post_id, ts, text, regexp_replace(text, '^RT @[A-Za-z0-9_]+: ', '') AS body
        FROM {FIRST_DELIVERIES}
    ), traced AS (
        SELECT r.post_id, o.post_id AS source_post_id,
            epoch_us(r.ts) - epoch_us(o.ts) AS delay_micros
        FROM (FROM marked WHERE body <> text) r LEFT JOIN (FROM marked WHERE body = text) o
            ON o.ts <= r.ts AND r.body NOT IN ('', '…')
            AND (o.text = r.body OR ends_with(r.body, '…') AND starts_with(o.text, r.body[:-2]))
        QUALIFY row_number() OVER (PARTITION BY r.post_id ORDER BY o.ts, o.post_id) = 1
    )
    SELECT *, nullif(count(source_post_id) OVER (PARTITION BY source_post_id), 0) AS source_reposts
    FROM traced
"""
