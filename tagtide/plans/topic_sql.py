"""DuckDB reference queries for the reports in `topic`."""

from tagtide.plans.shared_sql import TOPIC_TEXTS, period_start_sql, top

DECODE_TOPIC_MESSAGES = """
    SELECT topic, partition_no, msg_offset, count(*) AS fetches,
        CASE WHEN msg_value IS NULL THEN 'no_value' WHEN text IS NULL THEN 'bad_utf8' ELSE 'ok' END
            AS status,
        text
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages) GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT = """
    WITH messages AS (
        SELECT topic, partition_no, msg_offset, ts, count(*) AS fetches
        FROM topic_messages GROUP BY ALL
    ), ordered AS (
        SELECT *, msg_offset - lag(msg_offset) OVER so_far AS step, max(ts) OVER so_far AS latest
        FROM messages WINDOW so_far AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
    )
    SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        count(*) AS n_messages,
        sum(fetches)::BIGINT - count(*) AS n_repeats,
        count(*) FILTER (step > 1) AS n_gaps,
        max(msg_offset) - min(msg_offset) + 1 - count(*) AS n_missing,
        count(*) FILTER (ts < latest) AS n_out_of_order
    FROM ordered GROUP BY topic, partition_no
"""


def batch_word_counts(source: str) -> str:
    """Build a query for `word_count` per `batch_end` and `word` from rows with `ts` and `text`."""
    return f"""
        SELECT {period_start_sql(2)} + 2 AS batch_end, word, count(*) AS word_count
        FROM (SELECT ts, unnest(string_split(text, ' ')) AS word FROM {source}) GROUP BY ALL
    """


BATCH_WORD_COUNTS = batch_word_counts(TOPIC_TEXTS)

BATCH_TOP_WORDS = f"FROM {top(f'({BATCH_WORD_COUNTS})', 'word', within='batch_end')}"

BATCH_PREVIEWS = f"""
    SELECT batch_end,
        row_number() OVER (PARTITION BY batch_end ORDER BY partition_no, msg_offset) AS preview_no,
        text, count(*) OVER (PARTITION BY batch_end) > 10 AS has_more
    FROM (SELECT *, {period_start_sql(2)} + 2 AS batch_end FROM {TOPIC_TEXTS}) QUALIFY preview_no <= 10
"""
