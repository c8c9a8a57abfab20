"""DuckDB reference queries for the final results of `feeders`."""

from tagtide.plans.shared_sql import (
    IS_ASCII,
    IS_SELECTED,
    TEXT_LINES,
    PARSED_FEED,
    hashtags,
    top,
    window_counts,
)
from tagtide.plans.topic_sql import batch_word_counts

_SELECTED = f"""(
    SELECT line_id, received_at AS ts, text
    FROM {PARSED_FEED} WHERE reason IS NULL AND {IS_SELECTED}
)"""
_PUBLISHED = f"(FROM {_SELECTED} WHERE {IS_ASCII})"

FEED_TO_LINES_JOB = f"""
    SELECT line, count(*) AS copies
    FROM (SELECT unnest({TEXT_LINES}) AS line FROM {_SELECTED}) GROUP BY line
"""

FEED_TO_TOPIC_JOB = f"""
    SELECT line_id, 'posts' AS topic, NULL::BLOB AS msg_key, encode(text) AS msg_value
    FROM {_PUBLISHED}
"""

FEED_TO_HASHTAG_TRENDS = (
    f"FROM {top(window_counts(hashtags(_SELECTED), 'hashtag'), 'hashtag')}"
)

FEED_TO_BATCH_TOP_WORDS = f"""
    WITH counts AS ({batch_word_counts(_PUBLISHED)})
    FROM {top("counts", "word", within="batch_end")}
"""

STREAM_FEEDER_LOG = f"""
    WITH entries AS (
        SELECT line_id, 'error' AS entry, reason AS detail FROM {PARSED_FEED} WHERE reason NOT NULL
        UNION ALL
        SELECT line_id, 'echo', text FROM {_SELECTED}
    )
    SELECT unnest(['lines', 'topic']) AS feeder, * FROM entries
    UNION ALL
    SELECT 'topic', line_id, 'error', 'non_ascii' FROM {_SELECTED} WHERE NOT {IS_ASCII}
"""
