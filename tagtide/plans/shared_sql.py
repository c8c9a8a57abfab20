"""DuckDB SQL fragments shared by the `*_sql` modules. Each function returns an expression or a
subquery. They favour readability over speed, as they are the reference for testing the Spark jobs.
"""

FIRST_DELIVERIES = "(FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1)"
LAST_DELIVERIES = """(
    SELECT *, count(*) OVER (PARTITION BY post_id) AS deliveries FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
)"""
TOPIC_TEXTS = """(
    SELECT partition_no, msg_offset, ts, try(decode(msg_value)) AS text
    FROM topic_messages WHERE topic = 'posts' AND text IS NOT NULL
)"""
LINE_WORDS = "(SELECT ts, unnest(string_split(line, ' ')) AS word FROM socket_lines)"
LINE_HASHTAGS = (
    f"(SELECT ts, word AS hashtag FROM {LINE_WORDS} WHERE contains(word, '#'))"
)

TEXT_LINES = r"regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]"
TEXT_WORDS = f"flatten([string_split(line, ' ') FOR line IN {TEXT_LINES}])"
TEXT_TOKENS = r"regexp_split_to_array(text, '[ \r\n]')"
IS_ASCII = "strlen(text) = length(text)"
IN_DEFAULT_BOX = "coalesce(lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50, false)"
IS_SELECTED = f"lang = 'en' AND (contains(text, '#') OR {IN_DEFAULT_BOX})"
HAS_VALID_COORDINATES = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"

PARSED_FEED = """(
    WITH documents AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS doc FROM feed_lines)
    SELECT line_id, connection_id, received_at, raw,
        CASE WHEN doc IS NULL THEN 'malformed'
             WHEN json_type(doc, '$.text') IS NULL THEN 'no_text'
             WHEN json_type(doc, '$.text') <> 'VARCHAR' THEN 'not_string' END AS reason,
        CASE WHEN reason IS NULL THEN doc ->> '$.text' END AS text,
        CASE WHEN json_type(doc, '$.lang') = 'VARCHAR' THEN doc ->> '$.lang' END AS lang,
        CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT'
             THEN try_cast(doc ->> '$.id' AS BIGINT) END AS post_id,
        CASE WHEN json_type(doc, '$.user.id') LIKE '%BIGINT'
             THEN try_cast(doc ->> '$.user.id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(doc, '$.delete.status.id') LIKE '%BIGINT'
             THEN try_cast(doc ->> '$.delete.status.id' AS BIGINT) END AS deleted_id,
        CASE WHEN json_type(doc, '$.limit.track') = 'UBIGINT'
             THEN try_cast(doc ->> '$.limit.track' AS BIGINT) END AS track,
        CASE WHEN json_type(doc, '$.timestamp_ms') = 'VARCHAR'
                AND regexp_full_match(doc ->> '$.timestamp_ms', '[0-9]{1,13}')
             THEN epoch_ms((doc ->> '$.timestamp_ms')::BIGINT) AT TIME ZONE 'UTC' END AS ts,
        json_array_length(doc, '$.coordinates') = 2
            AND json_type(doc, '$.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(doc, '$.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS located,
        CASE WHEN located THEN (doc ->> '$.coordinates[0]')::DOUBLE END AS lon,
        CASE WHEN located THEN (doc ->> '$.coordinates[1]')::DOUBLE END AS lat
    FROM documents
)"""

MATCHED_POSTS = """(
    WITH requests AS (
        SELECT selection_id, match_all,
            coalesce([code FOR code IN langs IF code IS NOT NULL], []) AS langs,
            coalesce([box FOR box IN boxes IF box IS NOT NULL], []) AS boxes,
            coalesce([term FOR term IN terms IF term <> ''], []) AS terms
        FROM feed_selections
    ), tested AS (
        SELECT selection_id, match_all, post_id, ts, text,
            len(terms) > 0 AS asks_term, len(boxes) > 0 AS asks_box,
            len([term FOR term IN terms IF contains(text, term)]) > 0 AS has_term,
            len([box FOR box IN boxes IF lon BETWEEN box.west AND box.east
                AND lat BETWEEN box.south AND box.north
                AND NOT isnan(box.east) AND NOT isnan(box.north)]) > 0 AS in_box
        FROM posts JOIN requests ON len(langs) = 0 OR list_contains(langs, lang)
    )
    SELECT selection_id, post_id, ts, text FROM tested
    WHERE CASE WHEN match_all THEN has_term = asks_term AND in_box = asks_box
               ELSE has_term OR in_box OR NOT (asks_term OR asks_box) END
)"""


def period_start_sql(seconds: int, ts_col: str = "ts") -> str:
    """Floor a timestamp to the start of its period, in epoch seconds."""
    return f"(floor(epoch_us({ts_col}) / {seconds}000000)::BIGINT * {seconds})"


def hashtags(source: str) -> str:
    """Explode the `text` column of `source` into one row per `hashtag`."""
    tokens = f"SELECT * EXCLUDE (text), unnest({TEXT_TOKENS}) AS hashtag FROM {source}"
    return f"(FROM ({tokens}) WHERE contains(hashtag, '#'))"


def content_words(posts: str) -> str:
    """Explode `posts` into one row per lower-case `word`, excluding stop words."""
    return rf"""(
        WITH pieces AS (
            SELECT post_id, ts, coalesce(lang, 'und') AS lang, unnest({TEXT_TOKENS}) AS piece
            FROM {posts}
        ), runs AS (
            SELECT * EXCLUDE (piece), lower(unnest(regexp_extract_all(piece, '[\pL\pM]+'))) AS word
            FROM pieces WHERE NOT regexp_matches(piece, '#|@|://')
        )
        FROM runs ANTI JOIN (SELECT lang, lower(word) AS word FROM stop_words) USING (lang, word)
    )"""


def explode_windows(source: str, size: int = 30, slide: int = 10) -> str:
    """Emit each row once per sliding window containing its `ts`, adding `window_end`."""
    offsets = f"range({slide}, {size + 1}, {slide})"
    return f"(SELECT *, {period_start_sql(slide)} + unnest({offsets}) AS window_end FROM {source})"


def window_counts(tokens: str, token_col: str, size: int = 30, slide: int = 10) -> str:
    """Count the occurrences of each token per `window_end`."""
    windows = explode_windows(tokens, size, slide)
    return f"(SELECT window_end, {token_col}, count(*) AS {token_col}_count FROM {windows} GROUP BY ALL)"


def top(
    counts: str, token_col: str, within: str = "window_end", by: str = "", k: int = 10
) -> str:
    """Select the top `k` rows by count in each group, with their `rank`."""
    order_by = f"{by or f'{token_col}_count'} DESC, {token_col}"
    rank = f"row_number() OVER (PARTITION BY {within} ORDER BY {order_by}) AS rank"
    return f"(FROM (SELECT {within}, {rank}, * EXCLUDE ({within}) FROM {counts}) WHERE rank <= {k})"


def hash32(token: str) -> str:
    """Compute the first 32 bits of a token's MD5 hash."""
    return f"('0x' || left(md5({token}), 8))::BIGINT"


def register(token: str) -> str:
    """Count the trailing zero bits of a token's hash, capped at 32."""
    bits = f"bin({hash32(token)} + (1::BIGINT << 32))"
    return f"(33 - length(rtrim({bits}, '0')))"


POST_WORDS = f"(SELECT ts, lang, unnest({TEXT_WORDS}) AS word FROM posts)"
POST_HASHTAGS = hashtags("posts")
FIRST_DELIVERY_HASHTAGS = hashtags(FIRST_DELIVERIES)
LINE_WORD_COUNTS = window_counts(LINE_WORDS, "word")
LINE_HASHTAG_COUNTS = window_counts(LINE_HASHTAGS, "hashtag")
POST_HASHTAG_COUNTS = window_counts(POST_HASHTAGS, "hashtag")
TOP_LINE_HASHTAGS = top(LINE_HASHTAG_COUNTS, "hashtag")


def register_estimates_sql(counts: str) -> str:
    """Compute the single-register `window_estimate` and `lifetime_estimate` per `window_end`."""
    return f"""(
        SELECT *, max(window_estimate) OVER (ORDER BY window_end) AS lifetime_estimate
        FROM (
            SELECT window_end, 1::BIGINT << max({register("hashtag")}) AS window_estimate
            FROM {counts} GROUP BY ALL
        )
    )"""
