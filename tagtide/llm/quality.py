"""Quality filtering: remove per-host boilerplate lines and reject documents with too little left.

The input requires `doc_id`, `text` and a host column. Null or empty texts have no words and are
rejected. Texts are never truncated. Null hosts are treated as a single host. Rows with a null or
duplicate id are evaluated on their own text and host. A value exactly at a threshold passes, and
empty input produces empty output.
"""

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tagtide.llm.columns import as_bytes, map_values, row_key, unused_column_name
from tagtide.operators.skew import MAX_MODEL_BYTES, lookup_join
from tagtide.sources.scratch import materialize, materialize_counted

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maximum number of boilerplate lines to broadcast. Each line is two 64-bit hashes.
MAX_BROADCAST_LINES = 1_000_000

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_PUNCTUATION = string.punctuation.encode()
_LINES_SCHEMA = "ARRAY<STRUCT<line_no: INT, line_hash: BIGINT, line_words: INT>>"
_SIGNATURE_SCHEMA = f"lines: {_LINES_SCHEMA}, bands: ARRAY<BIGINT>"
_PROFILE_SCHEMA = (
    f"STRUCT<{', '.join(f'{name}: BIGINT' for name in METRICS)}, {_SIGNATURE_SCHEMA}>"
)
_STRIPPED_SCHEMA = "STRUCT<n_words: BIGINT, n_repeat_words: BIGINT, removed_words: BIGINT, text: BINARY>"

# Two texts share an LSH band with probability 99.9% at 90% bigram similarity, and 1.6% at 50%.
_BANDS, _HASHES_PER_BAND = 16, 10
_PERMUTATIONS = np.array(
    [
        xxhash.xxh32_intdigest(b"", seed) | 1
        for seed in range(_BANDS * _HASHES_PER_BAND)
    ],
    np.uint32,
)
_PAIRS_PER_CHUNK = 2048
# Weight of a text with no near duplicates. Integer weights make sums independent of row order.
_DOCUMENT_WEIGHT_SCALE = 1 << 24


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `max_line_documents` documents of one `host`,
    regardless of host size. Lines of up to `short_line_words` words recur by chance, so they must
    also appear in more than `max_line_share` of the host's documents. Exact duplicates count as one
    document and near duplicates have a combined weight of about one, so duplicates do not flag each
    other as boilerplate; removing them is left to deduplication. A document is rejected if less
    than `min_remaining_share` of its words remain after boilerplate removal.
    """

    host: str = "source"
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_remaining_share: float = 0.5
    short_line_words: int = 2


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return `doc_id`, the `METRICS`, quality flags and boilerplate details for each row.

    `base_failed` flags texts that are too short or too repetitive. `kept` flags texts that pass
    those checks and retain enough words after boilerplate removal. `removed_lines` holds the
    zero-based boilerplate line numbers, and `removed_words` is their total word count. Other
    columns are ignored, and no text is shuffled.
    """
    profile = map_values(
        partial(_profile_text, rules.repeat_window), as_bytes("text"), _PROFILE_SCHEMA
    )
    profiles = docs.select(*_join_keys(rules), profile.alias("profile"))
    profiles = materialize(profiles.select("row", "host", "profile.*"), "profiles")
    boilerplate, _ = _find_boilerplate(profiles, rules)
    removed_by_row = (
        _match_boilerplate_lines(profiles, boilerplate)
        .groupBy("row")
        .agg(sort_array(collect_set(struct("line_no", "line_words"))).alias("removed"))
    )
    removed_lines = coalesce("removed", array())
    removed_words = aggregate(
        removed_lines.line_words, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    base_failed, is_kept = _quality_flags(
        col("n_words"), col("n_repeat_words"), removed_words, rules
    )
    return profiles.join(removed_by_row, "row", "left").select(
        "row.doc_id",
        *METRICS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        removed_lines.line_no.alias("removed_lines"),
        removed_words.alias("removed_words"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Return the rows that pass, with all columns preserved and boilerplate removed from `text`.

    The first pass detects boilerplate and the second removes it. Up to `max_broadcast_lines`, the
    per-host line hashes are broadcast and no text is shuffled. Above that, the join uses the row
    key, which avoids skew from very large hosts. Both strategies give the same result.
    """
    doc_key, host_key = _join_keys(rules)
    signature = map_values(
        _text_signature, as_bytes("text"), f"STRUCT<{_SIGNATURE_SCHEMA}>"
    ).alias("outline")
    nested_signatures = docs.select(doc_key, host_key, signature)
    signatures = materialize(
        nested_signatures.select("row", "host", "outline.*"), "lines"
    )
    boilerplate, n_lines = _find_boilerplate(signatures, rules)
    hashes = collect_set("line_hash")
    if n_lines <= max_broadcast_lines:
        join_key = host_key
        lookup = broadcast(boilerplate.groupBy("host").agg(hashes))
    else:
        join_key = doc_key
        lookup = (
            _match_boilerplate_lines(signatures, boilerplate).groupBy("row").agg(hashes)
        )

    key_col, hashes_col, result_col = (
        unused_column_name(docs, name) for name in ("key", "removed", "profile")
    )
    strip_args = struct(
        as_bytes("text").alias("text"), col(hashes_col).alias("boilerplate")
    )
    strip_expr = map_values(
        lambda fields: _strip_boilerplate(rules.repeat_window, **fields),
        strip_args,
        _STRIPPED_SCHEMA,
    )
    stripped = col(result_col)
    _, is_kept = _quality_flags(
        stripped.n_words, stripped.n_repeat_words, stripped.removed_words, rules
    )
    return (
        docs.withColumn(key_col, join_key)
        .join(lookup.toDF(key_col, hashes_col), key_col, "left")
        # The generator blocks predicate pushdown, so each text is processed only once.
        .withColumn(result_col, explode(array(strip_expr)))
        .where(is_kept)
        .withColumn("text", coalesce(stripped.text.cast("string"), "text"))
        .drop(key_col, hashes_col, result_col)
    )


def _join_keys(rules: QualityRules) -> tuple[Column, Column]:
    return row_key("text", rules.host).alias("row"), xxhash64(rules.host).alias("host")


def _quality_flags(
    n_words: Column, n_repeat_words: Column, removed_words: Column, rules: QualityRules
) -> tuple[Column, Column]:
    """Return the `base_failed` (too short or too repetitive) and `kept` flags."""
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    too_much_boilerplate = n_words - removed_words < rules.min_remaining_share * n_words
    return base_failed, ~base_failed & ~too_much_boilerplate


def _find_boilerplate(
    signatures: DataFrame, rules: QualityRules
) -> tuple[DataFrame, int]:
    """Return the `host` and `line_hash` of lines above the thresholds, and their count."""
    texts = _weight_distinct_texts(signatures)
    host_weights = materialize(
        texts.groupBy("host").agg(F.sum("weight").alias("host_weight")), "hosts"
    )
    # Lines with the same hash can differ in standalone punctuation, and therefore in word count.
    long_line_weight = when(col("line_words") > rules.short_line_words, col("weight"))
    candidates = (
        texts.select("content", "host", "weight", inline("lines"))
        .groupBy("content", "host", "weight", "line_hash")
        .agg(F.max("line_words").alias("line_words"))
        .groupBy("host", "line_hash")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(long_line_weight).alias("long_weight"),
        )
        .where(col("weight") > rules.max_line_documents * _DOCUMENT_WEIGHT_SCALE)
    )
    boilerplate = lookup_join(candidates, host_weights, ["host"]).where(
        (col("long_weight") > rules.max_line_documents * _DOCUMENT_WEIGHT_SCALE)
        | (col("weight") > rules.max_line_share * col("host_weight"))
    )
    return materialize_counted(boilerplate.select("host", "line_hash"), "boilerplate")


def _weight_distinct_texts(signatures: DataFrame) -> DataFrame:
    """Deduplicate texts per host and weight each by 1/n, where n is its largest LSH bucket size."""
    bands = signatures.select("row.content", "host", explode("bands").alias("band"))
    bands = bands.select("content", xxhash64("host", "band").alias("band"))
    shared_bands = bands.groupBy("band").agg(count_distinct("content").alias("copies"))
    shared_bands = materialize(shared_bands.where(col("copies") > 1), "bands")
    duplicate_counts = lookup_join(bands, shared_bands, ["band"], MAX_MODEL_BYTES)
    duplicate_counts = duplicate_counts.groupBy("content").agg(
        F.max("copies").alias("copies")
    )
    texts = signatures.select("row.content", "host", "lines").dropDuplicates(
        ["content"]
    )
    weight = floor(_DOCUMENT_WEIGHT_SCALE / coalesce("copies", lit(1))).alias("weight")
    weighted_texts = texts.join(duplicate_counts, "content", "left").select(
        *texts.columns, weight
    )
    return materialize(weighted_texts, "texts")


def _explode_lines(signatures: DataFrame) -> DataFrame:
    return signatures.select("row", "host", inline("lines"))


def _match_boilerplate_lines(
    signatures: DataFrame, boilerplate: DataFrame
) -> DataFrame:
    return lookup_join(_explode_lines(signatures), boilerplate, ["host", "line_hash"])


def _profile_text(repeat_window: int, text: bytes) -> tuple:
    """Return the `METRICS` of a text, followed by its `_text_signature` fields."""
    words = text.split()
    raw_lines = text.split(b"\n")
    hashed_lines = _hash_lines(text)
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(hashed_lines) - len({raw_lines[line_no] for line_no, _, _ in hashed_lines}),
        _count_repeated_words(words, repeat_window),
        hashed_lines,
        _minhash_bands(words),
    )


def _text_signature(text: bytes) -> tuple:
    """Return the line hashes and MinHash bands of a text."""
    return _hash_lines(text), _minhash_bands(text.split())


def _minhash_bands(words: list[bytes]) -> list[int]:
    """Compute MinHash LSH bands over word bigrams. Near duplicates are likely to share a band."""
    if len(words) < 2:
        return []
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    bigrams = hashes[:-1] * _PERMUTATIONS[0] + hashes[1:]
    chunks = (
        bigrams[i : i + _PAIRS_PER_CHUNK]
        for i in range(0, len(bigrams), _PAIRS_PER_CHUNK)
    )
    minhashes = reduce(
        np.minimum, ((chunk[:, None] * _PERMUTATIONS).min(axis=0) for chunk in chunks)
    )
    return [
        xxhash.xxh64_intdigest(band.tobytes()) - 2**63
        for band in minhashes.reshape(_BANDS, -1)
    ]


def _strip_boilerplate(
    repeat_window: int, text: bytes, boilerplate: list[int] | None
) -> tuple:
    """Return total, repeated and removed word counts, and the stripped text (None if unchanged)."""
    hashes = set(boilerplate or ())
    words = text.split()
    lines = _hash_lines(text) if hashes else []
    removed = {
        line_no: n_words for line_no, line_hash, n_words in lines if line_hash in hashes
    }
    remaining_lines = (
        line for line_no, line in enumerate(text.split(b"\n")) if line_no not in removed
    )
    stripped_text = b"\n".join(remaining_lines) if removed else None
    return (
        len(words),
        _count_repeated_words(words, repeat_window),
        sum(removed.values()),
        stripped_text,
    )


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    """Return the line number, hash and word count of each non-blank line.

    The hash ignores case, ASCII punctuation, extra whitespace and digit values.
    """
    lowercased = text.decode(errors="replace").lower().encode()
    normalized = lowercased.translate(_DIGITS_TO_ZERO, _PUNCTUATION).split(b"\n")
    word_counts = enumerate(len(line.split()) for line in text.split(b"\n"))
    return [
        (line_no, _line_hash(normalized[line_no]), n_words)
        for line_no, n_words in word_counts
        if n_words
    ]


def _line_hash(line: bytes) -> int:
    return xxhash.xxh64_intdigest(b" ".join(line.split())) - 2**63


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by n-grams of length `ngram_size` that occur more than once."""
    ngrams = list(zip(*(words[start:] for start in range(ngram_size)), strict=False))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_covered = prev_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + ngram_size - max(start, prev_end)
            prev_end = start + ngram_size
    return n_covered
