"""Match posts against a table of selections without a cross join.

Each selection is indexed by *join keys* derived from its terms, the grid cells covering its
bounding boxes, or its languages. Each post is exploded into its own join keys. An equi-join
generates candidate pairs, and the exact predicates are evaluated only on those candidates.
"""

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    pandas_udf,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tagtide.functions import ColumnOrName, geo
from tagtide.operators.skew import MAX_BROADCAST_BYTES, measure_json_bytes, salted_join

CELL_DEGREES = 10
# A term's *anchor* is its longest prefix that has one of these lengths.
ANCHOR_LENGTHS = (1, 2, 4, 8)
# Number of hash buckets for join keys. Caps the set of distinct hashes at 64 MB.
KEY_HASHES = 1 << 23

_TERM = "t:"
_CELL = "c:"
_LANGUAGE = "l:"
_EVERYTHING = "*"


def match_selections(
    posts: DataFrame,
    selections: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row of `posts` once per matching selection, with its `selection_id`.

    Matching follows `Selection`; null list elements and empty terms are ignored. The operation is
    stateless, so `posts` may be a stream. The selections are measured first and broadcast if they
    fit within `max_broadcast_bytes`; otherwise both sides are shuffled.
    """
    requests = _normalize_selections(selections)
    index = _build_non_term_index(requests)
    can_broadcast = measure_json_bytes(requests, index) <= max_broadcast_bytes
    candidates = (
        _find_candidates_by_scan if can_broadcast else _find_candidates_by_shuffle
    )(posts, requests, index)

    matches_language = col("langs").isNull() | array_contains("langs", col("lang"))
    needs_box = col("boxes").isNotNull() & (col("match_all") | ~_is_term_key())
    in_box = col("lon").isNotNull() & exists("boxes", lambda box: geo.inside(box))
    matches = candidates.where(matches_language & (~needs_box | in_box))
    return matches.select("selection_id", *posts.columns)


def _find_candidates_by_scan(
    posts: DataFrame, requests: DataFrame, index: DataFrame
) -> DataFrame:
    """Return unique candidate pairs using one multi-term scan per text and broadcast joins."""
    terms = requests.select("selection_id", explode("terms").alias("term"))
    terms = terms.withColumn("key", concat(lit(_TERM), "term"))
    matched = coalesce("found_terms", array())
    term_keys = transform(matched, lambda term: concat(lit(_TERM), term))
    is_duplicate = exists(
        matched, lambda t: _takes_precedence(t) & array_contains("terms", t)
    )
    return (
        posts.withColumn("found_terms", found_terms(requests))
        .withColumn("key", explode(concat(term_keys, _non_term_keys())))
        .join(broadcast(index.unionByName(terms, allowMissingColumns=True)), "key")
        .join(broadcast(requests), "selection_id")
        .where(col("terms").isNull() | ~is_duplicate)
    )


def _find_candidates_by_shuffle(
    posts: DataFrame, requests: DataFrame, index: DataFrame
) -> DataFrame:
    """Return unique candidate pairs by shuffle-joining each text's n-grams to the term anchors."""
    text, term = col("text"), col("term")
    anchor_length = greatest(*(when(length(term) >= n, n) for n in ANCHOR_LENGTHS))
    anchor_index = requests.select(
        "selection_id", explode("terms").alias("term")
    ).withColumn("key", concat(lit(_TERM), left(term, anchor_length)))
    ngram_keys = transform(
        regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{max(ANCHOR_LENGTHS)}}}))"), 1),
        lambda ngram: array(*(concat(lit(_TERM), ngram[1:n]) for n in ANCHOR_LENGTHS)),
    )
    keys = concat(array_distinct(flatten(ngram_keys)), _non_term_keys())
    is_duplicate = exists("terms", lambda t: _takes_precedence(t) & text.contains(t))
    index = index.unionByName(anchor_index, allowMissingColumns=True)
    # Nearly all of a text's keys have no match, so prune them by hash before the shuffle.
    key_hash = pmod(xxhash64("key"), lit(KEY_HASHES)).alias("key_hash")
    prefiltered = (
        posts.withColumn("key", explode(keys))
        .select("*", key_hash)
        .join(broadcast(index.select(key_hash).distinct()), "key_hash", "left_semi")
    )
    matched = salted_join(prefiltered, index, ["key"]).where(
        term.isNull() | text.contains(term)
    )
    candidates = salted_join(matched, requests, ["selection_id"])
    return candidates.where(col("terms").isNull() | ~is_duplicate)


def _takes_precedence(term: Column) -> Column:
    """Check whether `term` takes precedence over the row's match when deduplicating candidates.

    The matching term that sorts first is kept. A grid cell match is kept only if no term matches.
    """
    return col("term").isNull() | (term < col("term"))


def found_terms(requests: DataFrame) -> Column:
    """Return the terms found in a post's `text`, deduplicated across `requests`.

    `requests` is collected to the driver and must be small. Texts whose `lang` matches no request
    with terms are not sent to the Python UDF and yield null.
    """
    term_requests = (
        requests.where(col("terms").isNotNull()).select("langs", "terms").collect()
    )
    if not term_requests:
        return array().cast("array<string>")

    # Spark can only search for one term at a time; an Aho-Corasick automaton finds all at once.
    automaton = ahocorasick.Automaton()
    for term in {term for request in term_requests for term in request.terms}:
        automaton.add_word(term, term)
    automaton.make_automaton()

    @pandas_udf("array<string>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: [*{t for _, t in automaton.iter(text)}], na_action="ignore"
        )

    if any(request.langs is None for request in term_requests):
        return search("text")
    matches_language = col("lang").isin(
        *{lang for request in term_requests for lang in request.langs}
    )
    return search(when(matches_language, col("text")))


def _normalize_selections(selections: DataFrame) -> DataFrame:
    """Clean and deduplicate the selections' filter arrays, using null to mean no filter."""

    def normalize_array(values: ColumnOrName) -> Column:
        distinct_values = array_distinct(array_compact(values))
        return when(size(distinct_values) > 0, distinct_values)

    return selections.select(
        "selection_id",
        "match_all",
        normalize_array("langs").alias("langs"),
        F.filter(normalize_array("boxes"), geo.is_usable).alias("boxes"),
        normalize_array(array_remove("terms", "")).alias("terms"),
    )


def _build_non_term_index(requests: DataFrame) -> DataFrame:
    """Return a `selection_id` and `key` row for each way a selection can match without a term."""
    terms, boxes = col("terms"), col("boxes")
    cell_keys = array_distinct(flatten(transform(boxes, _covering_cell_keys)))
    language_keys = transform("langs", lambda lang: concat(lit(_LANGUAGE), lang))
    fallback_keys = coalesce(language_keys, array(lit(_EVERYTHING)))
    terms_optional = terms.isNull() | ~col("match_all")
    keys = when(terms.isNull() & boxes.isNull(), fallback_keys).when(
        terms_optional, cell_keys
    )
    return requests.select("selection_id", explode(keys).alias("key"))


def _non_term_keys() -> Column:
    """Return a post's join keys for the index built by `_build_non_term_index`."""
    cell = _cell_key(
        geo.cell_west("lon", CELL_DEGREES), geo.cell_south("lat", CELL_DEGREES)
    )
    return array(
        when(col("lon").isNotNull() & col("lat").isNotNull(), cell),
        concat(lit(_LANGUAGE), "lang"),
        lit(_EVERYTHING),
    )


def _is_term_key() -> Column:
    return col("key").startswith(_TERM)


def _cell_key(west: Column, south: Column) -> Column:
    return concat(lit(_CELL), west, lit(","), south)


def _covering_cell_keys(box: Column) -> Column:
    step = lit(CELL_DEGREES)
    lons = sequence(
        *(geo.cell_west(x, CELL_DEGREES) for x in (box.west, box.east)), step
    )
    lats = sequence(
        *(geo.cell_south(y, CELL_DEGREES) for y in (box.south, box.north)), step
    )
    return flatten(
        transform(lons, lambda x: transform(lats, lambda y: _cell_key(x, y)))
    )
