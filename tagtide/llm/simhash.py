"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonhole blocks (Manku et al., 2007).

The input requires `doc_id` and `text`. Null or blank texts have fingerprint zero and are matched
like any other. All shingles are used regardless of text length, and tied bits resolve to zero. Rows
with a null or duplicate id are evaluated on their own text. Empty input produces empty output.
"""

import json
from functools import partial, reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    forall,
    lit,
    sequence,
)

from tagtide.llm.columns import as_bytes, map_values, row_key, unused_column_name
from tagtide.llm.components import connected_components
from tagtide.operators.skew import lookup_join
from tagtide.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum bucket size for pairwise fingerprint comparison. Larger buckets are split first.
BUCKET_SIZE = 256

_SEED = 42
_BITS = 64
_VOTES_PER_CHUNK = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bitwise majority of the shingles' XXH64 hashes, as a signed int."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each pair `src` < `dst` of distinct `fingerprint`s within `max_distance` bits, once.

    When split into `max_distance + 1` blocks, two fingerprints within that Hamming distance match
    on at least one block, so it is enough to join on blocks and verify the candidates. Members of
    an oversized bucket already match on its bits, so it is split recursively on blocks of the
    remaining bits by the same argument. No pairs are missed.
    """
    bucket_size = max(bucket_size, 2**max_distance)
    bucket_keys = ["hole", "block"]
    members = fingerprints.select("fingerprint", lit(0).alias("hole"))
    holes, to_split, final_parts = [_Pigeonhole()], [0], []
    while to_split:
        first_child_ids = {}
        for hole_id in to_split:
            first_child_ids[hole_id] = len(holes)
            holes += holes[hole_id].finer(max_distance)
        first_child = _lookup_by_hole(
            [first_child_ids.get(hole_id, 0) for hole_id in range(len(holes))], "INT"
        )
        entries = members.select(
            "fingerprint",
            explode(sequence(first_child, first_child + max_distance)).alias("hole"),
        )
        mask = _lookup_by_hole([hole.mask for hole in holes], "BIGINT")
        entries = entries.withColumn("block", col("fingerprint").bitwiseAND(mask))
        oversized = (
            entries.groupBy(bucket_keys).count().where(col("count") > bucket_size)
        )
        n_oversized, to_split = oversized.agg(count("*"), collect_set("hole")).first()
        if not n_oversized:
            final_parts.append(entries)
            break
        flagged = lookup_join(
            entries, oversized, bucket_keys, known_bytes=64 * n_oversized, how="left"
        )
        flagged = materialize(flagged, "entries")
        final_parts.append(flagged.where(col("count").isNull()))
        members = flagged.where(col("count").isNotNull())

    entries = reduce(
        DataFrame.union,
        (part.select(*bucket_keys, "fingerprint") for part in final_parts),
    )
    diff_bits = col("src").bitwiseXOR(col("dst"))
    earlier_blocks = _lookup_by_hole(
        [hole.earlier_blocks for hole in holes], "ARRAY<BIGINT>"
    )
    return (
        entries.toDF(*bucket_keys, "src")
        .join(entries.toDF(*bucket_keys, "dst"), bucket_keys)
        .where((col("src") < col("dst")) & (bit_count(diff_bits) <= max_distance))
        .where(forall(earlier_blocks, lambda block: diff_bits.bitwiseAND(block) != 0))
        .drop(*bucket_keys)
    )


class _Pigeonhole(NamedTuple):
    """The bit mask a bucket's members match on. Only a pair's first matching block emits it."""

    mask: int = 0
    earlier_blocks: tuple[int, ...] = ()

    def finer(self, max_distance: int) -> list["_Pigeonhole"]:
        """Split the bits outside the mask into blocks and return one child pigeonhole per block."""
        free_bits = [bit for bit in range(_BITS) if not self.mask >> bit & 1]
        signed_masks = [
            -(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in free_bits
        ]
        blocks = tuple(
            sum(signed_masks[start :: max_distance + 1])
            for start in range(max_distance + 1)
        )
        return [
            _Pigeonhole(self.mask | block, self.earlier_blocks + blocks[:index])
            for index, block in enumerate(blocks)
        ]


def _lookup_by_hole(values: list, element_type: str) -> Column:
    """Index `values`, a list of numbers or tuples of numbers, by each row's `hole` column."""
    array_sql = json.dumps(values).replace("[", "array(").replace("]", ")")
    return expr(array_sql).cast(f"ARRAY<{element_type}>")[col("hole")]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the minimum id in the row's connected component, and is null only if no
    member has an id. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    # Both sides are materialized, so adaptive query execution can split skewed fingerprints.
    leaders = materialize(_leaders(fingerprints, max_distance), "leaders")
    return fingerprints.join(leaders, "fingerprint").select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the minimum id in each group, once even if that row is duplicated."""
    key_col = unused_column_name(docs, "row")
    leaders = _leaders(_compute_fingerprints(docs, shingle_words), max_distance)
    leader_keys = leaders.select(col("leader").alias(key_col)).distinct()
    # Cast to the exact stored type so the join can reuse the deduplication shuffle.
    keyed_docs = docs.withColumn(
        key_col, row_key("text").cast(leader_keys.schema[key_col].dataType)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(leader_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash = map_values(
        partial(fingerprint, shingle_words=shingle_words), as_bytes("text"), "BIGINT"
    )
    fingerprints = docs.select(
        row_key("text").alias("row"), simhash.alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to its group's minimum row key. Duplicates are never paired."""
    first_rows = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("row").alias("first")), "firsts"
    )
    components = connected_components(find_close_pairs(first_rows, max_distance)).toDF(
        "fingerprint", "component"
    )
    members = materialize(first_rows.join(components, "fingerprint"), "linked")
    component_leaders = materialize(
        members.groupBy("component").agg(F.min("first").alias("head")), "heads"
    )
    member_leaders = members.join(component_leaders, "component").select(
        "fingerprint", "head"
    )
    return first_rows.join(member_leaders, "fingerprint", "left").select(
        "fingerprint", coalesce("head", "first").alias("leader")
    )
