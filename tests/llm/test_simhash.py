import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from tagtide.llm.components import connected_components
from tagtide.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.corpus import documents, prose
from tests.support import create_dataframe, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "one TWO", "a b c d", "É\xa0x\x0by\x1cz w", "a b " * 40_000],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == signed(reference_fingerprint(text))


def test_splits_oversized_buckets_without_losing_pairs(spark):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64) | 1 << 63
    bit_flips = (rng.sample(range(40, 64), rng.randint(0, 4)) for _ in range(400))
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    close_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    )
    fingerprints_df = create_dataframe(
        spark, "fingerprint BIGINT", [(signed(bits),) for bits in fingerprints]
    )
    actual = set(
        collect_sorted_rows(find_close_pairs(fingerprints_df, 2, bucket_size=40))
    )
    assert actual == {tuple(sorted(map(signed, pair))) for pair in close_pairs}


def test_connected_components_merge_across_partitions(spark):
    chain = list(range(-30, 30))
    star = list(range(100, 130))
    edges_df = create_dataframe(
        spark, "src BIGINT, dst BIGINT", [*pairwise(chain), *((100, n) for n in star)]
    )
    labels = dict(
        collect_sorted_rows(connected_components(edges_df, links_per_share=40))
    )
    for members in (chain, star):
        assert {node for node in labels if labels[node] == labels[members[0]]} == set(
            members
        )


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    long_text = prose("long", 3000)
    rows = [(n, f"{long_text} {prose(n, n % 9)}") for n in range(10, 30)]
    rows += [(n, prose(n % 5, 30)) for n in range(40, 60)]
    rows += [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, long_text),
        (None, "nameless"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    min_ids = [99 if doc_id is None else doc_id for doc_id, _ in rows]
    for a, b in [*combinations(range(len(rows)), 2)] * 20:
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    assert len(set(min_ids)) < len(set(fingerprints))

    docs_df = documents(spark, rows)
    canonical_ids = [None if min_id == 99 else min_id for min_id in min_ids]
    expected = list(
        zip(
            (row[0] for row in rows),
            map(signed, fingerprints),
            canonical_ids,
            strict=True,
        )
    )
    assert sorted(
        collect_sorted_rows(near_duplicate_groups(docs_df)), key=str
    ) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        *sorted(set(min_ids) - {99}),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(near_duplicate_groups(documents(spark, []))) == []
