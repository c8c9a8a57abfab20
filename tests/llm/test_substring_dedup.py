import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.bwt import bounded_lcp, suffix_array
from tagtide.llm.queries import repeated_substrings
from tagtide.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_substring = {}
    for doc_id, data in sorted(
        (row for row in encoded_docs if row[0] is not None), reverse=True
    ):
        min_id_by_substring.update(
            (data[i : i + length], doc_id) for i in range(len(data) - length + 1)
        )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask, rank = bytearray(len(data)), (
            math.inf if doc_id is None else doc_id
        )
        for i in range(len(data) - length + 1):
            if min_id_by_substring.get(data[i : i + length], rank) < rank:
                duplicate_mask[i : i + length] = b"x" * length
        retained = bytes(
            byte
            for byte, masked in zip(data, duplicate_mask, strict=True)
            if not masked
        )
        results.append(
            (
                doc_id,
                len(data),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                retained,
            )
        )
    return results


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_lcp_from_bwt_matches_direct_comparison(letters, threshold):
    text = [*letters, 0]
    symbols = np.array(text, np.uint16)
    suffix_order = suffix_array(symbols, threshold)
    prefixes = [text[start : start + threshold] for start in suffix_order]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(prefixes[i : i + 2])) for i in range(len(letters))
    ]
    assert bounded_lcp(symbols[suffix_order - 1], threshold).tolist() == [0, *expected]


@pytest.mark.parametrize(
    ("length", "crowded"), [(50, 1000), (50, 3), (11, 20), (1, 1000)]
)
def test_substring_dedup_matches_brute_force(spark, length, crowded):
    rng = random.Random(length)
    passages = [prose(n, 3 + n) for n in range(20)] + [
        "ab" * 70,
        "\0" * 60,
        "😀" * 13,
        "x" * 49,
    ]
    rows = [
        (n * 7 % 101 - 50, "".join(rng.choices(passages, k=n % 6))) for n in range(100)
    ]
    rows += [(n, "".join(rng.choices("ab", k=200))) for n in range(100, 120)]
    rows += [(200, None), (None, passages[19]), (None, prose("nameless", 30))] * 2
    rows += [(300, prose("same id", 30)), (300, prose("same id", 40))]
    rows += [(400, prose("long", 20_000)), (401, "x" + prose("long", 20_001))]
    result = deduplicate_substrings(
        documents(spark, rows), length, 40_000, crowded
    ).collect()
    actual = [
        (row[0], row[1], [tuple(span) for span in row[2]], bytes(row[3]))
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(
        reference_substring_dedup(rows, length), key=str
    )


def test_repeated_substrings_query_matches_brute_force_on_sample_data(spark, data_root):
    sample_dir = data_root / "sf0.001"
    docs = collect_sorted_rows(
        pq.read_table(sample_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_sorted_rows(repeated_substrings(spark, str(sample_dir))) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_substring_dedup(docs, 50)
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 0, [], b"")])]
)
def test_handles_empty_input_and_null_text(spark, rows, expected):
    assert (
        collect_sorted_rows(deduplicate_substrings(documents(spark, rows))) == expected
    )
