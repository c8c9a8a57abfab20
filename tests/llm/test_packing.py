import bisect
import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from tagtide.llm.tokens import Vocabulary
from tagtide.session import default_settings
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"ab Üà1'.,\n\t\xa0 　\x85😀",
    " ",
    " ",
    "'s",
    " the",
    "<|endoftext|>",
]


def reference_token_ids(vocabulary: Vocabulary, text: str) -> list[int]:
    return vocabulary.tokenizer.encode(text, add_special_tokens=False).ids


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count the sequences in (id, offset, length) rows, asserting no gaps or overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
def test_deduplicated_word_encoding_matches_reference_tokenizer(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(vocabulary, text) for text in texts]


def test_other_tokenizers_encode_full_texts():
    vocabulary = Vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids, offsets = vocabulary.encode(pa.array(["", "Two  words"]))
    assert ids.tolist() == reference_token_ids(
        vocabulary, "Two  words"
    ) and offsets.tolist() == [0, 0, 2]


@pytest.mark.parametrize(
    "length",
    [
        lambda rng: min(1 + int(rng.lognormvariate(4, 1)), 256),
        lambda rng: 1,
        lambda rng: 90 if rng.random() < 0.95 else 1,
    ],
    ids=["mixed", "tiny", "awkward"],
)
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, length):
    rng = random.Random(3)
    lengths = [length(rng) for _ in range(3000)]
    pieces = with_conflicting_columns(
        create_dataframe(spark, "length BIGINT", zip([*lengths, None, 0, 257]))
    )
    packed = pack_pieces(pieces, capacity=256)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    placements = collect_sorted_rows(packed.select("sequence_id", "offset", "length"))
    assert placements[:3] == [(None, None, None), (None, None, 0), (None, None, 257)]
    assert sorted(row[2] for row in placements[3:]) == sorted(lengths)
    assert count_sequences(placements[3:], 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rows = [(None, "nameless"), (1, None), (2, ""), (3, " a" * 63), (4, " a" * 64)]
    rows += [(5, prose("long", 20_000)), (6, "twice"), (6, "twice")]
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), vocabulary, capacity=64),
        capacity=64,
    )
    tokens = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_sorted_rows(assemble_sequences(packed))
    }

    reconstructed = []
    for doc_id, piece, start, length, _, sequence_id, offset in collect_sorted_rows(
        packed
    ):
        if not piece:
            reconstructed.append((doc_id, []))
        assert start == len(reconstructed[-1][1]) and (length == 64 or not piece)
        reconstructed[-1][1].extend(tokens[sequence_id][offset : offset + length])
    assert reconstructed == [
        (doc_id, [*reference_token_ids(vocabulary, text or ""), 0])
        for doc_id, text in rows
    ]


def test_pieces_are_independent_of_arrow_batch_size(spark, vocabulary):
    docs = documents(spark, [(n, prose(n, 7 * n) or None) for n in range(20)])
    with default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 500}):
        from_small_batches = collect_sorted_rows(
            tokenize_into_pieces(docs, vocabulary, capacity=64)
        )
    assert from_small_batches == collect_sorted_rows(
        tokenize_into_pieces(docs, vocabulary, capacity=64)
    )


def test_empty_input(spark, vocabulary):
    assert (
        collect_sorted_rows(
            pack_pieces(tokenize_into_pieces(documents(spark, []), vocabulary))
        )
        == []
    )


def test_encode_parts_with_shared_words_matches_reference_tokenizer(vocabulary):
    parts = [
        [""],
        ["one word, one more", ""],
        [],
        ["", ""],
        [" more wörds\n", "one word"],
    ]
    encoded = vocabulary.encode_parts([pa.array(texts, pa.string()) for texts in parts])
    for texts, (ids, offsets) in zip(parts, encoded, strict=True):
        actual = [ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))]
        assert actual == [vocabulary.tokenizer.encode(text).ids for text in texts]
