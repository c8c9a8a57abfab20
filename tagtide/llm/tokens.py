"""Batch tokenization using a `tokenizers` vocabulary file."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagtide.llm.arrays import flat_bytes, lists, lengths_to_offsets, chunk_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_CALL = 512
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
# These characters always start a new token after a letter.
_PUNCTUATION = '!"#$%&()*+,-./:;?'


class Vocabulary:
    """A serializable tokenizer that executors can use without access to the vocabulary file.

    `path` defaults to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = file.read_text(encoding="utf-8")
        self._words_stand_alone = _words_stand_alone(json.loads(self._definition))

    def __getstate__(self) -> dict:
        return {
            "_definition": self._definition,
            "_words_stand_alone": self._words_stand_alone,
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with padding and truncation disabled. Parallelism is left to Spark."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts` and the offset of each text."""
        return next(self.encode_parts([texts]))

    def encode_parts(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `encode` result for each batch, keeping only one batch's ids in memory.

        If words can be tokenized independently, they are deduplicated across all batches and
        encoded once.
        """
        if not self._words_stand_alone:
            yield from map(self._encode_texts, batches)
            return
        split_batches = [_words(*flat_bytes(texts)) for texts in batches]
        all_words = pa.chunked_array(
            [words for words, _ in split_batches], pa.large_string()
        )
        empty_words = pa.array([], all_words.type).dictionary_encode()
        dict_encoded = pa.concat_arrays(
            all_words.dictionary_encode().chunks or [empty_words]
        )
        ids_by_word = self._encode_words(dict_encoded.dictionary)
        indices = dict_encoded.indices
        for words, text_offsets in split_batches:
            ids = ids_by_word.take(indices[: len(words)])
            indices = indices[len(words) :]
            yield ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
                np.int64
            )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(_encode_ids(self.tokenizer, text.as_py()), np.int32)
            for text in texts
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        return ids, lengths_to_offsets([len(token_ids) for token_ids in encoded])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD), bool)
        other_ids = self._ids_per_word(words.filter(~is_plain), in_runs=False)
        plain_ids = self._ids_per_word(words.filter(is_plain), in_runs=True)
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return pa.concat_arrays([other_ids, plain_ids]).take(inverse_order)

    def _ids_per_word(self, words: pa.Array, in_runs: bool) -> pa.ListArray:
        """Return the token ids of each word.

        `in_runs` concatenates words before encoding. This is twice as fast, but only valid for
        words that need no further pre-tokenization.
        """
        data, offsets = flat_bytes(words)
        encoded = (
            (
                _encode_ids(
                    self._merger, data[offsets[start] : offsets[end]].tobytes().decode()
                )
                if in_runs
                else _encode_ids(self.tokenizer, words[start:end].to_pylist())
            )
            for start, end in chunk_ranges(offsets, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        first_token_indices = np.searchsorted(token_offsets, offsets)
        if in_runs and (token_offsets[first_token_indices] != offsets).any():
            # A BPE merge crossed a word boundary, so fall back to encoding words separately.
            return self._ids_per_word(words, in_runs=False)
        return lists(ids, first_token_indices)

    @cached_property
    def _merger(self) -> Tokenizer:
        """The tokenizer with regex pre-tokenization disabled."""
        tokenizer = Tokenizer(self.tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte lengths by token id. A byte-level vocabulary uses one character per byte."""
        vocab = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int32)
        lengths[list(vocab.values())] = [len(token) for token in vocab]
        return lengths


def _encode_ids(tokenizer: Tokenizer, text: str | list[str]) -> list[int]:
    (encoding,) = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
    )
    return encoding.ids


def _words_stand_alone(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never cross word boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_plain = all(
        re.fullmatch(r"<[\w|]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and added_tokens_are_plain
    )


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the index of each text's first word.

    Splits occur only at guaranteed token boundaries: before a space adjacent to a visible ASCII
    character, and between a letter and punctuation.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    after_letter = (
        np.flatnonzero((data[:-1] - ord("a") < 26) & (data[1:] - ord("!") < 31)) + 1
    )
    is_boundary[after_letter] = np.isin(data[after_letter], list(_PUNCTUATION.encode()))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, offsets)
