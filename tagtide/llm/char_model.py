"""Character n-gram language model of a corpus's words, stored in a hash table sized to fit."""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.llm.arrays import flat_bytes, chunk_ranges
from tagtide.llm.columns import as_text

ORDER = 5
BOUNDARY = " "

_NON_LETTER = re.compile(r"[^\w ]|[\d_]")
_MULTIPLIER = 0x9E3779B97F4A7C15
_PRIOR_COUNT = 2.0
_UNSEEN_LETTER_PROB = 1e-3
_BYTES_PER_CHUNK = 8 << 20
_EMPTY_SLOT = 2**64 - 1
_ASCII_LETTERS_ONLY = _NON_LETTER.sub(BOUNDARY, "".join(map(chr, range(128))))
_COUNT_CACHE_SIZE = 1 << 16
_COST_CACHE_DTYPE = np.dtype(
    [("code", "u8"), ("cost", "f4"), ("known", "?")], align=True
)


def letters_only(text: str) -> str:
    """Replace each non-letter character in `text` with a word boundary."""
    return (
        text.translate(_ASCII_LETTERS_ONLY)
        if text.isascii()
        else _NON_LETTER.sub(BOUNDARY, text)
    )


@dataclass(frozen=True)
class CharModel:
    """Counts of within-word n-grams of up to `order` characters, keyed by 64-bit hash code.

    A code's top `bits` bits select its slot. Collisions use linear probing, with lower codes first.
    """

    codes: np.ndarray
    counts: np.ndarray
    bits: int
    n_chars: int
    order: int

    def cost(self, context: str, char: str) -> float:
        """Return the negative log probability of `char` given its preceding in-word `context`.

        The estimate for each context is smoothed using the next shorter context as its prior.
        """
        return _cost(self.count, context, char)

    def count(self, ngram: str) -> float:
        """Return the within-word count of an n-gram. Word boundaries count as characters."""
        if not ngram:
            return self.n_chars
        code = 0
        for char in ngram:
            code = (code + ord(char)) * _MULTIPLIER % 2**64
        slot = code >> 64 - self.bits
        while (stored_code := self.codes.item(slot)) < code:
            slot += 1
        return self.counts.item(slot) if stored_code == code else 0.0

    def costs(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each string's total `cost` and whether every character was seen in full context.

        Each column of `chars` holds `order - 1` code points of context, followed by a string that
        ends at its first boundary. The context is left-padded and the string is right-padded with
        boundaries.
        """
        context_len = self.order - 1
        is_boundary = chars == ord(BOUNDARY)
        codes = np.zeros(chars.shape, np.uint64)
        probability = _UNSEEN_LETTER_PROB
        context_counts = self.n_chars
        known = True
        for offset in range(self.order):
            codes = (codes[: len(chars) - offset] + chars[offset:]) * np.uint64(
                _MULTIPLIER
            )
            counts = self._counts_of(codes[max(context_len - offset - 1, 0) :])
            ngram_counts = np.minimum(
                counts[context_len - len(chars) :], context_counts
            )
            probability = (ngram_counts + _PRIOR_COUNT * probability) / (
                context_counts + _PRIOR_COUNT
            )
            known = known & ((ngram_counts > 0) | (context_counts == 0))
            context_counts = counts[:-1]
        is_padding = np.zeros_like(is_boundary[context_len:])
        is_padding[1:] = is_boundary[context_len:-1]
        known = (known | is_padding).all(axis=0) & (self.n_chars > 0)
        return np.where(is_padding, 0.0, -np.log(probability)).sum(axis=0), known

    def _counts_of(self, codes: np.ndarray) -> np.ndarray:
        query_codes = codes.ravel()
        slots = (query_codes >> np.uint64(64 - self.bits)).view(np.int64)
        stored_codes = self.codes.take(slots)
        collisions = np.flatnonzero(stored_codes < query_codes)
        while len(collisions):
            slots[collisions] += 1
            stored_codes[collisions] = probed_codes = self.codes.take(slots[collisions])
            collisions = collisions[probed_codes < query_codes[collisions]]
        return (self.counts.take(slots) * (stored_codes == query_codes)).reshape(
            codes.shape
        )


class CostCache:
    """Fixed-size, direct-mapped cache of a model's `costs`, keyed by string and context.

    A new entry evicts the previous one in its slot, and cache misses are computed by the model.
    Entries are not pickled, so a copy sent to a task starts empty.
    """

    def __init__(self, model: CharModel, bits: int = 20):
        self.order = model.order
        self._model, self._bits = model, bits
        self._table = np.zeros(1 << bits, _COST_CACHE_DTYPE)
        self._count = lru_cache(_COUNT_CACHE_SIZE)(model.count)

    def __reduce__(self):
        return type(self), (self._model, self._bits)

    def cost(self, context: str, char: str) -> float:
        """Compute `CharModel.cost` using cached n-gram counts."""
        return _cost(self._count, context, char)

    def costs(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute `CharModel.costs`, reusing cached results where available."""
        codes = np.ones(chars.shape[1], np.uint64)
        for row in chars:
            codes += row
            codes *= np.uint64(_MULTIPLIER)
        slots = (codes >> np.uint64(64 - self._bits)).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["code"] != codes)
        if len(misses):
            new_entries = np.empty(len(misses), _COST_CACHE_DTYPE)
            new_entries["code"] = codes.take(misses)
            new_entries["cost"], new_entries["known"] = self._model.costs(
                chars.take(misses, axis=1)
            )
            entries.put(misses, new_entries)
            self._table.put(slots.take(misses), new_entries)
        return entries["cost"], entries["known"]


def fit_char_model(docs: DataFrame, order: int = ORDER) -> CharModel:
    """Fit a model on the lowercased words in `text`, using 2 to 4 slots per distinct n-gram."""
    texts_df = docs.select(as_text("text").alias("text"))
    counts_df = texts_df.mapInArrow(
        partial(_count_ngrams, order), "code BIGINT, count DOUBLE"
    )
    totals = counts_df.groupBy("code").agg(F.sum("count").alias("count")).toArrow()
    codes = totals["code"].to_numpy().view(np.uint64)
    counts = totals["count"].to_numpy()
    sort_indices = np.argsort(codes)
    ranks = np.arange(len(codes))
    bits = len(codes).bit_length() + 1
    initial_slots = (codes[sort_indices] >> np.uint64(64 - bits)).view(np.int64)
    slots = np.maximum.accumulate(initial_slots - ranks) + ranks
    size = slots.max(initial=2**bits) + 2
    slot_codes = np.full(size, _EMPTY_SLOT, np.uint64)
    slot_counts = np.zeros(size, np.float32)
    slot_codes[slots], slot_counts[slots] = codes[sort_indices], counts[sort_indices]
    return CharModel(
        slot_codes, slot_counts, bits, int(counts[codes == 0].sum()), order
    )


def _cost(get_count: Callable[[str], float], context: str, char: str) -> float:
    probability = _UNSEEN_LETTER_PROB
    for start in range(len(context), -1, -1):
        context_count = get_count(context[start:])
        ngram_count = (
            min(get_count(context[start:] + char), context_count)
            if context_count
            else 0.0
        )
        probability = (ngram_count + _PRIOR_COUNT * probability) / (
            context_count + _PRIOR_COUNT
        )
    return -math.log(probability)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per chunk of texts. Code 0 (the empty n-gram) counts all characters."""
    for batch in batches:
        for start, end in chunk_ranges(flat_bytes(batch["text"])[1], _BYTES_PER_CHUNK):
            chars, weights = _weighted_chars(batch["text"][start:end])
            yield pa.record_batch({"code": [0], "count": [weights.sum()]})
            codes = np.zeros(len(chars), np.uint64)
            within_word = np.ones(len(chars), bool)
            for offset in range(min(order, len(chars))):
                next_chars = chars[offset:]
                codes = (codes[: len(next_chars)] + next_chars) * np.uint64(_MULTIPLIER)
                within_word = within_word[: len(next_chars)]
                ngrams = pa.array(codes[within_word].view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    ngrams.indices.to_numpy(), weights[offset:][within_word]
                )
                yield pa.record_batch(
                    {"code": ngrams.dictionary, "count": counts.astype(float)}
                )
                if offset:
                    within_word = within_word & (next_chars != ord(BOUNDARY))


def _weighted_chars(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the distinct words, separated by single boundaries, with weights.

    Each character is weighted by the frequency of its word.
    """
    tokens, counts = pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
    tokens = pc.utf8_lower(tokens)
    joined = letters_only(BOUNDARY.join(["", *tokens.to_pylist(), ""]))
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    weights = np.repeat(counts.to_numpy(), pc.utf8_length(tokens).to_numpy() + 1)
    is_letter = chars != ord(BOUNDARY)
    keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
    return chars[keep_mask], np.append(0.0, weights)[keep_mask]
