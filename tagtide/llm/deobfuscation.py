"""Undo leetspeak, spacing and repetition with a noisy channel model.

The channel may replace a letter with a look-alike, repeat it, or insert separators after it. Each
character of an obfuscated word therefore has several candidate decodings, which form a lattice. The
Viterbi algorithm finds the most likely path under the channel and a character language model.

Every run of separators is scored. The lattice spans a run if the model has seen the surrounding
letters within a word and scores the joined word as more likely than two separate words.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice, product

import numpy as np

from tagtide.llm.char_model import BOUNDARY, CharModel, CostCache, letters_only

# Maps each leetspeak symbol to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " \t\xa0.-_*"

# Channel edit costs, as negative log probabilities.
_LOOK_ALIKE_COST = 1.5
_REPEAT_COST = 1.5
_SEPARATOR_COST = 1.5
_EXTRA_SEPARATOR_COST = 0.1
# Whitespace is almost always a word boundary, except between single letters.
_SPLIT_COST = 7.0
_ADJACENT_SYMBOL_COST = 4.0

_LETTER = r"[^\W\d_]"
_GLYPH = r"(?:[^\W_]|[@$])"
# Words with these signs of obfuscation are decoded regardless of the adjacent words.
_REPEATED = re.compile(rf"({_LETTER})\1(\1+)?")
_ADJACENT_SYMBOL = re.compile(
    rf"[0-9@$!|+*._-](?:(?={_LETTER})|(?<={_LETTER}[0-9@$])(?![0-9@$]{{2}}))"
)
_SPACED = re.compile(
    rf"[ ._*-](?=.[ ._*-])(?<={_GLYPH}.)(?<!{_GLYPH}..){_GLYPH}(?:[ ._*-]{_GLYPH}(?!{_GLYPH}))+"
)
_SEPARATOR_RUN = re.compile(f"[{re.escape(SEPARATORS)}]+")
_SPELLED_OUT = re.compile(
    rf"(?<!{_GLYPH}.){_SEPARATOR_RUN.pattern}+.(?!{_GLYPH})|[._*-]++(?![ \t\xa0])"
)
_IN_WORD = re.compile(r"[\w@$!|+*.-]*")
_TRAILING_PUNCTUATION = ".-_*!|"
# Flag a double letter when a single letter is this many times more frequent in the same context.
_RARE_DOUBLE_THRESHOLD = 20
_CACHE_SIZE = 200_000
_GAPS_PER_CHUNK = 1 << 14
_CHARS_PER_CHUNK = 1 << 18

# Lookup tables indexed by code point. Higher code points are clipped to the last entry.
_IS_SEPARATOR = np.array([chr(code) in SEPARATORS for code in range(256)])
_FIRST_READING, _LAST_READING = (
    np.array(
        [ord(LOOK_ALIKES.get(chr(code), "\0")[idx]) for code in range(256)], np.uint32
    )
    for idx in (0, -1)
)
_IS_GLYPH = np.array([chr(code).isalpha() for code in range(256)]) | (
    _FIRST_READING > 0
)


class Decoder:
    """Deobfuscate text with a character language model, keeping results in bounded caches."""

    def __init__(self, model: CharModel):
        self._model = model
        self._costs = CostCache(model)
        self._steps: dict[tuple[str, str], tuple[str, float]] = {}
        self._decoded: dict[str, str] = {}
        self._doubles: dict[str, bool] = {}

    def restore(self, text: str) -> str:
        """Lowercase `text` and replace each suspect word with its most likely decoding."""
        text = text.lower()
        parts, prev_end = [], 0
        elongated = [
            run.span()
            for run in _find_repeated_letters(text)
            if self._is_stretched(run)
        ]
        pattern_spans = (
            m.span()
            for m in chain(_ADJACENT_SYMBOL.finditer(text), _SPACED.finditer(text))
        )
        flagged = chain(
            elongated, pattern_spans, _find_split_words(self._costs, text, elongated)
        )
        for start, end in _find_suspect_spans(text, flagged):
            parts += [text[prev_end:start], self.decode(text[start:end])]
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def restore_all(self, texts: Iterable[str]) -> Iterator[str]:
        """Apply `restore` to each text, batching short texts as obfuscation never spans lines."""
        for chunk in _chunk_texts(texts, _CHARS_PER_CHUNK):
            lines = iter(self.restore("\n".join(chunk)).split("\n"))
            for text in chunk:
                yield "\n".join(islice(lines, text.count("\n") + 1))

    def decode(self, word: str) -> str:
        """Return the most likely decoding of a lowercase word, which may contain separators."""
        if word not in self._decoded:
            if len(self._decoded) + len(self._steps) > _CACHE_SIZE:
                self._decoded.clear()
                self._steps.clear()
            self._decoded[word] = self._viterbi(word)
        return self._decoded[word]

    def step(self, context: str, char: str) -> tuple[str, float]:
        """Return the next language model state and transition cost. A non-letter ends the word."""
        transition = self._steps.get((context, char))
        if transition is None:
            if char.isalpha():
                next_context = (context + char)[1 - self._model.order :]
                transition = next_context, self._costs.cost(context, char)
            elif char and context != BOUNDARY:
                transition = BOUNDARY, self._costs.cost(context, BOUNDARY)
            else:
                transition = context, 0.0
            self._steps[context, char] = transition
        return transition

    def _is_stretched(self, repeat: re.Match) -> bool:
        if repeat[2]:
            return True
        start, text = repeat.start(), repeat.string
        window = text[start - 1 : start + 3] if start else BOUNDARY + text[:3]
        if window not in self._doubles:
            if len(self._doubles) > _CACHE_SIZE:
                self._doubles.clear()
            ngram = letters_only(window).ljust(4)
            count = self._model.count
            self._doubles[window] = count(
                ngram[0] + ngram[2:]
            ) > _RARE_DOUBLE_THRESHOLD * count(ngram)
        return self._doubles[window]

    def _viterbi(self, word: str) -> str:
        # Map each state to its minimum cost and path, a linked list of (previous path, character).
        paths, get_cached = {BOUNDARY: (0.0, None)}, self._steps.get
        for candidates in build_lattice(word):
            next_paths = {}
            for context, (path_cost, path) in paths.items():
                for char, channel_cost in candidates:
                    next_context, lm_cost = get_cached((context, char)) or self.step(
                        context, char
                    )
                    cost = path_cost + channel_cost + lm_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (path, char)
            paths = next_paths
        best = min(
            paths,
            key=lambda context: paths[context][0] + self.step(context, BOUNDARY)[1],
        )
        path, reversed_chars = paths[best][1], []
        while path:
            path, char = path
            reversed_chars.append(char)
        return "".join(reversed(reversed_chars))


def build_lattice(word: str) -> Iterator[list[tuple[str, float]]]:
    """Yield (candidate, channel cost) pairs per character. An empty candidate is a deletion."""
    for pos, char in enumerate(word):
        is_plain = char not in LOOK_ALIKES or char in SEPARATORS
        candidates = [(char, 0.0 if is_plain else _ADJACENT_SYMBOL_COST)]
        candidates += [
            (letter, _LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")
        ]
        if char in SEPARATORS:
            candidates.append(("", _separator_cost(word, pos)))
        elif pos and word[pos - 1] == char:
            candidates.append(("", _REPEAT_COST))
        yield candidates


def _chunk_texts(texts: Iterable[str], n_chars: int) -> Iterator[list[str]]:
    """Group consecutive texts into chunks of about `n_chars` characters without splitting any."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text) + 1
        if size >= n_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def _find_repeated_letters(text: str) -> Iterator[re.Match]:
    """Find repeated letters, applying the regex only where a run of equal characters starts."""
    chars = _code_points(text)
    equals_prev = np.append(False, chars[1:] == chars[:-1])
    starts = np.flatnonzero(equals_prev[1:] & ~equals_prev[:-1]).tolist()
    return filter(None, (_REPEATED.match(text, start) for start in starts))


def _separator_cost(word: str, pos: int) -> float:
    if pos and word[pos - 1] in SEPARATORS:
        return _EXTRA_SEPARATOR_COST
    return _SEPARATOR_COST if _SPELLED_OUT.match(word, pos) else _SPLIT_COST


def _find_split_words(
    model: CostCache, text: str, elongated_spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield spans of separators that may be inside a word, including the glyph on each side.

    Elongated runs are collapsed to one letter. Nearby gaps are then rescored with two letters.
    """
    chars = _code_points(text)
    is_separator = _IS_SEPARATOR.take(chars, mode="clip")
    is_glyph = _IS_GLYPH.take(chars, mode="clip") & ~is_separator
    non_latin1 = np.flatnonzero(chars >= len(_IS_GLYPH))
    is_glyph[non_latin1] = np.char.isalpha(chars[non_latin1].view("<U1"))
    hard_breaks = np.flatnonzero(~is_glyph & ~is_separator)
    separators = np.flatnonzero(is_separator)
    for keep_double in (False, True) if elongated_spans else (False,):
        keep_mask = is_glyph.copy()
        for start, end in elongated_spans:
            keep_mask[start + 1 + keep_double : end] = False
        offsets = np.flatnonzero(keep_mask)
        n_before = np.cumsum(keep_mask, dtype=np.int32)
        # Mark required and possible word boundaries before each glyph and after the last one.
        must_end = np.zeros(len(offsets) + 1, bool)
        must_end[[0, -1]] = must_end[n_before.take(hard_breaks)] = True
        may_end = must_end.copy()
        may_end[n_before.take(separators)] = True
        candidate_mask = may_end & ~must_end
        if keep_double:
            second_idx = n_before.take([start for start, _ in elongated_spans])
            nearby = np.zeros_like(candidate_mask)
            nearby.put(
                second_idx[:, None] + np.arange(2 - model.order, model.order),
                True,
                mode="clip",
            )
            candidate_mask &= nearby
        for gaps in _find_intraword_gaps(
            model, chars.take(offsets), candidate_mask, may_end, must_end
        ):
            yield from zip(
                offsets[gaps - 1].tolist(), (offsets[gaps] + 1).tolist(), strict=True
            )


def _find_intraword_gaps(
    model: CostCache,
    glyphs: np.ndarray,
    candidate_mask: np.ndarray,
    may_end: np.ndarray,
    must_end: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield indices of the gaps in `candidate_mask` that may be inside a word.

    The word may also span nearby gaps, so every possible start and end within the model's context
    window is evaluated.
    """
    all_gaps = np.flatnonzero(candidate_mask)
    offsets = np.arange(1, model.order)[:, None]
    window_offsets = np.concatenate([-offsets[::-1], offsets - 1])

    def get_length_mask(boundaries: np.ndarray) -> np.ndarray:
        is_valid = may_end.take(boundaries, mode="clip")
        is_valid[-1] = True
        for row, is_end in enumerate(must_end.take(boundaries[:-1], mode="clip"), 1):
            is_valid[row:] &= ~is_end
        return is_valid

    for chunk_start in range(0, len(all_gaps), _GAPS_PER_CHUNK):
        gaps = all_gaps[chunk_start : chunk_start + _GAPS_PER_CHUNK]
        full_windows = glyphs.take(gaps + window_offsets, mode="clip")
        indices, windows = [], []
        sides = enumerate(get_length_mask(gaps - offsets), 1), enumerate(
            get_length_mask(gaps + offsets), 1
        )
        for (left, may_start), (right, may_stop) in product(*sides):
            indices.append(np.flatnonzero(may_start & may_stop))
            windows.append(window := full_windows.take(indices[-1], axis=1))
            window[: len(offsets) - left] = window[len(offsets) + right :] = ord(
                BOUNDARY
            )
        gap_idx = np.concatenate(indices)
        channel_cost = np.where(
            may_end[gaps - 1] & may_end[gaps + 1], _SEPARATOR_COST, _SPLIT_COST
        )
        yield gaps[
            gap_idx[
                _find_joinable_windows(model, np.hstack(windows), channel_cost[gap_idx])
            ]
        ]


def _find_joinable_windows(
    model: CostCache, windows: np.ndarray, channel_cost: np.ndarray
) -> np.ndarray:
    """Return the column indices of windows whose two halves can be joined.

    A window qualifies if some decoding costs less as one word of known n-grams than as two words.
    """
    width = model.order - 1
    windows, columns = _expand_look_alikes(windows)
    word_ends = windows[: width + 1].copy()
    word_starts = windows.copy()
    word_ends[width] = word_starts[:width] = ord(BOUNDARY)
    split_cost = model.costs(word_ends)[0] + model.costs(word_starts)[0]

    # Costs are non-negative, so a candidate can be pruned once it reaches the split cost.
    channel_cost = channel_cost.take(columns)
    active = np.flatnonzero(channel_cost < split_cost)
    join_cost = np.zeros(len(active), np.float32)
    for start in range(width):
        ngrams = windows[start : start + model.order].take(active, axis=1)
        cost, known = model.costs(ngrams)
        ended = ngrams[-2] == ord(BOUNDARY)
        join_cost += cost * ~ended
        keep_idx = np.flatnonzero(
            (known | ended)
            & (join_cost + channel_cost.take(active) < split_cost.take(active))
        )
        active = active.take(keep_idx)
        join_cost = join_cost.take(keep_idx)
    return columns.take(active)


def _expand_look_alikes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand look-alikes to letters, returning the windows and their source column indices.

    Windows that contain look-alikes but no letters are dropped.
    """
    is_plain = ((windows >= ord("a")) & (windows <= ord("z"))) | (
        windows == ord(BOUNDARY)
    )
    is_plain = is_plain.all(axis=0)
    plain_idx = np.flatnonzero(is_plain)
    columns = np.flatnonzero(~is_plain)
    decoded = windows.take(columns, axis=1)
    first, last = (
        table.take(decoded, mode="clip") for table in (_FIRST_READING, _LAST_READING)
    )
    src_idx = np.flatnonzero(((first == 0) & (decoded != ord(BOUNDARY))).any(axis=0))
    decoded = np.where(first > 0, first, decoded).take(src_idx, axis=1)
    for row in np.flatnonzero((first != last).any(axis=1)):
        ambiguous = (first[row] != last[row])[src_idx]
        variants = decoded.compress(ambiguous, axis=1)
        variants[row] = last[row, src_idx[ambiguous]]
        decoded, src_idx = np.hstack([decoded, variants]), np.append(
            src_idx, src_idx[ambiguous]
        )
    unchanged = windows.take(plain_idx, axis=1)
    return np.hstack([unchanged, decoded]), np.append(plain_idx, columns[src_idx])


def _find_suspect_spans(
    text: str, flagged: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Expand the `flagged` spans to whole words, merge overlaps and yield them in order."""
    spans = []
    for start, end in sorted(flagged):
        prev_end = spans[-1][1] if spans else 0
        if end <= prev_end:
            continue
        while start > prev_end and _IN_WORD.fullmatch(text, start - 1, start):
            start -= 1
        if start < prev_end:
            start = spans.pop()[0]
        spans.append((start, _IN_WORD.match(text, end).end()))
    for start, end in spans:
        yield start, start + len(text[start:end].rstrip(_TRAILING_PUNCTUATION))
