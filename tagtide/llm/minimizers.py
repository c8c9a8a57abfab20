"""Minimizers for routing equal substrings to the same partition (Roberts et al., 2004).

A window is a fixed-length byte string. Its minimizer (anchor) is the minimum hash of its k-grams,
where k is about half the window size. Equal windows share a minimizer, as do most adjacent ones.
"""

from typing import NamedTuple

import numpy as np

from tagtide.llm.arrays import run_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)
_WINDOWS_PER_CHUNK = 1 << 15


class Stretches(NamedTuple):
    """Byte spans in which all windows share the same anchor hash."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def only(self, selector: np.ndarray) -> "Stretches":
        """Return the spans selected by a boolean mask or an index array."""
        return Stretches(*(column[selector] for column in self))


def minimizer_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Return spans that cover every window exactly once without crossing text boundaries."""
    gram_size = max(1, (window_size - 1) // 2)
    words = _words(data, window_size)
    anchors = [np.zeros(0, np.uint64)]
    starts = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(data), _WINDOWS_PER_CHUNK):
        n_windows = min(_WINDOWS_PER_CHUNK, len(data) - chunk_start)
        min_hashes = _hash_substrings(
            words,
            slice(chunk_start, chunk_start + n_windows + window_size - gram_size),
            gram_size,
        )
        n_covered = 1
        while len(min_hashes) > n_windows:
            step = min(n_covered, len(min_hashes) - n_windows)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        text_starts = (
            offsets[
                slice(*np.searchsorted(offsets, [chunk_start, chunk_start + n_windows]))
            ]
            - chunk_start
        )
        boundaries = np.sort(
            np.concatenate([run_offsets(min_hashes)[:-1], text_starts])
        )
        anchors.append(min_hashes[boundaries])
        starts.append(chunk_start + boundaries)

    starts = np.concatenate(starts)
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
    ends = np.minimum(np.append(starts[1:], len(data)) + window_size - 1, text_ends)
    spans = Stretches(_mix_bits(np.concatenate(anchors)), starts, ends)
    return spans.only(ends - starts >= window_size)


def single_window_spans(
    data: np.ndarray, starts: np.ndarray, window_size: int
) -> Stretches:
    """Return one span per window, using the hash of the whole window as its anchor."""
    return Stretches(
        _hash_substrings(_words(data, window_size), starts, window_size),
        starts,
        starts + window_size,
    )


def _words(data: np.ndarray, padding: int) -> np.ndarray:
    """Return the 64-bit word at each byte offset, including `padding` offsets past the end."""
    padded = np.append(data, np.zeros(padding + 8, np.uint8))
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def _hash_substrings(
    words: np.ndarray, positions: slice | np.ndarray, length: int
) -> np.ndarray:
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        block = words[offset:][positions]
        if length - offset < 8:
            block = block << np.uint64(8 * (8 - length + offset))
        hashes = _mix_bits(hashes ^ block)
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> _HALF_BITS
    return values
