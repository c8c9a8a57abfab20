"""Fixed-length duplicate substring detection using the Burrows-Wheeler transform."""

import numpy as np

from tagtide.llm.arrays import concat_ranges


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first `depth` symbols, using generalized prefix doubling.

    `symbols` must end with a unique zero sentinel. Backward search on this order is exact for
    patterns of up to `depth` symbols, because the order within a pattern's interval does not
    affect its bounds.
    """
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)


def bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute each suffix's longest common prefix (LCP) with its predecessor, up to `threshold`.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger (2013). At each pattern
    length, the intervals are extended backward by every preceding symbol. If an extended interval
    has an unvisited end, the LCP there equals the current length, and only these intervals are
    extended further. LCP values are therefore found in ascending order, so the search can stop at
    `threshold`.
    """
    n = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    last_to_first = np.empty(n, np.int32)
    last_to_first[symbol_order] = np.arange(n)
    repeat_indices = np.flatnonzero(bwt[symbol_order[1:]] == bwt[symbol_order[:-1]])
    prev_occurrence = np.full(n, -1, np.int32)
    next_occurrence = np.full(n, n, np.int32)
    prev_occurrence[symbol_order[repeat_indices + 1]] = symbol_order[repeat_indices]
    next_occurrence[symbol_order[repeat_indices]] = symbol_order[repeat_indices + 1]

    lcp = np.full(n + 1, threshold, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for length in range(threshold):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # A symbol's first and last rows in an interval map to the bounds of the extended interval.
        # Intervals for the same pattern length are disjoint, so sorting aligns starts with ends.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, sizes)]
        starts = np.sort(last_to_first[first_rows])
        ends = np.sort(last_to_first[last_rows]) + 1
        unvisited = lcp[ends] == threshold
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:n]


def min_owner_per_position(
    data: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Return, per position, the minimum owner over all occurrences of its `length`-byte substring."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffixes = suffix_array(symbols, length)
    # Skip the first suffix: it is the sentinel, which has no owner.
    group_starts = np.flatnonzero(
        bounded_lcp(symbols[suffixes - 1], length)[1:] < length
    )
    positions = suffixes[1:]
    min_owners = np.empty_like(owners)
    group_sizes = np.diff(group_starts, append=len(data))
    min_owners[positions] = np.repeat(
        np.minimum.reduceat(owners[positions], group_starts), group_sizes
    )
    return min_owners
