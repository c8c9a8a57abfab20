"""Estimate the guesses needed to crack a password using common patterns (Wheeler, 2016).

Costs are base-10 logarithms of guess counts, so segment costs are additive.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

# Common passwords and placeholders from documentation and templates, roughly most likely first.
COMMON_WORDS = """
password 123456 qwerty admin secret test example changeme your here my the token key api pass
passwd user login default welcome letmein root guest master hello none null nil true false
undefined empty string value placeholder sample dummy demo foo bar baz todo redacted hidden
masked required optional invalid incorrect wrong missing expired unknown enter insert replace
change me new old current reset access auth private public client server config env environ
get input name id not set with this is and of to goes some random strong secure super local
dev prod temp database data base abc iloveyou love monkey dragon football baseball sunshine
princess shadow superman batman trustno1 hunter freedom whatever computer internet summer
winter spring autumn
""".split()

# Unshifted and shifted US keyboard rows. Each row is offset by half a key from the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}|", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: complex(column, row)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_KEY_MOVES = frozenset({1, -1, 1j, -1j, 1 - 1j, -1 + 1j})
_ALPHABET_POSITIONS = {
    letter: ord(letter) for letter in string.ascii_letters + string.digits
}
_ALPHABET_MOVES = frozenset({1, -1})

# Maps uppercase letters and leetspeak symbols to lowercase letters.
_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "4@31!05$7", string.ascii_lowercase + "aaeiiosst"
)

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
# Regex and cost for each date format, based on the number of dates it can represent.
_DATES = [
    (re.compile(f"(?=({regex}))", re.ASCII), math.log10(count))
    for regex, count in (
        (_YEAR, 200),
        (rf"{_YEAR}([-./_]?){_MONTH}\2{_DAY}", 200 * 366),
        (rf"{_DAY}([-./_]?){_MONTH}\2(?:{_YEAR}|\d\d)", 200 * 366),
        (rf"{_MONTH}([-./_]?){_DAY}\2(?:{_YEAR}|\d\d)", 200 * 366),
    )
]
_REPEATS = (
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{1,32})\1+", re.DOTALL),
)

_BRUTE_FORCE_COST = math.log10(16)
# Per-segment penalty, since the attacker must also guess each segment's pattern type.
_SEGMENT_COST = math.log10(4)
_MIN_WALK_LENGTH = 3


class Segment(NamedTuple):
    """A character range [`start`, `end`) with its matched `pattern` and guess `cost`."""

    start: int
    end: int
    pattern: str
    cost: float


class GuessCostEstimator:
    """Estimate guess cost from a ranked list of `words`, dates, repeats, walks and brute force."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate(words, 1):
            self._ranks.setdefault(word.translate(_UNLEET_TABLE), (rank, word))
        self._lengths = sorted({len(word) for word in self._ranks if word})

    def cost(self, value: str) -> float:
        """Return the minimum segmentation cost, or zero for an empty value."""
        return sum(segment.cost + _SEGMENT_COST for segment in self.segmentation(value))

    def segmentation(self, value: str) -> list[Segment]:
        """Split `value` into pattern and brute-force segments at minimum cost, in linear time."""
        by_end = defaultdict(list)
        for match in self.matches(value):
            by_end[match.end].append(match)

        min_costs, backpointers = [0.0], [None]
        brute_start = 0
        for end in range(1, len(value) + 1):
            brute = Segment(
                brute_start, end, "brute", (end - brute_start) * _BRUTE_FORCE_COST
            )
            segment = min(
                chain([brute], by_end[end]), key=lambda s: min_costs[s.start] + s.cost
            )
            min_costs.append(min_costs[segment.start] + segment.cost + _SEGMENT_COST)
            backpointers.append(segment)
            if min_costs[end] < min_costs[brute_start] + brute.cost:
                brute_start = end

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield the pattern matches in `value`. Matches may overlap."""
        yield from self._words(value)
        yield from _find_walks(value, "keyboard", _KEY_POSITIONS, _KEY_MOVES)
        yield from _find_walks(value, "sequence", _ALPHABET_POSITIONS, _ALPHABET_MOVES)
        for regex, cost in _DATES:
            yield from (
                Segment(*date.span(1), "date", cost) for date in regex.finditer(value)
            )
        for repeat in chain.from_iterable(regex.finditer(value) for regex in _REPEATS):
            n_repeats = len(repeat[0]) // len(repeat[1])
            yield Segment(
                *repeat.span(), "repeat", self.cost(repeat[1]) + math.log10(n_repeats)
            )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_UNLEET_TABLE)
        for length in self._lengths:
            for start in range(len(value) - length + 1):
                end = start + length
                if entry := self._ranks.get(normalized[start:end]):
                    rank, word = entry
                    n_edits = min(
                        sum(
                            a != b
                            for a, b in zip(value[start:end], variant, strict=False)
                        )
                        + penalty
                        for penalty, variant in enumerate((word, word.upper()))
                    )
                    yield Segment(start, end, "word", math.log10(rank * 2**n_edits))


def _find_walks(
    value: str, pattern: str, positions: dict, moves: frozenset
) -> Iterator[Segment]:
    """Yield keyboard walks or sequences. The cost covers the start, the length and each turn."""
    start = straight_start = turns = 0
    direction = None
    for end in range(2, len(value) + 1):
        prev_pos = positions.get(value[end - 2])
        pos = positions.get(value[end - 1])
        move = None if prev_pos is None or pos is None else pos - prev_pos
        if move not in moves:
            start, turns, direction = end - 1, 0, None
            continue
        if move != direction:
            straight_start = end - 2
            turns = turns + 1
            direction = move
        for walk_start, walk_turns in {start: turns, straight_start: 1}.items():
            if end - walk_start >= _MIN_WALK_LENGTH:
                turn_cost = walk_turns * math.log10(len(moves) * (end - walk_start))
                yield Segment(
                    walk_start, end, pattern, math.log10(len(positions)) + turn_cost
                )
