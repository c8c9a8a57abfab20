"""Pure Python reference implementation of the counting logic, favouring clarity over speed."""

import io
from collections import Counter, defaultdict
from collections.abc import Iterable

import regex


def lines(text: str) -> list[str]:
    return [line.removesuffix("\n") for line in io.StringIO(text + "\n", newline=None)]


def words(text: str) -> list[str]:
    return [word for line in lines(text) for word in line.split(" ")]


def hashtags(text: str) -> list[str]:
    return [word for word in words(text) if "#" in word]


def strict_hashtags(text: str) -> list[str]:
    matches = regex.findall(r"(?<![\p{L}\p{M}\p{Nd}_])#[\p{L}\p{M}\p{Nd}_]+", text)
    return [match for match in matches if regex.search(r"\p{L}", match)]


def vocabulary(text: str) -> list[str]:
    prose = " ".join(word for word in words(text) if not regex.search("#|@|://", word))
    return list(
        dict.fromkeys(match.lower() for match in regex.findall(r"[\p{L}\p{M}]+", prose))
    )


def window_counts(
    occurrences: Iterable[tuple[float, str]], size: int = 30, slide: int = 10
) -> dict[int, Counter]:
    """Return token counts keyed by window end, given (epoch seconds, token) pairs."""
    windows = defaultdict(Counter)
    for timestamp, token in occurrences:
        first_end = int(timestamp // slide + 1) * slide
        for window_end in range(first_end, first_end + size, slide):
            windows[window_end][token] += 1
    return windows


def top(counts: dict[int, Counter], k: int = 10) -> list[tuple[int, int, str, int]]:
    """Return the top `k` tokens for each time as sorted (time, rank, token, count) rows."""
    return [
        (time, rank, token, count)
        for time in sorted(counts)
        for rank, (token, count) in enumerate(best(counts[time], k), start=1)
    ]


def best(counts: Counter, k: int) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0].encode()))[:k]
