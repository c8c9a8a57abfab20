"""Detect and redact secrets: fixed patterns and hard-to-guess credential values.

The input requires `text`. Each row is scanned independently and in full, in linear time and without
a shuffle, so duplicate rows produce duplicate results. Null and empty texts contain no secrets, and
empty input produces empty output. Offsets are in code points, and end offsets are exclusive.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tagtide.llm.columns import as_text, map_values
from tagtide.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

PATTERN_KINDS = ("assign", "access", "hex")
GUESS_KIND = "guess"
# Values that take fewer than 10**MIN_COST guesses are placeholders or too weak to be secrets.
MIN_COST = 8.0
MASK = "[SECRET]"

_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, cost: DOUBLE>>"

# `_ASSIGN` and `_CONTEXT` are matched against ASCII-lowercased text.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_MIN_ASSIGNED_LENGTH = 8

# Contexts that indicate a credential: a config setting, prose, a header, or URL userinfo.
_SECRET_NAMES = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
_KEY_NAMES = r"(?:api|access|secret|private)[_-]?key"
_CONTEXT = re.compile(
    rf"""(?:{_KEY_NAMES}|{_SECRET_NAMES})["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+"""
    r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|["']?(?P<bare>[^\s"',;]++))"""
    rf"""|(?:(?:{_KEY_NAMES}|{_SECRET_NAMES}) (?:is|was):?|bearer) ["']?(?P<prose>[^\s"',;]++)"""
    r"""|://[^\s:/@]++:(?P<url>[^\s/@]++)@"""
)
# Any text with a secret matches this or `_HEX`. The lookahead lets Java skip most positions.
_PREFILTER_PATTERN = r"(?=[pPsStTcCkKbB:A][aAwWeEoOrR/K])(?i:pass|pwd|secret|token|credential|key|bearer|://|akia)"
# A reference to a value stored elsewhere, such as ${NAME}, <name>, [name] or lookup(name).
_REFERENCE = re.compile(
    r"\$[A-Z_]+$|[$%]?[{(<\[].*[})>\]]\W*$|[\w.]+[(\[](?:.*[)\]])?$"
)
_ORDINARY_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*\W*$")


class Span(NamedTuple):
    """A detected secret. `cost` is log10 of the estimated guesses, set only for `GUESS_KIND`."""

    kind: str
    start: int
    end: int
    cost: float | None = None


class SecretScanner:
    """Detects secrets in text. `words` is the attacker's dictionary, most likely words first."""

    def __init__(self, min_cost: float = MIN_COST, words: Sequence[str] = COMMON_WORDS):
        self._min_cost = min_cost
        self._guesser = GuessCostEstimator(words)

    def spans(self, text: str) -> list[Span]:
        """Return secret spans sorted by start. Ties follow `PATTERN_KINDS`, then `GUESS_KIND`."""
        lowercased = text.encode().lower().decode()
        assignments = (
            m for m in _ASSIGN.finditer(lowercased) if len(m[2]) >= _MIN_ASSIGNED_LENGTH
        )
        spans = [
            *(Span("assign", *match.span()) for match in assignments),
            *(Span("access", *match.span()) for match in _ACCESS.finditer(text)),
            *(Span("hex", *match.span()) for match in _HEX.finditer(text)),
            *self._costly_values(text, lowercased),
        ]
        return sorted(spans, key=lambda span: span.start)

    def redacted(self, text: str, mask: str = MASK) -> str | None:
        """Replace secrets with `mask`, merging overlapping spans. Return None if there are none."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], mask]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def _costly_values(self, text: str, lowercased: str) -> Iterator[Span]:
        for context in _CONTEXT.finditer(lowercased):
            start, end = context.span(context.lastgroup)
            value = text[start:end]
            is_prose_word = context.lastgroup == "prose" and _ORDINARY_WORD.match(value)
            if is_prose_word or _REFERENCE.match(value):
                continue
            if (cost := self._guesser.cost(value)) >= self._min_cost:
                yield Span(GUESS_KIND, start, end, cost)


DEFAULT_SCANNER = SecretScanner()


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = DEFAULT_SCANNER
) -> DataFrame:
    """Return each row's `doc_id` (even if null) and secret `spans`. Other columns are ignored."""
    spans = map_values(scanner.spans, _prefilter_text(), _SPANS_SCHEMA)
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = DEFAULT_SCANNER, mask: str = MASK
) -> DataFrame:
    """Mask secrets, preserving all rows and columns. Null and secret-free texts are unchanged."""
    masked = map_values(
        lambda text: scanner.redacted(text, mask), _prefilter_text(), "STRING"
    )
    return docs.withColumn("text", coalesce(masked, "text"))


def _prefilter_text() -> Column:
    """Blank out texts that cannot contain a secret (nearly all), so they never leave the JVM."""
    text = col("text")
    return when(
        text.rlike(_PREFILTER_PATTERN) | text.rlike(_HEX.pattern), as_text("text")
    ).otherwise("")
