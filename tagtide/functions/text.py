"""Tokenization of post text into lines, words and hashtags.

The basic tokenizers do no normalization: case and punctuation are preserved, U+0020 is the only
word delimiter, and the empty string between two spaces counts as a word. Use
`extract_strict_hashtags` and `extract_distinct_words` for stricter tokenization.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collate,
    concat,
    java_method,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tagtide.functions import ColumnOrName, as_column

UNKNOWN_LANGUAGE = "und"

# The ASCII, small and full-width number signs: every character that NFKC normalizes to '#'.
NUMBER_SIGNS = "#﹟＃"

_LINE_ENDS = ("\r\n", "\r", "\n")
_TAG_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"
# Also consumes the character before '#': Java's lookbehind mishandles code points above U+FFFF.
_STRICT_HASHTAG = (
    rf"[^{_TAG_CHARACTERS}](#[\p{{M}}\p{{Nd}}_]*+\p{{L}}[{_TAG_CHARACTERS}]*+)"
)
# Skips whole words without '#' and captures the next word. It never backtracks.
_NEXT_HASHTAG = r"\G(?:[^ \r\n#]*+[ \r\n])*+([^ \r\n#]*+#[^ \r\n]*+)"


def lines(text: ColumnOrName) -> Column:
    """Split `text` into lines as a line reader would after a line feed is appended.

    CRLF, CR and LF are all line terminators, so a trailing CR forms a CRLF with the appended LF.
    """
    return split(_strip_trailing_cr(text), "|".join(_LINE_ENDS))


def words(text: ColumnOrName) -> Column:
    """Split `text` on single spaces. Line breaks are preserved within words."""
    return split(text, " ")


def unfolded(text: ColumnOrName) -> Column:
    """Join the text's `lines` with single spaces, without using regular expressions."""
    joined = _strip_trailing_cr(text)
    for line_end in _LINE_ENDS:
        joined = replace(joined, lit(line_end), lit(" "))
    return joined


def framed_words(text: ColumnOrName) -> Column:
    """Split all of the text's `lines` into a single array of words."""
    return words(unfolded(text))


def has_number_sign(text: ColumnOrName) -> Column:
    """Check whether `text` contains '#'. Any word that does counts as a hashtag."""
    return as_column(text).contains("#")


def hashtags(text: ColumnOrName) -> Column:
    """Extract the hashtags among the text's `framed_words`, preserving order and duplicates."""
    matches = regexp_extract_all(text, lit(_NEXT_HASHTAG), 1)
    return when(has_number_sign(text), matches).otherwise(array())


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether all characters are ASCII (up to U+007F), i.e. one byte each in UTF-8."""
    return octet_length(text) == length(text)


def language_or_unknown(lang: ColumnOrName) -> Column:
    """Return the language code, or `UNKNOWN_LANGUAGE` if it is null."""
    return coalesce(lang, lit(UNKNOWN_LANGUAGE))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase `text` using Unicode rules, because plain `lower` depends on the system locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_nfkc(text: ColumnOrName) -> Column:
    """Normalize `text` to NFKC with Spark's bundled ICU library. ASCII is already normalized."""
    method = (lit("com.ibm.icu.text.Normalizer"), lit("compose"))
    with_compatibility = lit(True)
    composed = java_method(*method, as_column(text), with_compatibility)
    return when(~is_ascii(text), composed).otherwise(as_column(text))


def extract_strict_hashtags(text: ColumnOrName) -> Column:
    """Extract each word-initial '#' with the letters, marks, digits and underscores that follow.

    A hashtag must contain a letter. '#a#b' yields '#a', while 'c#' and '#1' do not match.
    """
    return regexp_extract_all(concat(lit(" "), text), lit(_STRICT_HASHTAG), 1)


def is_prose(word: ColumnOrName) -> Column:
    """Check that a word is not a hashtag, mention or URL."""
    word = as_column(word)
    return ~(has_number_sign(word) | word.contains("@") | word.contains("://"))


def extract_letter_runs(text: ColumnOrName) -> Column:
    """Extract all maximal runs of Unicode letters and marks."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]++"), 0)


def extract_distinct_words(text: ColumnOrName) -> Column:
    """Extract the distinct lowercased letter runs, excluding hashtags, mentions and URLs."""
    prose = array_join(F.filter(framed_words(text), is_prose), " ")
    return array_distinct(transform(extract_letter_runs(prose), lower_case))


def _strip_trailing_cr(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
