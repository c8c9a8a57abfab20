import random
import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from tagtide.functions import text
from tagtide.plans.rankings import normalized_top_hashtags
from tests import brute_force
from tests.support import run_duckdb_query, evaluate_expression, collect_sorted_rows


@pytest.mark.parametrize(
    ("post", "by_line", "as_message"),
    [
        ("a  b ", ["a", "", "b", ""], ["a", "", "b", ""]),
        ("", [""], [""]),
        ("a\tb", ["a\tb"], ["a\tb"]),
        ("a\nb", ["a", "b"], ["a\nb"]),
        ("a\r\nb\rc", ["a", "b", "c"], ["a\r\nb\rc"]),
        ("a\n", ["a", ""], ["a\n"]),
        ("a\r", ["a"], ["a\r"]),
    ],
)
def test_line_breaks_split_words_only_with_line_framing(
    spark, post, by_line, as_message
):
    tokens_expr = struct(text.framed_words("x"), text.words("x"))
    assert evaluate_expression(spark, tokens_expr, "STRING", [post]) == [
        (by_line, as_message)
    ]


def test_hashtags_match_any_word_containing_number_sign(spark):
    actual = evaluate_expression(
        spark, text.hashtags("x"), "STRING", ["#a #A #a, c# # #a#b plain ＃wide #a"]
    )
    assert actual == [["#a", "#A", "#a,", "c#", "#", "#a#b", "#a"]]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.text("a# \r\n\t\x85\u2028é😀", max_size=8), min_size=50, max_size=100)
)
def test_line_tokenization_matches_brute_force(spark, posts):
    text_functions = (text.lines, text.framed_words, text.hashtags, text.is_ascii)
    results_expr = struct(*(func("x") for func in text_functions))
    assert evaluate_expression(spark, results_expr, "STRING", posts) == [
        (
            brute_force.lines(p),
            brute_force.words(p),
            brute_force.hashtags(p),
            p.isascii(),
        )
        for p in posts
    ]


def test_strict_hashtags_start_at_word_boundary_and_contain_letter(spark):
    post = "#a#b c# #1 #_ (#ok), ##twice #1st #é\u0301_2 x#y"
    expected = ["#a", "#ok", "#twice", "#1st", "#é\u0301_2"]
    assert evaluate_expression(
        spark, text.extract_strict_hashtags("x"), "STRING", [post]
    ) == [expected]


def test_strict_tokenization_matches_brute_force_across_unicode_scripts(spark):
    rng = random.Random(7)
    fragments = [*"##  aAΣİ1٣_@:/\n\u0301\u00a0😀𠀀𐐀", "://"]
    posts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    tokens_expr = struct(
        text.extract_strict_hashtags("x"), text.extract_distinct_words("x")
    )
    expected = [
        (brute_force.strict_hashtags(p), brute_force.vocabulary(p)) for p in posts
    ]
    assert evaluate_expression(spark, tokens_expr, "STRING", posts) == expected


def test_hashtag_extraction_handles_very_long_texts_and_words(spark):
    posts = ["a " * 200_000 + "#end", "a" * 400_000 + " #end", "#end " + "1" * 400_000]
    hashtags_expr = struct(text.hashtags("x"), text.extract_strict_hashtags("x"))
    assert (
        evaluate_expression(spark, hashtags_expr, "STRING", posts)
        == [(["#end"], ["#end"])] * 3
    )


def test_number_signs_lists_all_characters_that_normalize_to_number_sign():
    characters = map(chr, range(0x110000))
    signs = "".join(c for c in characters if "#" in unicodedata.normalize("NFKC", c))
    assert signs == text.NUMBER_SIGNS


def test_normalize_nfkc_matches_python(spark):
    posts = ["plain", "", "＃Ｗｉｄｅ", "e\u0301 ﬁ ½ ｶﾞ \u00a0 ㌔ 😀"]
    expected = [unicodedata.normalize("NFKC", post) for post in posts]
    assert evaluate_expression(
        spark, text.normalize_nfkc("x"), "STRING", [*posts, None]
    ) == [*expected, None]


def test_lower_case_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate_expression(
            spark, text.lower_case("x"), "STRING", ["IÉΣ İ"]
        ) == ["IÉΣ İ".lower()]
    finally:
        locale.setDefault(original_locale)


def test_extract_distinct_words_excludes_hashtags_mentions_and_urls(spark):
    post = "It's a#b @me\nhttp://made.up 3D-Ünï, it's a:/b"
    assert evaluate_expression(
        spark, text.extract_distinct_words("x"), "STRING", [post]
    ) == [["it", "s", "d", "ünï", "a", "b"]]


def test_normalized_top_hashtags_matches_brute_force(spark, odd_dir):
    occurrences = [
        (ts.timestamp(), variant)
        for ts, post in collect_sorted_rows(
            run_duckdb_query(odd_dir, "SELECT ts, text FROM posts")
        )
        for variant in brute_force.strict_hashtags(unicodedata.normalize("NFKC", post))
    ]
    variant_counts = {
        end: Counter(variant.lower() for variant in counts)
        for end, counts in brute_force.window_counts(occurrences).items()
    }
    top_hashtags = brute_force.top(
        brute_force.window_counts((ts, tag.lower()) for ts, tag in occurrences)
    )
    expected = [
        (end, rank, tag, count, variant_counts[end][tag])
        for end, rank, tag, count in top_hashtags
    ]
    assert collect_sorted_rows(normalized_top_hashtags(spark, odd_dir)) == expected
