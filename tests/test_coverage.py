from collections import Counter, defaultdict

import pytest

from tagtide.plans.coverage import watch_list_by_coverage
from tagtide.plans.shared_sql import FIRST_DELIVERIES
from tests import brute_force
from tests.support import run_duckdb_query, collect_sorted_rows


@pytest.mark.usefixtures("two_partitions")
def test_watch_lists_match_brute_force(spark, odd_dir):
    tag_sets_by_lang = defaultdict(list)
    posts = run_duckdb_query(
        odd_dir, f"SELECT coalesce(lang, 'und'), text FROM {FIRST_DELIVERIES}"
    )
    for lang, text in collect_sorted_rows(posts):
        if hashtags := set(brute_force.hashtags(text)):
            tag_sets_by_lang[lang].append(hashtags)

    expected = []
    for lang, tag_sets in tag_sets_by_lang.items():
        uncovered = tag_sets
        for pick_no in range(1, 7):
            for hashtag, marginal_gain in brute_force.best(
                Counter(h for tags in uncovered for h in tags), 1
            ):
                uncovered = [tags for tags in uncovered if hashtag not in tags]
                coverage = pytest.approx(1 - len(uncovered) / len(tag_sets))
                post_count = sum(hashtag in tags for tags in tag_sets)
                expected.append(
                    (lang, pick_no, hashtag, post_count, marginal_gain, coverage)
                )
    assert (
        collect_sorted_rows(watch_list_by_coverage(spark, odd_dir, n_picks=6))
        == expected
    )
