"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest

from tagtide.plans import history, rankings, selections, topic, words


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ranking_prunes_columns_and_limits_rows_before_second_shuffle(plan_of):
    plan = plan_of(rankings.top_hashtags)
    assert "ReadSchema: struct<ts:timestamp,text:string>" in plan
    assert "StringContains(text,#)" in plan
    assert plan.count(") Exchange") == 2
    assert "partial_count" in plan
    assert "row_number(), 10, Partial" in plan


def test_selection_predicates_are_pushed_down_to_scan(plan_of):
    plan = plan_of(selections.select_posts)
    assert "EqualTo(lang,en), Or(StringContains(text,#)" in plan
    assert "Exchange" not in plan


def test_batch_previews_limit_rows_before_shuffle(plan_of):
    assert "row_number(), 11, Partial" in plan_of(topic.batch_previews)


@pytest.mark.parametrize(
    "query",
    [
        rankings.long_window_top_hashtags,
        rankings.normalized_top_hashtags,
        rankings.rank_changes,
        history.hashtag_bursts,
        history.hashtag_lifecycle,
        history.hashtag_rollup,
        words.top_words_by_window_size,
        words.path_count_differences,
    ],
)
def test_plan_scans_once_without_joins_single_partition_or_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count("ReadSchema") == 1
    assert not [
        node
        for node in ("Join", "Cartesian", "SinglePartition", "Python")
        if node in plan
    ]
