"""Tests for repost tracing: scans, intermediate tables and edge cases. All posts are synthetic."""

from functools import partial

import pytest

from tagtide.operators.skew import MAX_BROADCAST_BYTES, lookup_join
from tagtide.plans import reposts
from tagtide.plans.reposts_sql import TRACE_REPOSTS
from tagtide.sources.scratch import materialize
from tests.support import at, run_duckdb_query, append_rows, post, collect_sorted_rows


@pytest.fixture
def trace(spark, tmp_path, two_partitions):
    def run_trace(*posts) -> list[tuple]:
        append_rows(tmp_path, "posts", posts)
        return collect_sorted_rows(reposts.trace_reposts(spark, str(tmp_path)))

    return run_trace


@pytest.fixture
def steps(trace, monkeypatch) -> dict:
    """Return the DataFrames passed to `materialize` during a small run, keyed by label."""
    dfs_by_label = {}

    def materialize_spy(df, label):
        dfs_by_label[label] = df
        return materialize(df, label)

    monkeypatch.setattr(reposts, "materialize", materialize_spy)
    texts = [
        "whole",
        "cut off",
        "never quoted",
        "RT @a: whole",
        "RT @a: cut…",
        "RT @a: unknown",
    ]
    trace(*(post(n, n, text) for n, text in enumerate(texts)))
    return dfs_by_label


def test_only_quoted_sources_are_materialized(steps):
    assert collect_sorted_rows(steps["sources"].select("text", "source.post_id")) == [
        ("cut…", 1),
        ("whole", 0),
    ]


def test_repost_steps_prune_original_post_partitions(steps, capsys):
    for label in ("cuts", "traced"):
        steps[label].explain("formatted")
        plan = capsys.readouterr().out.splitlines()
        assert any(
            line.startswith("PartitionFilters") and "is_repost" in line for line in plan
        )


def test_lookup_receives_only_prefixes_needed_by_truncated_reposts(trace, monkeypatch):
    lookup_texts = []

    def lookup_join_spy(df, *args):
        lookup_texts.extend(collect_sorted_rows(df.select("text")))
        return lookup_join(df, *args)

    monkeypatch.setattr(reposts, "lookup_join", lookup_join_spy)
    text = "0123456789" * 10
    trace(
        post(0, 0, text), *(post(n, 1, f"RT @a: {text[:n]}…") for n in (2, 3, 35, 40))
    )
    assert lookup_texts == [(text[:3],), (text[:40],)]


@pytest.mark.parametrize("cuts", [range(41), (1, 8, 32), (7, 31), (33, 40)])
def test_matches_reference_sql_across_original_and_truncation_lengths(
    trace, tmp_path, cuts
):
    text = "😀é…3456789" * 4
    # Shorter originals have earlier event times.
    posts = [post(n, n, text[:n]) for n in range(41)]
    posts += [post(100 + n, 50, f"RT @a: {text[:n]}…") for n in cuts]
    assert trace(*posts) == collect_sorted_rows(
        run_duckdb_query(tmp_path, TRACE_REPOSTS)
    )


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_handles_nulls_and_duplicate_ids(trace, monkeypatch, max_bytes):
    def make_null_time_post(post_id, text):
        return post_id, None, at(0), None, text, None, None, None

    monkeypatch.setattr(
        reposts, "lookup_join", partial(lookup_join, max_bytes=max_bytes)
    )
    assert trace(
        *[post(1, 0, "twice"), post(10, 1, "RT @a: twice")] * 2,
        post(11, 2, "RT @a: tw…"),
        post(11, 0, "no longer a repost", received=9),
        post(2, 0, None),
        post(2, 0, "filled in later", received=9),
        post(12, 1, "RT @a: filled in later"),
        post(None, 0, "no id"),
        post(13, 1, "RT @a: no id"),
        make_null_time_post(3, "no time"),
        post(14, 1, "RT @a: no time"),
        make_null_time_post(15, "RT @a: twice"),
        post(16, 3, "RT @b: RT @a: twice"),
    ) == [
        (10, 1, 1_000_000, 2),
        (11, 1, 2_000_000, 2),
        (12, None, None, None),
        (13, None, 1_000_000, None),
        *((n, None, None, None) for n in (14, 15, 16)),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [("a", []), (None, []), ("RT @a: a…", [(1, None, None, None)])],
)
def test_handles_input_with_single_post_type(trace, text, expected):
    assert trace(post(1, 0, text)) == expected
