"""Tests for streaming jobs that report after each load. All posts are synthetic."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tagtide.functions.clock import Windowing
from tagtide.sources.tables import POSTS
from tagtide.sources.upserted import UpsertedTable
from tagtide.streaming.job import cached
from tagtide.streaming.loads import BoundedLatenessTrends, LiveReports
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    append_rows,
    post,
    collect_sorted_rows,
)


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that appends posts and returns a stream over the whole table."""
    return lambda *posts: POSTS.follow(spark, append_rows(tmp_path, "posts", posts))


def test_window_is_reported_once_and_evicted_from_state(spark, load, folders):
    reports = []

    def run_job(*posts):
        options = {"windowing": Windowing(20, 10), "k": 1, "on_report": reports.append}
        return BoundedLatenessTrends(load(*posts), folders, **options).catch_up()

    late_post = post(3, 9, "#b #b #b", received=600)
    run_job(post(1, 0, "x x #a"), post(2, 70, "y"))
    job = run_job(late_post, post(4, 5000, "z", received=700))
    assert [report.window_end - START_EPOCH_SECONDS for report in reports] == [
        10,
        20,
        80,
        90,
    ]
    assert reports[0].text.splitlines()[1:] == [
        "*** Top 1 Words ***",
        "x|2",
        "*** Top 1 Hashtags ***",
        "#a|1",
    ]
    assert collect_sorted_rows(job.late_posts()) == [late_post]
    assert [row[1:] for row in collect_sorted_rows(job.result()) if row[3] != "y"] == [
        (START_EPOCH_SECONDS + 10, 1, "#a", 1, 1, START_EPOCH_SECONDS),
        (START_EPOCH_SECONDS + 20, 1, "#b", 3, 4, START_EPOCH_SECONDS + 600),
        (START_EPOCH_SECONDS + 10, 1, "x", 2, 3, START_EPOCH_SECONDS),
        (START_EPOCH_SECONDS + 20, 1, "#b", 3, 6, START_EPOCH_SECONDS + 600),
        (START_EPOCH_SECONDS + 5010, 1, "z", 1, 1, None),
        (START_EPOCH_SECONDS + 5020, 1, "z", 1, 1, None),
    ]
    state_df = spark.read.format("statestore").load(folders.of("counts").checkpoint)
    assert {
        word.strip(" #") for (word,) in collect_sorted_rows(state_df.select("key.word"))
    } == {"", "z"}


def test_load_caches_only_late_posts_and_open_window_counts(load, folders, monkeypatch):
    cached_posts, window_ends = [], []

    @contextmanager
    def cached_spy(df):
        with cached(df) as cached_df:
            yield cached_df
            cached_posts.extend(
                collect_sorted_rows(
                    cached_df.where("post IS NOT NULL").select("post.*")
                )
            )
            window_ends.extend(
                collect_sorted_rows(
                    cached_df.where("post IS NULL").select("window_end")
                )
            )

    def run_job(*posts):
        BoundedLatenessTrends(
            load(*posts), folders, windowing=Windowing(10, 10)
        ).catch_up()

    late_post = post(2, 0, "#late", received=600)
    run_job(post(1, 100, "first"))
    monkeypatch.setattr("tagtide.streaming.loads.cached", cached_spy)
    run_job(late_post, post(3, 600, "#punctual"))
    assert cached_posts == [late_post]
    assert set(window_ends) == {
        (START_EPOCH_SECONDS + 110,),
        (START_EPOCH_SECONDS + 610,),
    }


def test_loads_handle_nulls_duplicates_and_empty_text(load, folders):
    def run_job(*posts):
        return BoundedLatenessTrends(
            load(*posts), folders, windowing=Windowing(10, 10)
        ).catch_up()

    run_job(post(1, 0, "#a"), post(1, 0, "#a"), post(None, 1, ""))
    # This load produces no counts or late posts, but still closes the first window.
    run_job(post(2, 600, None))
    run_job((3, None, at(1200), None, "#untimed", None, None, None))
    late_posts = [
        *[post(4, 5, "#b", received=1800)] * 2,
        post(5, 5, None, received=1800),
    ]
    job = run_job(*late_posts)
    assert collect_sorted_rows(job.late_posts()) == late_posts
    assert collect_sorted_rows(job.result()) == [
        (
            "hashtags",
            START_EPOCH_SECONDS + 10,
            1,
            "#a",
            2,
            2,
            START_EPOCH_SECONDS + 600,
        ),
        ("words", START_EPOCH_SECONDS + 10, 1, "#a", 2, 3, START_EPOCH_SECONDS + 600),
        ("words", START_EPOCH_SECONDS + 10, 2, "", 1, 3, START_EPOCH_SECONDS + 600),
    ]


@pytest.mark.parametrize("tables_written", [1, 3])
def test_replayed_load_is_applied_exactly_once(
    load, folders, monkeypatch, tables_written
):
    original_upsert, writes = UpsertedTable.upsert, []

    def upsert_and_crash(table, df, batch_id, **metadata):
        writes.append(original_upsert(table, df, batch_id, **metadata))
        if len(writes) == tables_written:
            raise RuntimeError("planned crash")

    def run_job(*posts):
        return BoundedLatenessTrends(
            load(*posts), folders, windowing=Windowing(10, 10)
        ).catch_up()

    late_post = post(2, 0, "late", received=600)
    run_job(post(1, 100, "a"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(UpsertedTable, "upsert", upsert_and_crash)
        run_job(late_post, post(3, 100, "a", received=600), post(4, 600, "b"))
    run_job()
    job = run_job(post(5, 600, "b", received=1200))
    assert collect_sorted_rows(job.late_posts()) == [late_post]
    assert collect_sorted_rows(job.result()) == [
        ("words", START_EPOCH_SECONDS + 110, 1, "a", 2, 2, START_EPOCH_SECONDS + 600),
        ("words", START_EPOCH_SECONDS + 610, 1, "b", 2, 2, None),
    ]


def test_late_post_reissues_all_affected_reports(load, folders, caplog):
    report_texts = []

    def record_and_fail(report):
        report_texts.append(report.text)
        raise ConnectionError

    for posts in (
        [post(1, 0, "#a"), post(2, 20, "b")],
        [post(3, 10, "#c", received=600)],
    ):
        job = LiveReports(
            load(*posts), folders, Windowing(10, 10), on_report=record_and_fail
        ).catch_up()
    assert collect_sorted_rows(job.result()) == [
        (START_EPOCH_SECONDS, START_EPOCH_SECONDS + 10, "#a|1", "#a|1", 1, 1),
        (START_EPOCH_SECONDS, START_EPOCH_SECONDS + 30, "b|1", "", None, 1),
        (START_EPOCH_SECONDS + 600, START_EPOCH_SECONDS + 20, "#c|1", "#c|1", 8, 8),
        (START_EPOCH_SECONDS + 600, START_EPOCH_SECONDS + 30, "b|1", "", None, 8),
    ]
    assert len(report_texts) == caplog.text.count("failed: ConnectionError") == 4
    assert report_texts[-1].endswith(
        "Hashtags ***\ndistinct since start: 8\ndistinct in window: 0"
    )
