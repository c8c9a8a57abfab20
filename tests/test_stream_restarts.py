"""Tests that streaming job results are unaffected by out-of-order input, restarts and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagtide import catalog
from tagtide.sources.tables import POSTS, SOCKET_LINES
from tagtide.sources.upserted import UpsertedTable
from tagtide.streaming import deliveries, estimates, fan_out, lifetime
from tagtide.streaming.job import StreamJob
from tagtide.streaming.transports import live_topic_relay
from tests.bounds import assert_distinct_hashtags, assert_heavy_words
from tests.support import (
    START_EPOCH_SECONDS,
    assert_tables_equal,
    run_duckdb_query,
    append_rows,
    line,
    message,
    post,
    collect_sorted_rows,
)

ERROR_BOUND_ASSERTIONS = {
    "approx_distinct_hashtags": assert_distinct_hashtags,
    "approx_heavy_words": assert_heavy_words,
}


def assert_result(query_name, result_df, data_dir):
    if query_name in ERROR_BOUND_ASSERTIONS:
        ERROR_BOUND_ASSERTIONS[query_name](result_df, data_dir)
    else:
        reference_sql = catalog.get_duckdb_sql(catalog.queries()[query_name])
        assert_tables_equal(result_df, run_duckdb_query(data_dir, reference_sql))


def inject_failure_before_commit(monkeypatch):
    """Fail each micro-batch after all its tables are written but before Spark commits it."""
    original_register = StreamJob._on_each_batch

    def register_failing_handler(job, name, stream_df, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned crash")

        original_register(job, name, stream_df, process_then_fail)

    monkeypatch.setattr(StreamJob, "_on_each_batch", register_failing_handler)


def test_fan_out_recovers_all_outputs_after_crash_between_writes(
    spark, odd_dir, folders, monkeypatch
):
    original_upsert = UpsertedTable.upsert
    completed_upserts = []

    def fail_after_first_upsert(table, batch_df, batch_id):
        if completed_upserts:
            raise RuntimeError("planned crash")
        completed_upserts.append(original_upsert(table, batch_df, batch_id))

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(UpsertedTable, "upsert", fail_after_first_upsert)
        fan_out.FanOutReports(SOCKET_LINES.replay(spark, odd_dir), folders).catch_up()
    job = fan_out.FanOutReports(SOCKET_LINES.replay(spark, odd_dir), folders).catch_up()
    assert_result("stream_fan_out", job.result(), odd_dir)
    assert {path.name for path in Path(folders.output).iterdir()} == {*job.boards}


def test_lifetime_leaderboard_handles_input_gaps_and_late_lines(
    spark, tmp_path, folders
):
    many_hashtags = " ".join(f"#t{n} " * (n + 1) for n in range(12))
    batches = [
        [line(0, many_hashtags)],
        [line(5000, "#t0"), line(5010, "#new")],
        [line(70, "#t0 " * 20)],
    ]
    for lines in batches:
        append_rows(tmp_path, "socket_lines", lines)
        job = lifetime.LifetimeLeaders(
            SOCKET_LINES.replay(spark, tmp_path), folders
        ).catch_up()
    assert_result("stream_lifetime_leaderboard", job.result(), tmp_path)


def test_deduplication_keeps_earliest_delivery_when_read_out_of_order(
    spark, tmp_path, folders
):
    duplicate_post = post(2, 0, "#twice")
    for posts in [
        [post(1, 500, "#later", received=9), duplicate_post],
        [post(1, 0, "#earlier", received=3), duplicate_post],
        [post(1, 0, "#between", received=5)],
    ]:
        append_rows(tmp_path, "posts", posts)
        job = deliveries.DeduplicatedTrends(
            POSTS.replay(spark, tmp_path), folders
        ).catch_up()
    expected_ranking = [(1, "#earlier", 1), (2, "#twice", 1)]
    assert collect_sorted_rows(job.result()) == [
        (START_EPOCH_SECONDS + end, *entry)
        for end in (10, 20, 30)
        for entry in expected_ranking
    ]


def test_existing_consumer_group_resumes_and_new_group_reads_from_earliest(
    spark, tmp_path
):
    def run_relay(group):
        relayed_df = live_topic_relay(
            spark, str(tmp_path), group=group, output=str(tmp_path / "relay")
        )
        return [row[-1] for row in collect_sorted_rows(relayed_df)]

    append_rows(tmp_path, "topic_messages", [message(1, 0, b"one", key=b"7")])
    assert run_relay("first") == ["one"]
    append_rows(tmp_path, "topic_messages", [message(2, 1, b"two")])
    assert run_relay("first") == run_relay("second") == ["one", "two"]
