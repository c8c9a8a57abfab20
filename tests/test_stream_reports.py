"""Tests for the content and timing of streaming job reports. All input lines are synthetic."""

import queue
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tagtide.functions.clock import TOPIC_BATCHES, Windowing
from tagtide.sources.tables import POSTS, SOCKET_LINES, TOPIC_MESSAGES
from tagtide.streaming.deliveries import GracePeriodTrends
from tagtide.streaming.episodes import HashtagSessions, ShareAlerts
from tagtide.streaming.estimates import HeavyHitterWords
from tagtide.streaming.fan_out import FanOutReports
from tagtide.streaming.trends import (
    DistinctHashtagTrends,
    HashtagTrends,
    TopicWordTrends,
    TrendOptions,
    WordTrends,
)
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    append_rows,
    line,
    message,
    post,
    collect_sorted_rows,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends lines and returns a stream of all lines written so far."""
    return lambda *lines: SOCKET_LINES.follow(
        spark, append_rows(tmp_path, "socket_lines", lines)
    )


def test_report_contains_header_title_ranking_and_estimates(feed, folders):
    reports = []
    lines_df = feed(line(1, "#c"), line(100, "#b #a #b x"), line(200, "no hashtag"))
    job = DistinctHashtagTrends(
        lines_df, folders, TrendOptions(on_report=reports.append)
    ).catch_up()
    assert [report.window_end - START_EPOCH_SECONDS for report in reports] == [
        10,
        20,
        30,
        110,
        120,
        130,
    ]
    assert reports[3].top == [("#b", 2), ("#a", 1)]
    assert reports[3].text.splitlines() == [
        "----------- 2024-01-01 00:01:50 -----------",
        "*** Top 10 Hashtags ***",
        "#b|2",
        "#a|1",
        "distinct since start: 8",
        "distinct in window: 1",
    ]
    assert collect_sorted_rows(job.reports().select("text")) == [
        (report.text,) for report in reports
    ]


def test_restart_reports_only_new_and_changed_rankings(feed, folders):
    reports = []
    options = TrendOptions(Windowing(20, 10), k=1, on_report=reports.append)
    WordTrends(feed(line(0, "a a"), line(30, "b b")), folders, options).catch_up()
    reports.clear()
    WordTrends(
        feed(line(0, "unranked"), line(30, "b"), line(60, "c")), folders, options
    ).catch_up()
    WordTrends(feed(), folders, options).catch_up()
    assert [
        (report.window_end - START_EPOCH_SECONDS, *report.top) for report in reports
    ] == [
        (40, ("b", 3)),
        (50, ("b", 3)),
        (70, ("c", 1)),
        (80, ("c", 1)),
    ]


def test_late_unranked_hashtag_updates_estimates_in_later_reports(feed, folders):
    reports = []
    options = TrendOptions(Windowing(10, 10), k=1, on_report=reports.append)
    for lines in ([line(0, "#a #a"), line(500, "#b")], [line(0, "#d")]):
        job = DistinctHashtagTrends(feed(*lines), folders, options).catch_up()
    assert [row[-1] for row in collect_sorted_rows(job.result())] == [32, 32]
    assert [report.text.count("since start: 32") for report in reports] == [0, 0, 1, 1]
    assert collect_sorted_rows(job.reports().select("text")) == [
        (report.text,) for report in reports[2:]
    ]


def test_single_new_word_writes_single_count_row(spark, feed, folders):
    WordTrends(
        feed(*(line(second, "a") for second in range(0, 90, 10))), folders
    ).catch_up()
    job = WordTrends(feed(line(40, "a")), folders).catch_up()
    assert spark.read.parquet(f"{folders.output}/counts/version=2-*").count() == 1
    assert [row[2] for row in collect_sorted_rows(job.counts())] == [
        1,
        2,
        3,
        3,
        4,
        4,
        4,
        3,
        3,
        2,
        1,
    ]


def test_fan_out_combines_all_three_reports(feed, folders):
    reports = []
    lines_df = feed(line(0, "x x #c"), line(10, "y"))
    FanOutReports(lines_df, folders, Windowing(10, 10), 1, reports.append).catch_up()
    title = "*** Top 1 Hashtags ***"
    assert [report.text.splitlines()[2:] for report in reports] == [
        ["x|2", title, "#c|1", "distinct since start: 8", "distinct in window: 8"],
        ["y|1", title, "distinct since start: 8", "distinct in window: 0"],
    ]


def test_hourly_sketch_is_sharded_and_drops_hours_beyond_max_lateness(feed, folders):
    feed(line(9000, "a"))
    HeavyHitterWords(feed(line(9000, "a b")), folders, max_lateness=60).catch_up()
    job = HeavyHitterWords(
        feed(line(0, "ancient")), folders, max_lateness=60
    ).catch_up()
    assert job.parts.read().count() == 2
    assert collect_sorted_rows(job.result()) == [
        (START_EPOCH_SECONDS + 7200, "a", 2, 3),
        (START_EPOCH_SECONDS + 7200, "b", 1, 3),
    ]


def test_report_sql_exposes_all_counts_for_window(spark, feed, folders):
    query_results = []
    options = TrendOptions(
        Windowing(10, 10),
        1,
        lambda report: query_results.append(
            collect_sorted_rows(report.sql("FROM words"))
        ),
    )
    WordTrends(feed(line(0, "a b a"), line(10, "c")), folders, options).catch_up()
    assert query_results == [[("a", 2), ("b", 1)], [("c", 1)]]
    assert collect_sorted_rows(spark.sql("SELECT word, word_count FROM words")) == [
        ("c", 1)
    ]


def test_callback_failure_is_logged_and_next_report_is_delivered(feed, folders, caplog):
    def fail_on_second_window(report):
        return 1 / (report.window_end - START_EPOCH_SECONDS - 20)

    job = HashtagTrends(
        feed(line(0, "#a")), folders, TrendOptions(on_report=fail_on_second_window)
    ).catch_up()
    assert collect_sorted_rows(job.reports().select("window_end", "error_type")) == [
        (START_EPOCH_SECONDS + 10, None),
        (START_EPOCH_SECONDS + 20, "ZeroDivisionError"),
        (START_EPOCH_SECONDS + 30, None),
    ]
    assert f"window {START_EPOCH_SECONDS + 20} failed: ZeroDivisionError" in caplog.text


def test_topic_report_previews_ten_messages_and_ten_counts(spark, tmp_path, folders):
    reports = []
    options = TrendOptions(k=1, on_report=reports.append)
    for offsets in (range(1, 14, 2), range(0, 14, 2)):
        append_rows(
            tmp_path,
            "topic_messages",
            [message(offset, 1, b"a w%02d" % offset) for offset in offsets],
        )
        TopicWordTrends(
            TOPIC_MESSAGES.replay(spark, tmp_path), folders, options
        ).catch_up()
    assert reports[-1].text.splitlines() == [
        "----------- 2024-01-01 00:00:02 -----------",
        "*** Top 1 Words ***",
        "a|14",
        *(f"message: a w{n:02d}" for n in range(10)),
        "count: a|14",
        *(f"count: w{n:02d}|1" for n in range(9)),
    ]
    assert len(list(Path(folders.checkpoint).glob("*/sources/*"))) == 1


def test_live_job_reports_on_wall_clock_time_until_stopped(spark, feed, folders):
    reports = queue.Queue()
    options = TrendOptions(
        Windowing(2, 2), on_report=lambda r: reports.put((r, time.time()))
    )
    job = HashtagTrends(feed(line(0, "#old")), folders, options)
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(job.run)
        try:
            assert reports.get(timeout=120)[0].top == [("#old", 1)]
            # This is the last input line, so only wall-clock time can close its window.
            feed(line(time.time() - START_EPOCH_SECONDS + 8, "#soon"))
            report, reported_at = reports.get(timeout=120)
        finally:
            job.stop()
        job_future.result()
    assert report.top == [("#soon", 1)]
    assert reported_at >= report.window_end
    assert not spark.streams.active


def test_live_job_propagates_query_failure(feed, folders):
    lines_df = feed(line(0, "a")).withColumn(
        "line", raise_error("unreadable").cast("string")
    )
    with pytest.raises(StreamingQueryException, match="unreadable"):
        WordTrends(lines_df, folders, TrendOptions(TOPIC_BATCHES)).run(seconds=120)


def test_checkpoint_rejects_changed_window_config(feed, folders):
    WordTrends(feed(line(0, "a")), folders).catch_up()
    with pytest.raises(ValueError, match="size=30.*not.*size=20"):
        WordTrends(feed(), folders, TrendOptions(Windowing(20, 10))).catch_up()


def test_drops_only_lines_beyond_max_lateness(feed, folders):
    options = TrendOptions(max_lateness=600)
    WordTrends(feed(line(5039, "newest")), folders, options).catch_up()
    job = WordTrends(
        feed(line(4439, "just"), line(0, "ancient")), folders, options
    ).catch_up()
    assert [row[2] for row in collect_sorted_rows(job.result())] == ["just"] * 3 + [
        "newest"
    ] * 3


def test_posts_late_for_any_window_go_to_side_output(spark, tmp_path, folders):
    posts = [
        post(1, 9, "#a", 69.999999),
        post(2, 9, "#a", 70),
        post(3, 9, "untagged", 999),
    ]
    job = GracePeriodTrends(
        POSTS.follow(spark, append_rows(tmp_path, "posts", posts)), folders
    ).catch_up()
    assert collect_sorted_rows(job.late_posts()) == posts[1:]
    assert [row[3:] for row in collect_sorted_rows(job.result())] == [
        (1, 1),
        (2, 0),
        (2, 0),
    ]


def test_late_line_merges_two_sessions(feed, folders):
    job = HashtagSessions(
        feed(line(0, "#a"), line(60, "#a"), line(90.000001, "#a")), folders
    )
    assert job.catch_up().result().count() == 3
    assert collect_sorted_rows(
        HashtagSessions(feed(line(30, "#a #a")), folders).catch_up().result()
    ) == [
        ("#a", at(0), at(60), 4),
        ("#a", at(90.000001), at(90.000001), 1),
    ]


def test_alert_fires_once_across_restarts_and_late_lines(feed, folders):
    alerts = []

    def run_job(*lines):
        job = ShareAlerts(
            feed(*lines), folders, on_alert=lambda *alert: alerts.append(alert)
        )
        return job.catch_up()

    run_job(line(100, "#a #a #a"))
    run_job(line(130, "#a"))
    run_job(line(160, "#a #a #a #a"), line(300, "#a #a #a"))
    job = run_job(line(80, "#a #a #a"))
    assert (
        alerts
        == collect_sorted_rows(job.raised())
        == [("#a", START_EPOCH_SECONDS + 110), ("#a", START_EPOCH_SECONDS + 310)]
    )
    assert collect_sorted_rows(job.result()) == [
        ("#a", START_EPOCH_SECONDS + 90, START_EPOCH_SECONDS + 200, 6),
        ("#a", START_EPOCH_SECONDS + 310, START_EPOCH_SECONDS + 340, 3),
    ]
