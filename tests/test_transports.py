"""Tests for feeders and connectors. All feed lines, including malformed ones, are synthetic.

No test opens a connection: the socket source is never started, and tables simulate Kafka records.
"""

import json
import os
from pathlib import Path
from tagtide.sources.live import read_socket_stream, read_text_stream
from tagtide.sources.tables import FEED_LINES, SOCKET_LINES, empty_dataframe
from tagtide.streaming.lifetime import RunningTotals
from tagtide.streaming.transports import LineReceiver
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    make_feed_line,
    append_rows,
    line,
    collect_sorted_rows,
)


def make_post_line(line_id, text, lang="fr"):
    return make_feed_line(line_id, line_id, json.dumps({"text": text, "lang": lang}))


def feed(spark, tmp_path, *lines):
    return FEED_LINES.follow(spark, append_rows(tmp_path, "feed_lines", lines))


def test_file_with_old_modification_time_is_read_after_restart(
    spark, tmp_path, folders
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for text, mtime in [
        ("#recent", START_EPOCH_SECONDS),
        ("#archived", START_EPOCH_SECONDS - 30 * 86400),
    ]:
        (landing_dir / text[1:]).write_text(text)
        os.utime(landing_dir / text[1:], (mtime, mtime))
        job = RunningTotals(
            read_text_stream(spark, str(landing_dir)), folders
        ).catch_up()
    assert [row[:2] for row in collect_sorted_rows(job.result())] == [
        ("#archived", 1),
        ("#recent", 1),
    ]


def test_text_stream_timestamps_lines_with_file_modification_time(
    spark, tmp_path, folders
):
    path = tmp_path / "lines.txt"
    path.write_bytes("é\r\n\nb\rc\n".encode())
    os.utime(path, (START_EPOCH_SECONDS, START_EPOCH_SECONDS))
    job = LineReceiver(read_text_stream(spark, str(path)), folders).catch_up()
    assert collect_sorted_rows(job.result()) == [
        line(0, text) for text in ("", "b", "c", "é")
    ]


def test_receiver_appends_lines_from_each_connection_to_same_output(
    spark, tmp_path, folders
):
    for text in ("first", "second"):
        source_dir = append_rows(tmp_path / text, "socket_lines", [line(0, text)])
        job = LineReceiver(SOCKET_LINES.follow(spark, source_dir), folders).catch_up()
    assert collect_sorted_rows(job.result()) == [line(0, "first"), line(0, "second")]


def test_socket_source_is_streaming_with_socket_lines_schema(spark):
    lines_df = read_socket_stream(spark, "feeder.invalid", 9000)
    assert lines_df.isStreaming
    assert lines_df.dtypes == empty_dataframe(spark, SOCKET_LINES.schema).dtypes
