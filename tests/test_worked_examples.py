"""Tests of query edge cases against hand-computed results. All input is synthetic."""

import pytest

from tagtide import catalog
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    make_feed_line,
    append_rows,
    line,
    message,
    post,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path, two_partitions):
    def run_query(query_name: str, **tables) -> list[tuple]:
        for table_name, rows in tables.items():
            append_rows(tmp_path, table_name, rows)
        return collect_sorted_rows(catalog.queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_feed_connection_health(run):
    first_minute_payloads = ['{"text":""}', "  ", "\t", '{"limit":{"track":9}}']
    lines = [make_feed_line(n, 59, raw) for n, raw in enumerate(first_minute_payloads)]
    lines += [
        make_feed_line(4, 60, '{"limit":{"track":4}}'),
        make_feed_line(5, 60, "[]", connection_id=2),
    ]
    lines += [make_feed_line(6, 180, '{"limit":{"track":12}}')]
    assert run("feed_connection_health", feed_lines=lines) == [
        (1, START_EPOCH_SECONDS, 1, 1, 1, 1, 9),
        (1, START_EPOCH_SECONDS + 60, 0, 0, 0, 1, 0),
        (1, START_EPOCH_SECONDS + 180, 0, 0, 0, 1, 3),
        (2, START_EPOCH_SECONDS + 60, 0, 0, 0, 1, 0),
    ]


def test_gap_of_exactly_ten_seconds_is_not_an_outage(run):
    lines = [
        make_feed_line(n, second, "")
        for n, second in enumerate([0, 10, 20.000001, 60, 60, 90])
    ]
    assert run("feed_outages", feed_lines=lines) == [
        (at(10), at(20.000001), 10_000_001, 0),
        (at(20.000001), at(60), 39_999_999, 1),
        (at(60), at(90), 30_000_000, 0),
    ]


def test_selection_funnel(run):
    posts = [post(1, 0, "#é", lon=100, lat=-20), post(2, 0, "", lon=0, lat=0)]
    posts += [post(3, 0, "x", lon=0), post(4, 0, "#", lang=None)]
    assert run("selection_funnel", posts=posts) == [
        ("en", 3, 1, 2, 2, 1, 2, 1),
        ("und", 1, 1, 0, 1, 0, 1, 1),
    ]


def test_decode_topic_messages(run):
    records = [
        (1, b"a\n\xc3\xa9"),
        (1, b"a\n\xc3\xa9"),
        (2, None),
        (3, b"\xc3"),
        (4, b""),
    ]
    assert run(
        "decode_topic_messages",
        topic_messages=[message(offset, 0, value) for offset, value in records],
    ) == [
        ("posts", 0, 1, 2, "ok", "a\né"),
        ("posts", 0, 2, 1, "no_value", None),
        ("posts", 0, 3, 1, "bad_utf8", None),
        ("posts", 0, 4, 1, "ok", ""),
    ]


def test_topic_offset_audit(run):
    messages = [
        message(offset, second, None)
        for offset, second in [(5, 9), (6, 1), (6, 1), (9, 2), (10**7, 9)]
    ]
    assert run("topic_offset_audit", topic_messages=messages) == [
        ("posts", 0, 5, 10**7, 4, 1, 2, 10**7 - 8, 2)
    ]


def test_batch_preview_of_exactly_ten_messages_is_not_truncated(run):
    batch_at_limit = [message(n, 1.9, b"%d" % n) for n in range(10)] + [
        message(10, 0, b"\xff")
    ]
    batch_over_limit = [message(20, 2, b"again")] * 11
    assert run("batch_previews", topic_messages=batch_at_limit + batch_over_limit) == [
        *((START_EPOCH_SECONDS + 2, n + 1, str(n), False) for n in range(10)),
        *((START_EPOCH_SECONDS + 4, n + 1, "again", True) for n in range(10)),
    ]


def test_window_traffic_zero_fills_empty_windows(run):
    assert run("window_traffic", socket_lines=[line(0, "#a  #a b"), line(40, "")]) == [
        *((START_EPOCH_SECONDS + end, 1, 4, 2, 3, 1) for end in (10, 20, 30)),
        (START_EPOCH_SECONDS + 40, 0, 0, 0, 0, 0),
        *((START_EPOCH_SECONDS + end, 1, 1, 0, 1, 0) for end in (50, 60, 70)),
    ]


def test_path_count_differences(run):
    assert run(
        "path_count_differences", posts=[post(1, 0, "a\nb same"), post(2, 0, "é a")]
    ) == [
        ("a", 2, 1, 0),
        ("a\nb", 0, 1, 1),
        ("b", 1, 0, 0),
        ("é", 1, 1, 0),
    ]


def test_content_words_by_language(run):
    posts = [post(1, 59, "The CAT's cat @x #y z://w"), post(2, 60, "the", lang=None)]
    assert run(
        "content_words_by_language", posts=posts, stop_words=[("en", "THE")] * 2
    ) == [
        ("en", START_EPOCH_SECONDS, 1, "cat", 2),
        ("en", START_EPOCH_SECONDS, 2, "s", 1),
        ("und", START_EPOCH_SECONDS + 60, 1, "the", 1),
    ]


def test_trend_context_words(run):
    posts = [
        post(1, 0, "#a z z the b c d e f"),
        post(1, 0, "#a later", 5),
        post(2, 0, "#a Z"),
    ]
    actual = run(
        "trend_context_words",
        posts=[*posts, post(3, 0, "#b")],
        stop_words=[("en", "the")],
    )
    assert actual == [
        (START_EPOCH_SECONDS, "#a", rank, word, 1 + (rank == 1))
        for rank, word in enumerate("zbcde", 1)
    ]


def test_empty_window_resets_ranks_and_streaks(run):
    lines = [line(0, "#a"), line(20, "#b #b"), line(60, "#b")]
    assert [
        (end - START_EPOCH_SECONDS, *rest)
        for end, *rest in run("rank_changes", socket_lines=lines)
    ] == [
        (10, "#a", 1, None, "new"),
        (20, "#a", 1, 1, "same"),
        (30, "#a", 2, 1, "down"),
        (30, "#b", 1, None, "new"),
        (40, "#a", None, 2, "out"),
        (40, "#b", 1, 1, "same"),
        (50, "#b", 1, 1, "same"),
        (60, "#b", None, 1, "out"),
        (70, "#b", 1, None, "new"),
        (80, "#b", 1, 1, "same"),
        (90, "#b", 1, 1, "same"),
        (100, "#b", None, 1, "out"),
    ]
    assert run("top_ten_streaks") == [
        ("#a", START_EPOCH_SECONDS + 10, START_EPOCH_SECONDS + 30, 3, 1, 1),
        ("#b", START_EPOCH_SECONDS + 30, START_EPOCH_SECONDS + 50, 3, 1, 2),
        ("#b", START_EPOCH_SECONDS + 70, START_EPOCH_SECONDS + 90, 3, 1, 1),
    ]


def test_max_coordinates_map_to_last_grid_cell(run):
    coordinates = [(180, 90), (170, 80), (-0.1, 0), (180.1, 0), (0, None)]
    posts = [
        post(n, 0, "#a", lon=lon, lat=lat) for n, (lon, lat) in enumerate(coordinates)
    ]
    assert run("top_hashtags_by_area", posts=posts) == [
        (-10, 0, START_EPOCH_SECONDS, 1, "#a", 1),
        (170, 80, START_EPOCH_SECONDS, 1, "#a", 2),
    ]


def test_ranks_hashtags_by_distinct_authors_over_occurrences(run):
    user_texts = [(1, "#loud #loud #loud #wide"), (2, "#wide"), (None, "#loud")]
    posts = [
        post(n, 0, text, user_id=user_id)
        for n, (user_id, text) in enumerate(user_texts)
    ]
    entries = [(1, "#wide", 2, 2, 1), (2, "#loud", 1, 3, 3)]
    expected = [
        (START_EPOCH_SECONDS + end, *entry) for end in (10, 20, 30) for entry in entries
    ]
    assert run("top_hashtags_by_authors", posts=posts) == expected


def test_growth_ratio_of_exactly_five_is_a_burst(run):
    baseline_posts = [post(n, 50 * n, "#a #b" if n else "#b") for n in range(6)]
    actual = run(
        "hashtag_bursts", posts=[*baseline_posts, post(9, 300, "#a #b " * 3 + "#c #c")]
    )
    assert actual == [
        (START_EPOCH_SECONDS + end, "#a", 3, 5, 5.0) for end in (310, 320, 330)
    ]


def test_hashtag_lifecycle(run):
    posts = [
        post(7, 5, "#a"),
        post(3, 5, "#a"),
        post(1, 100, "#a #a"),
        post(1, 900, "#a", 901),
    ]
    assert run("hashtag_lifecycle", posts=posts) == [
        ("#a", 4, at(5), at(100), 3, 6, 2, START_EPOCH_SECONDS + 10)
    ]


def test_hashtag_rollup(run):
    assert run("hashtag_rollup", posts=[post(1, 59, "#a #a"), post(1, 60, "#a")]) == [
        ("all", 0, "#a", 3, 1),
        ("day", START_EPOCH_SECONDS, "#a", 3, 1),
        ("hour", START_EPOCH_SECONDS, "#a", 3, 1),
        ("minute", START_EPOCH_SECONDS, "#a", 2, 1),
        ("minute", START_EPOCH_SECONDS + 60, "#a", 1, 1),
    ]


def test_scores_decay_until_latest_line_even_without_hashtags(run):
    lines = [line(0, "#a #a"), line(300, "#a"), line(600, "untagged")]
    assert run("decayed_hashtag_scores", socket_lines=lines) == [
        ("#a", 1.0, 3, at(300))
    ]


def test_register_error_audit(run):
    # The hashes of #a, #b and #c have 0, 0 and 3 trailing zero bits, respectively.
    assert run(
        "register_error_audit", socket_lines=[line(0, "#a #c"), line(60, "#a #b")]
    ) == [
        *((START_EPOCH_SECONDS + end, 2, 8, 4.0, 2, 8, 4.0) for end in (10, 20, 30)),
        *((START_EPOCH_SECONDS + end, 2, 1, 0.5, 3, 8, 8 / 3) for end in (70, 80, 90)),
    ]


def test_trailing_zero_histogram(run):
    rows = run("trailing_zero_histogram", posts=[post(1, 0, "#b #a #a #c")])
    assert len(rows) == 33
    assert [rows[register] for register in (0, 1, 3, 32)] == [
        (0, 2, 1.5, "#a", 2950016233),
        (1, 0, 0.75, None, None),
        (3, 1, 0.1875, "#c", 3888132056),
        (32, 0, 3 / 2**32, None, None),
    ]


def test_post_arriving_exactly_at_window_close_is_dropped(run):
    posts = [post(1, 0, "#a"), post(2, 0, "#late #late", received=30)]
    assert run("grace_period_losses", posts=posts) == [
        (0, 3, 3, 3, 3),
        (10, 3, 2, 2, 2),
        (60, 3, 0, 0, 0),
        (600, 3, 0, 0, 0),
    ]


def test_reposts_resolve_to_earliest_matching_original(run):
    long_text = "😀 a text of more than thirty-two characters"
    originals = {
        1: (5, long_text),
        2: (5, long_text),
        3: (4, "😀 a other"),
        4: (0, ""),
        5: (0, "…"),
    }
    repost_bodies = [
        long_text,
        f"{long_text[:35]}…",
        f"{long_text}…",
        "😀…",
        "",
        "…",
        long_text[:35],
        long_text.upper(),
    ]
    posts = [post(n, second, text) for n, (second, text) in originals.items()]
    posts += [
        post(n, 6, f"RT @a_1: {body}") for n, body in enumerate(repost_bodies, 10)
    ]
    assert run(
        "trace_reposts", posts=[*posts, post(18, 4.9, f"RT @early: {long_text}")]
    ) == [
        *((n, 1, 1_000_000, 3) for n in (10, 11, 12)),
        (13, 3, 2_000_000, 1),
        *((n, None, None, None) for n in range(14, 19)),
    ]


def test_watch_list_skips_hashtags_that_add_no_coverage(run):
    texts = ["#a #b #a", "#a #b", "#a #b #z", "#z", "#y", "untagged"]
    posts = [post(n, 0, text) for n, text in enumerate(texts)]
    posts += [post(0, 0, "#again", received=9), post(9, 0, "#b", lang=None)]
    assert run("watch_list_by_coverage", posts=posts) == [
        ("en", 1, "#a", 3, 3, 0.6),
        ("en", 2, "#y", 1, 1, 0.8),
        ("en", 3, "#z", 2, 1, 1.0),
        ("und", 1, "#b", 1, 1, 1.0),
    ]
