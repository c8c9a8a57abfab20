"""Tests that table jobs handle reruns, incremental loads and failures. All input is synthetic."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tagtide.plans.archive import archive_posts, backfill_top_hashtags
from tagtide.plans.merges import (
    HashtagTotals,
    PostTexts,
    PublishedCounts,
    upsert_hashtag_totals,
)
from tagtide.sources.retention import find_obsolete_paths
from tagtide.sources.tables import FEED_LINES, POSTS, SchemaMismatch
from tagtide.sources.versioned import VersionedTable
from tests.support import (
    START_EPOCH_SECONDS,
    make_feed_line,
    create_dataframe,
    append_rows,
    post,
    collect_sorted_rows,
)

HOUR, DAY = 3600, 86400


def make_text_line(line_id, second, post_id, text):
    return make_feed_line(line_id, second, json.dumps({"id": post_id, "text": text}))


def make_delete_line(line_id, second, post_id):
    return make_feed_line(
        line_id, second, json.dumps({"delete": {"status": {"id": post_id}}})
    )


def test_backfill_overwrites_only_requested_hour(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "history")
    append_rows(data_dir, "posts", [post(1, HOUR - 30, "#edge")])
    initial_rows = collect_sorted_rows(
        backfill_top_hashtags(spark, data_dir, output_dir)
    )
    assert (
        collect_sorted_rows(
            backfill_top_hashtags(
                spark, data_dir, output_dir, hours=[START_EPOCH_SECONDS]
            )
        )
        == initial_rows
    )
    assert spark.read.parquet(output_dir).count() == len(initial_rows)

    append_rows(data_dir, "posts", [post(2, HOUR - 30, "#edge")])
    assert collect_sorted_rows(
        backfill_top_hashtags(
            spark, data_dir, output_dir, hours=[START_EPOCH_SECONDS + HOUR]
        )
    ) == [
        (START_EPOCH_SECONDS + HOUR - 20, 1, "#edge", 1, START_EPOCH_SECONDS),
        (START_EPOCH_SECONDS + HOUR - 10, 1, "#edge", 1, START_EPOCH_SECONDS),
        (START_EPOCH_SECONDS + HOUR, 1, "#edge", 2, START_EPOCH_SECONDS + HOUR),
    ]


def test_direct_parquet_read_never_returns_stale_rows_from_emptied_partition(
    spark, tmp_path
):
    output_dir, retained_post = str(tmp_path / "history"), post(1, 0, "#a")
    for name, posts in {
        "before": [retained_post, post(2, HOUR, "#gone")],
        "after": [retained_post],
    }.items():
        append_rows(tmp_path / name, "posts", posts)
        history_df = backfill_top_hashtags(spark, str(tmp_path / name), output_dir)
    assert {row[2] for row in collect_sorted_rows(history_df)} == {"#a"}
    with pytest.raises(Exception, match="SUPERSEDED"):
        spark.read.parquet(output_dir).collect()
    (stale_partition,) = (
        path
        for path in find_obsolete_paths(spark, output_dir, 0)
        if "version=1-" in path
    )
    assert stale_partition.endswith(f"hour_start={START_EPOCH_SECONDS + HOUR}")


def test_backfill_validates_schema_and_hour_alignment(spark, tmp_path):
    append_rows(tmp_path, "posts", pa.table({"post_id": ["7"], "text": ["#a"]}))
    expected_error = (
        "post_id should be bigint but is string; ts should be timestamp but is missing"
    )
    with pytest.raises(SchemaMismatch, match=expected_error):
        backfill_top_hashtags(spark, str(tmp_path))
    with pytest.raises(ValueError, match="multiples of 3600"):
        backfill_top_hashtags(spark, str(tmp_path), hours=[START_EPOCH_SECONDS + 1])


def test_archive_posts_is_idempotent(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "archive")
    append_rows(data_dir, "posts", [post(1, -1, "late", received=DAY), post(2, 0, "")])
    initial_rows = collect_sorted_rows(archive_posts(spark, data_dir, output_dir))
    assert (
        collect_sorted_rows(archive_posts(spark, data_dir, output_dir)) == initial_rows
    )
    assert spark.read.parquet(output_dir).count() == len(initial_rows)
    partitions = [
        path.rsplit("/", 1)[1]
        for path in VersionedTable(spark, output_dir).folders_in_use()
    ]
    assert partitions == ["post_date=2023-12-31", "post_date=2024-01-01"]


@pytest.mark.parametrize("order", ["earlier later later", "later earlier"])
def test_feed_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    feeds = {
        "earlier": [
            make_text_line(1, 1, 2, "old edit"),
            make_delete_line(2, 1, 3),
            make_delete_line(3, 1, 5),
        ],
        "later": [
            make_text_line(5, 2, 2, "new edit"),
            make_text_line(4, 2, 2, "loses the tie"),
            make_text_line(6, 2, 4, "new post"),
            make_text_line(7, 2, 5, "deleted beforehand"),
        ],
    }
    post_texts = PostTexts(spark, str(tmp_path))
    post_texts.start_from(
        create_dataframe(
            spark, POSTS.schema, [post(n, 9, "as stored") for n in (1, 2, 3)]
        )
    )
    for name in order.split():
        post_texts.merge(create_dataframe(spark, FEED_LINES.schema, feeds[name]))
    assert collect_sorted_rows(post_texts.read()) == [
        (1, "as stored", "stored"),
        (2, "new edit", "updated"),
        (4, "new post", "inserted"),
    ]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    post_texts = PostTexts(spark, str(tmp_path))
    post_texts.start_from(
        create_dataframe(
            spark, POSTS.schema, [post(n, 0, "stored") for n in range(40)]
        ),
        10,
    )
    initial_partitions = set(post_texts.table.folders_in_use())
    post_texts.merge(
        create_dataframe(spark, FEED_LINES.schema, [make_text_line(1, 1, 25, "edit")])
    )
    assert (
        len(initial_partitions),
        len(initial_partitions.intersection(post_texts.table.folders_in_use())),
    ) == (4, 3)
    assert [row[1] for row in collect_sorted_rows(post_texts.read())] == [
        "stored"
    ] * 25 + ["edit"] + ["stored"] * 14


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    post_texts = PostTexts(spark, str(tmp_path / "texts"))
    post_texts.start_from(
        create_dataframe(spark, POSTS.schema, [post(1, 0, "as stored")])
    )
    append_rows(tmp_path, "feed_lines", [make_text_line(1, 1, 1, "edit")])
    failing_expr = raise_error("the feed is gone").cast("string")
    with pytest.raises(PySparkException, match="the feed is gone"):
        post_texts.merge(
            FEED_LINES.read(spark, str(tmp_path)).withColumn("raw", failing_expr)
        )
    assert collect_sorted_rows(PostTexts(spark, str(tmp_path / "texts")).read()) == [
        (1, "as stored", "stored")
    ]


@pytest.mark.parametrize("steps", [[[0, 1, 2]], [[2], [0, 2], [1], [1]]])
def test_hourly_loads_are_counted_once_regardless_of_batching(spark, tmp_path, steps):
    texts = ["#a #a #b", "#a", "#a #a #a #c"]
    posts_df = create_dataframe(
        spark,
        POSTS.schema,
        [post(n, 0, text, n * HOUR) for n, text in enumerate(texts)],
    )
    for hours in steps:
        HashtagTotals(spark, str(tmp_path)).add(
            posts_df, [START_EPOCH_SECONDS + hour * HOUR for hour in hours]
        )
    last_hour = START_EPOCH_SECONDS + 2 * HOUR
    assert collect_sorted_rows(HashtagTotals(spark, str(tmp_path)).table.read()) == [
        ("#a", 6, START_EPOCH_SECONDS, last_hour, 3),
        ("#b", 1, START_EPOCH_SECONDS, START_EPOCH_SECONDS, 1),
        ("#c", 1, last_hour, last_hour, 1),
    ]


def test_upsert_completes_partially_loaded_hour(spark, tmp_path):
    for posts in (
        [post(1, 0, "#a"), post(2, HOUR, "#a")],
        [post(3, HOUR + 9, "#a #b")],
        [],
    ):
        append_rows(tmp_path, "posts", posts)
        totals_df = upsert_hashtag_totals(
            spark, str(tmp_path), str(tmp_path / "totals")
        )
    last_hour = START_EPOCH_SECONDS + HOUR
    assert collect_sorted_rows(totals_df) == [
        ("#a", 3, START_EPOCH_SECONDS, last_hour, 2),
        ("#b", 1, last_hour, last_hour, 1),
    ]


def test_retraction_is_idempotent_drops_zero_counts_and_preserves_other_partitions(
    spark, tmp_path
):
    rows = [
        post(1, 0, "#a #gone"),
        post(1, 0, "#a #gone"),
        post(2, 0, "#a"),
        post(3, DAY, "#a"),
    ]
    posts_df = create_dataframe(spark, POSTS.schema, rows)
    deleted_ids_df = create_dataframe(spark, "post_id LONG", [(1,), (9,)])
    counts = PublishedCounts(spark, str(tmp_path))
    counts.publish(posts_df)
    next_day_paths = counts.table.folders_in_use([START_EPOCH_SECONDS + DAY])

    window_ends = [
        START_EPOCH_SECONDS + 10,
        START_EPOCH_SECONDS + 20,
        START_EPOCH_SECONDS + 30,
    ]
    expected_changes = [
        (end, *change)
        for end in window_ends
        for change in [("#a", 3, 1), ("#gone", 2, 0)]
    ]
    assert (
        collect_sorted_rows(counts.retract(posts_df, deleted_ids_df))
        == expected_changes
    )
    assert collect_sorted_rows(counts.retract(posts_df, deleted_ids_df)) == []
    expected_remaining = [
        (end + day, "#a", 1, START_EPOCH_SECONDS + day)
        for day in (0, DAY)
        for end in window_ends
    ]
    assert collect_sorted_rows(counts.table.read()) == expected_remaining
    assert counts.table.folders_in_use([START_EPOCH_SECONDS + DAY]) == next_day_paths
