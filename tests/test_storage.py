import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tagtide.sources import scratch
from tagtide.sources.files import StoragePath
from tagtide.sources.journal import Journal
from tagtide.sources.retention import find_obsolete_paths
from tagtide.sources.upserted import UpsertedTable, merge_by
from tagtide.sources.versioned import VersionedTable
from tests.support import create_dataframe, collect_sorted_rows

SCHEMA = "t BIGINT, n BIGINT"


def totals(spark, path) -> UpsertedTable:
    return UpsertedTable(spark, str(path), SCHEMA, merge_by(["t"], F.sum), order="t")


def get_scanned_version_dirs(df, table_path: Path) -> set[Path]:
    files = df.inputFiles()
    return {
        path
        for path in table_path.glob("version=*")
        if any(path.name in f for f in files)
    }


def test_partition_overwrite_replaces_or_clears_only_target_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="t")
    table.replace(
        create_dataframe(spark, SCHEMA, [(1, 10), (2, 20), (3, 30)]), source="first"
    )
    table.replace(create_dataframe(spark, SCHEMA, [(2, 21)]), partitions=[2, 3])

    reopened = VersionedTable(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read()) == [(1, 10), (2, 21)]
    assert collect_sorted_rows(reopened.read([2, 3, 4])) == [(2, 21)]
    assert reopened.notes == {"source": "first"}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where(assert_true(col("id") < 99).isNull()))
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
    ]


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    stale_writer = VersionedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5))
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_upsert_is_idempotent_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tagtide.sources.upserted.PIECES_PER_COMPACTION", 2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_df = create_dataframe(spark, SCHEMA, [(-1, 1), (batch_id, 1)])
        totals(spark, tmp_path).upsert(batch_df, batch_id)

    table = totals(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [(-1, 5), *((t, 1) for t in range(5))]
    assert collect_sorted_rows(table.read(since=3)) == [(3, 1), (4, 1)]
    assert collect_sorted_rows(table.read(since=3, before_batch=4)) == [(3, 1)]
    assert len(get_scanned_version_dirs(table.read(), tmp_path)) == 2
    assert table.span() == (-1, 4)
    assert table.span(after_batch=4) is None


def test_fully_compacted_segments_leave_journal_record_without_rewrite(
    spark, tmp_path, monkeypatch
):
    limits = {"PIECES_PER_COMPACTION": 2, "MAX_COMPACTIONS": 1, "PIECES_PER_SHELF": 3}
    for name, limit in limits.items():
        monkeypatch.setattr(f"tagtide.sources.upserted.{name}", limit)
    for batch_id in range(12):
        totals(spark, tmp_path).upsert(
            create_dataframe(spark, SCHEMA, [(batch_id, 1)]), batch_id
        )

    files = map(pq.ParquetFile, tmp_path.glob("version=*/*.parquet"))
    assert (
        max(
            Counter(
                row for file in files for row in collect_sorted_rows(file.read())
            ).values()
        )
        == 2
    )
    assert (
        len(json.loads(max(tmp_path.glob("_journal/**/*.json")).read_text())["pieces"])
        <= 3
    )
    table = totals(spark, tmp_path)
    assert collect_sorted_rows(table.read()) == [(t, 1) for t in range(12)]
    assert len(get_scanned_version_dirs(table.read_at([0, 11]), tmp_path)) == 2
    obsolete_paths = set(
        map(Path, find_obsolete_paths(spark, str(tmp_path), keep_seconds=0))
    )
    assert set(tmp_path.glob("version=*")) - obsolete_paths == get_scanned_version_dirs(
        table.read(), tmp_path
    )


def test_large_segments_skip_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tagtide.sources.upserted.PIECES_PER_COMPACTION", 2)
    monkeypatch.setattr("tagtide.sources.upserted.MAX_COMPACTED_ROWS", 3)
    for batch_id in range(3):
        totals(spark, tmp_path).upsert(
            create_dataframe(spark, SCHEMA, [(0, 1), (1, 1)]), batch_id
        )
    assert len(list(tmp_path.glob("version=*"))) == 3


def test_opening_long_journal_avoids_full_file_listing(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path), {})
    for version in range(1, 103):
        journal.update(latest=version)
    listed, original_entries = [], StoragePath.entries
    monkeypatch.setattr(
        StoragePath,
        "entries",
        lambda path: listed.extend(original_entries(path)) or original_entries(path),
    )
    assert Journal(spark, str(tmp_path), {}).record == {"latest": 102}
    assert len(listed) < 10


def test_upsert_accepts_empty_batch(spark, tmp_path):
    table = totals(spark, tmp_path)
    assert collect_sorted_rows(table.upsert(table.read(), 0)) == []
    assert (table.last_batch, table.span()) == (0, None)


def test_upsert_rejects_batch_from_reset_checkpoint(spark, tmp_path):
    batch_df = create_dataframe(spark, SCHEMA, [(1, 1)])
    totals(spark, tmp_path).upsert(batch_df, 5)
    with pytest.raises(ValueError, match="another checkpoint"):
        totals(spark, tmp_path).upsert(batch_df, 0)


def test_obsolete_paths_exclude_current_and_uncommitted_versions(spark, tmp_path):
    stream_path = tmp_path / "job" / "totals"
    batch_path = tmp_path / "history"
    upserted = totals(spark, stream_path)
    versioned = VersionedTable(spark, str(batch_path), "t")
    for t in (0, 1, 1):
        upserted.upsert(create_dataframe(spark, SCHEMA, [(t, 1)]), batch_id=t)
        versioned.replace(create_dataframe(spark, SCHEMA, [(t, 1)]), partitions=[t])
    active_dirs = get_scanned_version_dirs(
        upserted.read(), stream_path
    ) | get_scanned_version_dirs(versioned.read(), batch_path)
    replaced_dirs = set(tmp_path.rglob("version=*")) - active_dirs
    (stream_path / "version=4-0badcafe").mkdir()

    obsolete_paths = set(
        map(Path, find_obsolete_paths(spark, str(tmp_path), keep_seconds=0))
    )
    assert len(replaced_dirs) == 2
    assert obsolete_paths == replaced_dirs | set(tmp_path.rglob("000000000[12].json"))
    assert not list(find_obsolete_paths(spark, str(tmp_path), keep_seconds=3600))


def test_scratch_path_is_under_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default: f"hdfs://shared/{key}/"
    )
    assert scratch.new_scratch_path(spark, "x").startswith(
        "hdfs://shared/spark.checkpoint.dir/tagtide/x"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "x")
