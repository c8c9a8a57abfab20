"""A Parquet table for streaming upserts whose write cost scales with batch size, not table size.

Each micro-batch writes only its own rows, as a new *segment*. The table's `merge` function, an
ordinary DataFrame transformation such as "max count per key", combines segments on read and
during compaction. A journal lists the committed segments, so readers never see a partial write
and a replayed batch replaces its first attempt.

Only small, recent segments are compacted. All others are *sealed* and never rewritten, so the
cost per batch stays constant as the table grows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tagtide.sources.journal import Journal
from tagtide.sources.tables import empty_dataframe

# Combines rows from several batches into the result of processing all their input as one batch.
Merge = Callable[[DataFrame], DataFrame]

PIECES_PER_COMPACTION = 8
# A segment is sealed after this many compactions, or if another would exceed the row limit.
MAX_COMPACTIONS = 2
MAX_COMPACTED_ROWS = 100_000
# Older segments are listed in manifest files of this many entries to keep the journal record small.
PIECES_PER_SHELF = 256


def merge_by(keys: Sequence[str], aggregate: Callable[[str], Column]) -> Merge:
    """Return a merge function that groups by `keys` and applies `aggregate` to other columns."""

    def merge(rows: DataFrame) -> DataFrame:
        agg_exprs = [
            aggregate(name).alias(name) for name in rows.columns if name not in keys
        ]
        return rows.groupBy(*keys).agg(*agg_exprs)

    return merge


class ValueRange(NamedTuple):
    """The minimum and maximum of a table's `order` column over a set of rows."""

    low: int
    high: int


class _DataSegment(NamedTuple):
    folder: str
    batch_id: int
    compactions: int
    n_rows: int
    low: int | None
    high: int | None


class _ManifestRef(NamedTuple):
    name: str
    batch_id: int
    low: int | None
    high: int | None


class UpsertedTable:
    """A single-writer, merge-on-read table at `path`. It starts empty and never deletes files.

    Files are sorted by the `order` column, usually a time in epoch seconds, so that reads of
    recent rows can skip older data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Merge,
        order: str,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._no_rows = empty_dataframe(spark, schema)
        self._merge = merge
        self._order = order
        initial_record = {"last_batch": -1, "shelves": [], "pieces": [], "notes": {}}
        self._journal = Journal(spark, self._path, initial_record)

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        return self._journal.record["last_batch"]

    @property
    def notes(self) -> dict:
        """The writer's metadata, committed with the latest batch."""
        return self._journal.record["notes"]

    def upsert(self, rows: DataFrame, batch_id: int, **notes: object) -> DataFrame:
        """Commit a batch's `rows`, which must already be merged, and return them as stored."""
        if batch_id < self.last_batch:
            raise ValueError(f"{self._path} was written under another checkpoint")
        previous = self._compact(
            [seg for seg in self._recent() if seg.batch_id < batch_id]
        )
        manifests = self._shelves()
        if len(previous) >= PIECES_PER_SHELF:
            bounds = _merge_ranges(previous) or (None, None)
            manifests.append(
                _ManifestRef(
                    self._journal.shelve(previous), previous[-1].batch_id, *bounds
                )
            )
            previous = []
        segment = self._write(rows, batch_id, compactions=0)
        self._journal.update(
            last_batch=batch_id,
            shelves=manifests,
            pieces=[*previous, segment],
            notes=notes,
        )
        return self._read([segment])

    def read(
        self, since: int | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return the current rows whose `order` value is at least `since`.

        Pass the ID of the latest or next batch as `before_batch` to read the table as of the start
        of that batch, even during a replay.
        """
        if since is None:
            return self._read(self._pieces(lambda _: True, before_batch))
        segments = self._pieces(
            lambda e: e.high is not None and e.high >= since, before_batch
        )
        return self._read(segments).where(col(self._order) >= since)

    def read_at(
        self, values: Iterable[int], before_batch: int | None = None
    ) -> DataFrame:
        """Return the current rows whose `order` is in `values`, pruning segments by min/max."""
        values = sorted(values)

        def may_contain_values(entry: _DataSegment | _ManifestRef) -> bool:
            if entry.low is None:
                return False
            return bisect_left(values, entry.low) < bisect_right(values, entry.high)

        rows = self._read(self._pieces(may_contain_values, before_batch))
        return rows.where(col(self._order).isin(values))

    def span(self, after_batch: int = -1) -> ValueRange | None:
        """Return bounds on `order` for rows written after a batch, or None if there are none."""
        # In this order, a segment concurrently moved to a manifest is seen twice but never missed.
        return _merge_ranges(
            e for e in (*self._recent(), *self._shelves()) if e.batch_id > after_batch
        )

    def _recent(self) -> list[_DataSegment]:
        return [_DataSegment(*fields) for fields in self._journal.record["pieces"]]

    def _shelves(self) -> list[_ManifestRef]:
        return [_ManifestRef(*fields) for fields in self._journal.record["shelves"]]

    def _pieces(
        self,
        predicate: Callable[[_DataSegment | _ManifestRef], bool],
        before_batch: int | None,
    ) -> list[_DataSegment]:
        record = self._journal.record
        manifests = filter(predicate, map(_ManifestRef._make, record["shelves"]))
        archived = (
            fields for ref in manifests for fields in self._journal.shelved(ref.name)
        )
        segments = filter(
            predicate, map(_DataSegment._make, [*archived, *record["pieces"]])
        )
        return [
            seg
            for seg in segments
            if before_batch is None or seg.batch_id < before_batch
        ]

    def _read(self, segments: list[_DataSegment]) -> DataFrame:
        if not segments:
            return self._no_rows
        paths = [f"{self._path}/{segment.folder}" for segment in segments]
        rows = self._spark.read.schema(self._no_rows.schema).parquet(*paths)
        return rows if len(segments) == 1 else self._merge(rows).select(*rows.columns)

    def _write(self, rows: DataFrame, batch_id: int, compactions: int) -> _DataSegment:
        folder = self._journal.new_data_folder()
        stats = Observation()
        order_col = col(self._order).cast("bigint")
        bounds = F.min(order_col).alias("low"), F.max(order_col).alias("high")
        # The union validates the columns and moves a micro-batch into the table's own session,
        # where adaptive query execution coalesces a small result into few files.
        (
            self._no_rows.unionByName(rows)
            .sortWithinPartitions(self._order)
            .observe(stats, count("*").alias("n_rows"), *bounds)
            .write.parquet(f"{self._path}/{folder}")
        )
        return _DataSegment(folder, batch_id, compactions, **stats.get)

    def _compact(self, segments: list[_DataSegment]) -> list[_DataSegment]:
        """Compact the latest segments if enough share a compaction level and are not sealed."""
        tail = segments[-PIECES_PER_COMPACTION:]
        if (
            len(tail) < PIECES_PER_COMPACTION
            or len({seg.compactions for seg in tail}) > 1
        ):
            return segments
        if (
            tail[0].compactions >= MAX_COMPACTIONS
            or sum(seg.n_rows for seg in tail) > MAX_COMPACTED_ROWS
        ):
            return segments
        compacted = self._write(
            self._read(tail), tail[-1].batch_id, tail[0].compactions + 1
        )
        return self._compact([*segments[: -len(tail)], compacted])


def _merge_ranges(entries: Iterable[_DataSegment | _ManifestRef]) -> ValueRange | None:
    bounded = [entry for entry in entries if entry.low is not None]
    return (
        ValueRange(min(e.low for e in bounded), max(e.high for e in bounded))
        if bounded
        else None
    )
