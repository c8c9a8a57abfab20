"""Base class for streaming jobs: checkpoints, triggers, report scheduling and shutdown."""

import logging
import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tagtide.operators.messages import PREVIEW_ROWS
from tagtide.session import default_settings, is_local
from tagtide.sources.journal import Journal
from tagtide.sources.scratch import new_scratch_path
from tagtide.sources.upserted import Merge, UpsertedTable

log = logging.getLogger(__name__)

BATCH_SECONDS = 2
MAX_EPOCH_SECONDS = 1 << 62

# Delay between a window's end and its report, normally enough to process its last micro-batch.
_SETTLE_SECONDS = 2 * BATCH_SECONDS

# Per-token counts outgrow the heap, so use the RocksDB state store with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Folders:
    """A job's checkpoint and output directories. Reusing the same pair resumes the job."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Return the checkpoint and output directories under `root`."""
        return cls(f"{root}/checkpoint", f"{root}/output")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Self:
        """Return new directories in the cluster's shared scratch space."""
        return cls.under(new_scratch_path(spark, label))

    def of(self, component: str) -> "Folders":
        """Return the subdirectories for one component of a larger job."""
        return Folders(f"{self.checkpoint}/{component}", f"{self.output}/{component}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context, so multiple actions read its input only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """One or more streaming queries that start, stop and resume together."""

    def __init__(
        self, spark: SparkSession, folders: Folders, report_every: int = BATCH_SECONDS
    ):
        self.spark = spark
        self.folders = folders
        self._report_every = report_every
        self._writers: list[DataStreamWriter] = []
        self.feeder: StreamJob | None = None
        # Groups of upstream queries, in dependency order.
        self._feeding: list[list[DataStreamWriter]] = []
        self._stopping = threading.Event()
        self._pinned: dict[str, str] = {}

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the input processed so far."""

    def report(self, until: int) -> None:
        """Report updates to the windows ending at or before `until`. A no-op by default."""

    def fed_by(self, upstream: "StreamJob") -> Self:
        """Also run `upstream`, whose output is this job's input."""
        self._feeding = [*upstream._feeding, upstream._writers, *self._feeding]
        self.feeder = self.feeder or upstream
        return self

    def with_preview(self, name: str, stream: DataFrame) -> Self:
        """Also print the first rows of each batch of `stream`, such as the job's input."""
        # Spark's console sink would collect the whole batch just to show its first rows.
        self._on_each_batch(
            f"{name}_preview",
            stream,
            lambda rows, _: rows.show(PREVIEW_ROWS, truncate=False),
        )
        return self

    def run(self, seconds: float = math.inf) -> None:
        """Run the queries with a two-second trigger and emit reports on schedule.

        Blocks until `stop` is called or `seconds` have elapsed. If a query fails, the others
        are stopped and its error is raised.
        """
        self._check_pinned()
        deadline = time.monotonic() + seconds
        writers = list(chain(*self._feeding, self._writers))
        with self._running(
            writers, processingTime=f"{BATCH_SECONDS} seconds"
        ) as queries:
            while (
                all(query.isActive for query in queries) and time.monotonic() < deadline
            ):
                if self._stopping.wait(
                    (_SETTLE_SECONDS - time.time()) % self._report_every
                ):
                    break
                self._try_report(int(time.time()) - _SETTLE_SECONDS)
            for query in queries:
                if not query.isActive:
                    query.awaitTermination()

    def catch_up(self) -> Self:
        """Process all currently available input, report every window, and return."""
        self._check_pinned()
        for writers in (*self._feeding, self._writers):
            with self._running(writers, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()
        self.report(MAX_EPOCH_SECONDS)
        return self

    @contextmanager
    def stepping(self) -> Iterator[Callable[[], None]]:
        """Run within the context, yielding a function that blocks until all input is processed."""
        self._check_pinned()
        writers = list(chain(*self._feeding, self._writers))
        with self._running(writers, processingTime="100 milliseconds") as queries:

            def process_all_available() -> None:
                # Wait twice: the first wait may end on a source poll that began before this call.
                for query in queries * 2:
                    query.processAllAvailable()

            yield process_all_available

    def stop(self) -> None:
        """Signal `run` to return. Safe to call from any thread or signal handler."""
        self._stopping.set()

    def _pin(self, **settings: object) -> None:
        """Register settings that the saved state depends on, which must not change on restart."""
        self._pinned |= {name: repr(value) for name, value in settings.items()}

    def _check_pinned(self) -> None:
        journal = Journal(
            self.spark, f"{self.folders.checkpoint}/_settings", self._pinned
        )
        if journal.record != self._pinned:
            raise ValueError(
                f"the checkpoint was made with {journal.record}, not {self._pinned}"
            )
        if not journal.version:
            journal.update()

    def _path(self, name: str) -> str:
        return self.folders.of(name).output

    def _table(
        self, name: str, schema: StructType | str, merge: Merge, order: str
    ) -> UpsertedTable:
        return UpsertedTable(self.spark, self._path(name), schema, merge, order)

    def _log(self, name: str, schema: StructType | str, order: str) -> UpsertedTable:
        """Return an append-only table."""
        return self._table(name, schema, lambda rows: rows, order)

    def _add_query(self, name: str, writer: DataStreamWriter) -> None:
        self._writers.append(
            writer.option("checkpointLocation", self.folders.of(name).checkpoint)
        )

    def _on_each_batch(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Register `handler` to receive each micro-batch's new or updated rows and batch ID."""
        self._add_query(
            name, stream.writeStream.outputMode("update").foreachBatch(handler)
        )

    @contextmanager
    def _running(
        self, writers: list[DataStreamWriter], **trigger: object
    ) -> Iterator[list[StreamingQuery]]:
        settings = dict(_STATE_SETTINGS)
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        queries = []
        try:
            with default_settings(self.spark, settings):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _try_report(self, until: int) -> None:
        try:
            self.report(until)
        except Exception as error:
            log.exception(
                "reporting failed and will be tried again: %s", type(error).__name__
            )
