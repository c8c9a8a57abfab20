"""Exact top-k rankings over streaming counts, regardless of how late rows arrive.

Spark cannot rank a stream, and in update mode a batch contains only the updated counts. Because
counts never decrease, any token in a final ranking was among the top k *of the updated counts*
in the last batch that updated it. Each batch therefore stores its own top k, and the exact
rankings are the top k of the stored rows. No batch needs to read historical counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.ranking import TOP, top_k
from tagtide.sources.tables import empty_dataframe
from tagtide.sources.upserted import UpsertedTable, merge_by
from tagtide.streaming.job import BATCH_SECONDS, Folders, StreamJob


class Leaderboard:
    """A persisted top-`k` ranking per `within` group, for rows with the schema of `counts`.

    The last column of `within` is the time column. All columns other than `within` and `token`
    must be monotonically non-decreasing.
    """

    def __init__(
        self,
        path: str,
        counts: DataFrame,
        token: str,
        within: Sequence[str] = ("window_end",),
        k: int = TOP,
    ):
        self.token = token
        self.k = k
        self._within = list(within)
        spark = counts.sparkSession
        schema = self._best(empty_dataframe(spark, counts.schema)).schema
        self.table = UpsertedTable(spark, path, schema, self._merge, order=within[-1])

    def absorb(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Upsert the top k of a micro-batch's updated counts."""
        self.table.upsert(self._best(updated_counts), batch_id)

    def read(self, since: int | None = None) -> DataFrame:
        """Return the current rankings, including `rank`, from `since` onward."""
        return self.table.read(since)

    def _best(self, counts: DataFrame) -> DataFrame:
        return top_k(counts, self._within, self.token, self.k)

    def _merge(self, entries: DataFrame) -> DataFrame:
        """Merge the rankings of multiple batches into one top k per group."""
        return self._best(
            merge_by([*self._within, self.token], F.max)(entries.drop("rank"))
        )


class RankingJob(StreamJob):
    """Maintain a `Leaderboard` over a streaming aggregation."""

    def __init__(
        self,
        counts: DataFrame,
        token: str,
        folders: Folders,
        within: Sequence[str] = ("window_end",),
        k: int = TOP,
        report_every: int = BATCH_SECONDS,
    ):
        super().__init__(counts.sparkSession, folders, report_every)
        self._pin(token=token, k=k)
        self.leaders = Leaderboard(self._path("top"), counts, token, within, k)
        self._on_each_batch("counts", counts, self._absorb)

    def result(self) -> DataFrame:
        """Return all rankings, one row per entry."""
        return self.leaders.read()

    def _absorb(self, updated_counts: DataFrame, batch_id: int) -> None:
        self.leaders.absorb(updated_counts, batch_id)
