"""A versioned Parquet table that batch jobs can update atomically.

Overwriting a folder in place can lose the table if the job fails mid-write. Instead, each write
goes to a new folder, and a journal entry then maps each partition to its current folder:

    <table>/version=7-9f2c41d0/hour_start=1710025200/part-....parquet
    <table>/_journal/0000/00/00/0000000007.json

A table has one writer at a time. Nothing is ever deleted; see `retention`. The table can be read
as plain Parquet until a partition is replaced, and again once the superseded folder is removed.
In between, a marker file in that folder makes such reads fail instead of double-counting rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tagtide.sources.files import StoragePath
from tagtide.sources.journal import Journal
from tagtide.sources.scratch import materialize
from tagtide.sources.tables import empty_dataframe

SUPERSEDED = "SUPERSEDED"


class VersionedTable:
    """A snapshot of the table at `path`, as of when this instance opened or last wrote it."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        initial_record = {
            "schema": None,
            "partition_by": partition_by,
            "versions": {},
            "notes": {},
        }
        self._journal = Journal(spark, self.path, initial_record)
        self._partition_by = self._journal.record["partition_by"]

    @property
    def exists(self) -> bool:
        """Whether the table has been written at least once."""
        return self._journal.version > 0

    @property
    def notes(self) -> dict:
        """The writer's metadata, committed with the rows, such as which loads were applied."""
        return self._journal.record["notes"]

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Return the current rows, listing and reading only the files of the given `partitions`."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(self._journal.record["schema"])
        folders = self.folders_in_use(partitions)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders, pathGlobFilter="*.parquet").select(
            *schema.names
        )

    def replace(
        self, df: DataFrame, partitions: Sequence[object] | None = None, **notes: object
    ) -> None:
        """Atomically overwrite the whole table, or only the given `partitions`, with `df`."""
        version = self._journal.new_data_folder()
        written = self._write(df, f"{self.path}/{version}")
        for folder in self.folders_in_use(partitions):
            marker = StoragePath(self.spark, f"{folder}/{SUPERSEDED}")
            if not marker.exists():
                marker.publish_text(
                    "Newer files replace these. The journal says which count.\n"
                )
        current = self._journal.record["versions"]
        replaced = self._names(partitions)
        unchanged = {
            name: folder for name, folder in current.items() if name not in replaced
        }
        self._journal.update(
            schema=df.schema.jsonValue(),
            versions=unchanged
            | {name: f"{version}/{name}".rstrip("/") for name in written},
            notes=self.notes | notes,
        )

    def refresh(
        self, df: DataFrame, partitions: Sequence[object] | None = None
    ) -> None:
        """Update a partitioned table like `replace`, but rewrite only partitions that changed."""
        if not self.exists:
            self.replace(df, partitions)
            return
        df = materialize(df, "refreshed")
        row_hash = xxhash64(to_json(struct("*")), *df.columns).cast("decimal(28)")
        new = df.select(self._partition_by, row_hash.alias("digest"))
        old = self.read(partitions).select(self._partition_by, -row_hash)
        diffs = (
            new.union(old)
            .groupBy(self._partition_by)
            .agg(F.sum("digest").alias("difference"))
        )
        if changed := [row[0] for row in diffs.where("difference != 0").collect()]:
            self.replace(df.where(col(self._partition_by).isin(changed)), changed)

    def folders_in_use(self, partitions: Sequence[object] | None = None) -> list[str]:
        """Return the paths of the current data folders, for tools that read plain Parquet."""
        current = self._journal.record["versions"]
        names = sorted(self._names(partitions) & current.keys())
        return [f"{self.path}/{current[name]}" for name in names]

    def _names(self, partitions: Sequence[object] | None) -> set[str]:
        if partitions is None:
            return set(self._journal.record["versions"])
        return {f"{self._partition_by}={value}" for value in partitions}

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write a version and return its partition folder names, or [''] if unpartitioned."""
        if not self._partition_by:
            df.write.parquet(folder)
            return [""]
        # Rebalancing splits skewed partitions across tasks and coalesces small ones.
        rebalanced = df.hint("rebalance", self._partition_by)
        rebalanced.write.partitionBy(self._partition_by).parquet(folder)
        names = StoragePath(self.spark, folder).names()
        return [name for name in names if name.startswith(f"{self._partition_by}=")]
