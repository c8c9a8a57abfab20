"""Find obsolete paths in a job's tables. Deleting them is left to the user."""

import time
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tagtide.sources.files import StoragePath
from tagtide.sources.journal import JOURNAL_FOLDER, Journal


def find_obsolete_paths(
    spark: SparkSession, folder: str, keep_seconds: float
) -> Iterator[str]:
    """Yield the data folders and journal entries under `folder` unreferenced for `keep_seconds`.

    The retention period should exceed the longest query on the tables. Concurrent writes are safe.
    """
    folder = folder.rstrip("/")
    children = [
        entry.name for entry in StoragePath(spark, folder).entries() if entry.is_folder
    ]
    if JOURNAL_FOLDER in children:
        yield from Journal(spark, folder, {}).unused_since(time.time() - keep_seconds)
    else:
        for child in children:
            yield from find_obsolete_paths(spark, f"{folder}/{child}", keep_seconds)
