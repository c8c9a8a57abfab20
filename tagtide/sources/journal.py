"""A small JSON commit log, stored alongside a table, that tracks its current data folders."""

import json
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tagtide.sources.files import StoragePath

JOURNAL_FOLDER = "_journal"

_MANIFEST_FOLDER = "_shelves"
_MANIFEST_PATTERN = re.compile(rf"{_MANIFEST_FOLDER}/\w+\.json")
_DATA_FOLDER_PATTERN = re.compile(r"version=(\d+)-[0-9a-f]+")
_DATA_PATH_PATTERN = re.compile(r'"(version=[^"]+)"')


class Journal:
    """The metadata `record` of the table at `path`. Commits are atomic: each version is a new file.

    Files are nested in folders with a fan-out of 100, so finding the latest version does not slow
    down as the history grows.
    """

    def __init__(self, spark: SparkSession, path: str, initial: dict):
        self._spark = spark
        self._path = path
        self.version, _ = next(
            self._newest_first(f"{path}/{JOURNAL_FOLDER}"), (0, None)
        )
        self.record = (
            json.loads(self._file(self.version).read_text())
            if self.version
            else initial
        )

    def new_data_folder(self) -> str:
        """Return a unique data folder name for the next version."""
        return f"version={self.version + 1}-{uuid.uuid4().hex[:8]}"

    def update(self, **changes: object) -> None:
        """Commit a new version with `changes` applied. Fails if another writer committed first."""
        record = self.record | changes
        self._file(self.version + 1).publish_text(json.dumps(record))
        self.version, self.record = self.version + 1, record

    def shelve(self, entries: list) -> str:
        """Write entries to an immutable manifest and return its name for use in the record."""
        name = f"{_MANIFEST_FOLDER}/{uuid.uuid4().hex}.json"
        self._location(name).publish_text(json.dumps(entries))
        return name

    def shelved(self, name: str) -> list:
        """Read the entries of a manifest written by `shelve`."""
        return json.loads(self._location(name).read_text())

    def unused_since(self, epoch_seconds: float) -> list[str]:
        """List the data folders and journal files that no version has used since the given time."""
        versions = self._newest_first(f"{self._path}/{JOURNAL_FOLDER}")
        old_versions = [
            version for version, modified in versions if modified <= epoch_seconds
        ]
        if not old_versions:
            return []
        cutoff_version, *superseded = old_versions
        record = self._file(cutoff_version).read_text()
        manifests = (
            self._location(name).read_text()
            for name in _MANIFEST_PATTERN.findall(record)
        )
        used_paths = set(_DATA_PATH_PATTERN.findall("".join([record, *manifests])))
        used_folders = {path.partition("/")[0] for path in used_paths}

        unused = []
        for match in filter(
            None, map(_DATA_FOLDER_PATTERN.fullmatch, self._location("").names())
        ):
            if match[0] not in used_folders and int(match[1]) <= cutoff_version:
                unused.append(match[0])
            elif match[0] in used_folders and match[0] not in used_paths:
                child_paths = (
                    f"{match[0]}/{name}" for name in self._location(match[0]).names()
                )
                unused += [
                    path
                    for path in child_paths
                    if path.count("=") == 2 and path not in used_paths
                ]
        return [
            f"{self._path}/{name}"
            for name in (*unused, *map(_journal_entry_path, superseded))
        ]

    def _newest_first(self, folder: str) -> Iterator[tuple[int, float]]:
        """Yield each version under a folder with its commit time, newest first."""
        for entry in reversed(StoragePath(self._spark, folder).entries()):
            if entry.is_folder:
                yield from self._newest_first(f"{folder}/{entry.name}")
            elif entry.name.endswith(".json"):
                yield int(entry.name.removesuffix(".json")), entry.modified

    def _file(self, version: int) -> StoragePath:
        return self._location(_journal_entry_path(version))

    def _location(self, relative_path: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/{relative_path}")


def _journal_entry_path(version: int) -> str:
    digits = f"{version:010d}"
    return f"{JOURNAL_FOLDER}/{digits[:4]}/{digits[4:6]}/{digits[6:8]}/{digits}.json"
