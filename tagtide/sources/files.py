"""Basic file operations on any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """Metadata for a folder entry. `modified` is the modification time in epoch seconds."""

    name: str
    is_folder: bool
    modified: float


class StoragePath:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def entries(self) -> list[FileStatus]:
        """Return the folder's sorted entries with their metadata. Slower than `names`."""
        return sorted(
            FileStatus(
                status.getPath().getName(),
                status.isDirectory(),
                status.getModificationTime() / 1000,
            )
            for status in self._statuses()
        )

    def make_folder(self) -> None:
        """Create the folder and its parents unless they exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        """Rename the file or folder within the same file system. `path` must not exist."""
        target = StoragePath(self._spark, path)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self._path.toString()} to {path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"another writer has published {self._path.toString()}"
            )

    def _statuses(self) -> Iterable:
        return self._fs.listStatus(self._path) if self.exists() else []
