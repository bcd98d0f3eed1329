"""Helpers for small control files on any file system Spark is configured for, and Parquet codec selection."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession

_WIDE_TABLE_COLUMN_THRESHOLD = 12


def choose_parquet_codec(df: DataFrame) -> str | None:
    """Return Zstandard for wide tables, which make up most of the data written, else None for the session's codec.

    Narrow tables are used as lookups, and smaller files would lead Spark to broadcast tables with more rows.
    """
    return "zstd" if len(df.columns) >= _WIDE_TABLE_COLUMN_THRESHOLD else None


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def ensure(self) -> None:
        """Create the folder if it is missing."""
        self._fs.mkdirs(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._location, name))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of everything at or under this path."""
        return self._fs.getContentSummary(self._location).getLength()

    def depth(self) -> int:
        """Return the folder's depth from the file system root."""
        return self._fs.makeQualified(self._location).depth()

    def move_to(self, path: str) -> None:
        """Move the folder to a new path, which must not already exist."""
        target = self._hadoop_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._location, target):
            raise OSError(f"{self.path} couldn't be moved to {path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use this only on folders created by the running job."""
        if not self._fs.delete(self._location, True) and self.exists():
            raise OSError(f"{self.path} couldn't be removed")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target = self._hadoop_path(self._location, name)
        temp_path = self._hadoop_path(self._location, f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starloft-work-{uuid.uuid4().hex}")
        self.ensure()
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


class Journal:
    """A log of JSON files numbered from 1. The current entry is the latest one not waiting for a commit marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    def length(self) -> int:
        """Return the last entry's number. Uses exponential search, since a stream writes too many files to list."""
        upper_bound = 1
        while self._folder.has(f"{upper_bound}.json"):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._folder.has(f"{n}.json"),
            )
            - 1
        )

    def last(self) -> dict | None:
        for entry_no in range(self.length(), 0, -1):
            entry = json.loads(self._folder.read_text(f"{entry_no}.json"))
            commit_marker = entry.pop("awaits", None)
            if commit_marker is None or self._folder.has(commit_marker):
                return entry
        return None

    def add(self, entry_no: int, entry: dict, commit_marker: str | None = None) -> None:
        """Append the entry as `entry_no`. Fails if another writer has used it. `commit_marker` is a relative path."""
        self._folder.create_text(
            f"{entry_no}.json", json.dumps(entry | {"awaits": commit_marker})
        )
