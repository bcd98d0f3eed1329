"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be overwritten while it is being read, and a failed load leaves a partial table. Each load
therefore writes new folders alongside the old ones, then commits a small manifest listing the active folders.
Readers use the latest manifest. Files are never modified in place, and data from earlier runs is never deleted.
Each table supports one writer at a time.
"""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from starloft.functions import ColumnOrName, as_column
from starloft.sources.files import Folder, Journal, choose_parquet_codec
from starloft.sources.literals import create_literal_df
from starloft.sources.units import active_transaction

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Extracts the folder from a data file's path, in the format used by `Version.folders`.
FILE_FOLDER_PATTERN = "(write_id=[^/]+(/[^/]+)?)/[^/]+$"


def format_partition_name(value: ColumnOrName) -> Column:
    """Format a date or integer as Spark does in partition folder names."""
    return coalesce(as_column(value).cast("string"), lit(NULL_PARTITION))


def write_and_count(
    df: DataFrame, path: str, partition_by: str | None = None, codec: str | None = None
) -> int:
    """Write Parquet to a new path and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, expr("count(1) AS rows")).write.parquet(
        path, partitionBy=partition_by, compression=codec
    )
    return observation.get["rows"]


def partition_of(folder: str) -> str:
    """Return the partition name of a folder in a partitioned version (see `format_partition_name`)."""
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the metadata of the load that created it."""

    number: int
    schema: dict
    folders: list[str]
    rows_written: int
    notes: dict
    load_id: str | None = None

    def as_note(self) -> dict:
        """Serialize this version without its notes, so a downstream load can record which snapshot it read."""
        return asdict(replace(self, notes={}))

    def without(self, other: "Version") -> "Version":
        """Return a copy with only the folders that are not in `other`."""
        return replace(self, folders=sorted(set(self.folders) - set(other.folders)))

    def partitions(self) -> set[str]:
        return set(map(partition_of, self.folders))

    def partition_column(self) -> str | None:
        """Return the partition column inferred from the folder names, if any."""
        return next(
            (
                name.split("/")[1].partition("=")[0]
                for name in self.folders
                if "/" in name
            ),
            None,
        )


class Table:
    """A versioned table stored in a folder, optionally partitioned by one date or integer column.

    `written_folders` tracks the folders written by this run. Instances for the same table can share it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        written_folders: set[str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._versions = Journal(spark, f"{path}/_versions")
        self._own_folders = set() if written_folders is None else written_folders

    def current(self) -> Version | None:
        """Return the latest version, including one pending in the active transaction; None before the first load."""
        transaction = active_transaction.get()
        entry = (
            transaction and transaction.versions.get(self._versions.path)
        ) or self._versions.last()
        return Version(**entry) if entry else None

    def schema(self) -> StructType:
        """Return the current version's schema without listing its files."""
        return StructType.fromJson(self.current().schema)

    def note(self, key: str) -> object:
        """Return the latest commit metadata value for `key`, such as a high-water mark, or None if unset."""
        version = self.current()
        return version.notes.get(key) if version else None

    def as_noted(self, note: dict | None) -> Version | None:
        """Deserialize a `Version.as_note` result. Return None if `note` is None or its files no longer exist."""
        if note is None:
            return None
        version = Version(**note)
        folder = Folder(self.spark, self.path)
        return (
            version
            if all(map(folder.has, version.without(self.current()).folders))
            else None
        )

    def read(
        self, version: Version | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally only `partitions` (see `format_partition_name`)."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"No load of {self.path} has finished yet")
        selected = None if partitions is None else set(partitions)
        folders = [
            name
            for name in version.folders
            if selected is None or partition_of(name) in selected
        ]
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{name}" for name in folders]).selectExpr(
            *schema.names
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and split skewed partitions across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def stage(self, df: DataFrame, replacing: Collection[str] | None = None) -> Version:
        """Write the DataFrame without making it visible to readers, and return the uncommitted version.

        The partitions in `replacing` are overwritten, even if `df` has no rows for them. An empty collection
        appends, and None overwrites the whole table.
        """
        base_version = self.current()
        next_number = self._versions.length() + 1
        retained_folders = []
        if base_version and replacing is not None:
            replaced_partitions = set(replacing)
            retained_folders = [
                name
                for name in base_version.folders
                if partition_of(name) not in replaced_partitions
            ]

        write_folder = f"write_id=w{uuid.uuid4().hex}"
        row_count = write_and_count(
            df,
            f"{self.path}/{write_folder}",
            self.partition_by,
            choose_parquet_codec(df),
        )
        new_folders = [write_folder]
        if self.partition_by:
            new_folders = [
                f"{write_folder}/{name}"
                for name in Folder(self.spark, f"{self.path}/{write_folder}").names()
            ]
        self._own_folders.update(new_folders)
        notes = base_version.notes if base_version else {}
        return Version(
            next_number,
            df.schema.toNullable().jsonValue(),
            retained_folders + new_folders,
            row_count,
            notes,
        )

    def commit(
        self, staged_version: Version, load_id: str | None = None, **notes: object
    ) -> Version:
        """Make a staged version current. Fails if another load has committed since it was staged."""
        version = replace(
            staged_version, load_id=load_id, notes=staged_version.notes | notes
        )
        if transaction := active_transaction.get():
            transaction.versions[self._versions.path] = asdict(version)
        else:
            self._versions.add(version.number, asdict(version))
        return version

    def discard_own_superseded(self) -> list[str]:
        """Delete the folders that this run wrote and later superseded, and return their names."""
        if active_transaction.get():
            raise RuntimeError(
                "Replaced folders stay in force until the open unit ends"
            )
        stale_folders = sorted(self._own_folders - set(self.current().folders))
        for name in stale_folders:
            Folder(self.spark, f"{self.path}/{name}").remove()
            self._own_folders.remove(name)
        return stale_folders

    def superseded_folders(self) -> list[str]:
        """List write folders unreferenced by the current version, for a retention policy to delete between loads."""
        version = self.current()
        referenced = (
            {name.partition("/")[0] for name in version.folders} if version else set()
        )
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name not in referenced
        ]
