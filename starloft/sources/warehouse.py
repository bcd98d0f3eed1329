"""A file-based warehouse of tables named `<layer>.<table>`, with a load log."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from starloft.operators.skew import lookup_join
from starloft.sources.extracts import Extract
from starloft.sources.files import Folder
from starloft.sources.keyed_tables import KeyedTable, MergeFunction
from starloft.sources.load_log import LoadLog
from starloft.sources.privacy import ERASED_CUSTOMERS, has_pii_fields, nullify_pii
from starloft.sources.scratch import materialize, new_shared_path
from starloft.sources.tables import Table
from starloft.sources.units import all_or_nothing


class Warehouse:
    """Warehouse access for a single run. If `root` is omitted, a new warehouse is created in the shared folder."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, load_id: str | None = None
    ):
        self.spark = spark
        self.root = root or new_shared_path(spark, "warehouse")
        self.load_id = (
            load_id or f"run-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.log = LoadLog(spark, self.path("metadata.load_log"))
        self._own_folders = defaultdict(set)

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), partition_by, self._own_folders[name])

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        position: Column | None = None,
        row_id: Sequence[str] = (),
    ) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(name),
            keys,
            position,
            row_id,
            self.screened,
            self._own_folders[name],
        )

    def extract(self, name: str) -> Extract:
        return Extract(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return self.table(name).current() is not None

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List all tables that have a committed version."""
        layers = Folder(self.spark, self.root).names()
        names = [
            f"{layer}.{name}"
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return list(filter(self.has, names))

    def screened(self, df: DataFrame) -> DataFrame:
        """Nullify the PII of erased customers. Applied to every load and export."""
        if has_pii_fields(df.schema) and self.has(ERASED_CUSTOMERS):
            return nullify_pii(df, self.read(ERASED_CUSTOMERS))
        return df

    def all_or_nothing(self) -> AbstractContextManager[None]:
        """Return a transaction context that commits all table writes in the block atomically."""
        return all_or_nothing(self.spark, f"{self.root}/_units")

    def publish(
        self,
        name: str,
        df: DataFrame,
        inputs: Sequence[str],
        *,
        partition_by: str | None = None,
        replacing: Collection[str] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        clustered: bool = True,
        **notes: object,
    ) -> DataFrame:
        """Write a table as one logged load and return its stored contents.

        `inputs` names the upstream tables. `replacing` works as in `Table.stage`; by default the whole table
        is overwritten. `check` validates the staged table before the commit; if it raises, the previous
        version remains current. Set `clustered=False` to write without a rebalance shuffle.
        """
        table = self.table(name, partition_by)
        with self.log.record(self.load_id, name, inputs) as outcome:
            df = self.screened(df)
            version = table.stage(table.clustered(df) if clustered else df, replacing)
            stored_df = table.read(version)
            if check:
                check(stored_df)
            outcome.row_count = table.commit(
                version, self.load_id, **notes
            ).rows_written
            if partition_by:
                outcome.details["replaced"] = ",".join(
                    sorted(version.partitions() if replacing is None else replacing)
                )
        return stored_df

    def upsert(
        self,
        name: str,
        keys: Sequence[str],
        batch_df: DataFrame,
        merge_fn: MergeFunction,
        inputs: Sequence[str],
    ) -> None:
        """Upsert a batch into a keyed table as one logged load."""
        with self.log.record(self.load_id, name, inputs) as outcome:
            outcome.row_count = (
                self.keyed_table(name, keys)
                .upsert(batch_df, merge_fn, self.load_id)
                .rows_written
            )

    def append_new(
        self, name: str, df: DataFrame, inputs: Sequence[str], unit: str
    ) -> DataFrame:
        """Idempotently append rows whose value in the `unit` column, such as a request ID, is not yet in the table."""
        if self.has(name):
            existing_keys_df = materialize(self.read(name).select(unit).distinct())
            df = lookup_join(
                df, existing_keys_df, [unit], df.columns, "left_anti"
            ).select(df.columns)
        return self.publish(name, df, inputs, replacing=())

    def export(self, name: str, df: DataFrame, inputs: Sequence[str]) -> Extract:
        """Overwrite a dashboard extract as one logged load."""
        extract = self.extract(name)
        with self.log.record(self.load_id, name, inputs) as outcome:
            outcome.row_count = extract.export(self.screened(df))
        return extract
