"""Batch upserts into a stored table by key."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_set,
    count,
    from_json,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloft.operators.key_sets import KeySet, can_broadcast_keys
from starloft.operators.skew import fits_broadcast, try_range_partition, lookup_join
from starloft.sources.scratch import materialize_with_aggregate
from starloft.sources.tables import Table, Version

BUCKET_ROWS_SETTING = "spark.starloft.bucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000

_BUCKET_COLUMN = "bucket"
_FILES_PER_BUCKET = 8
_MIN_LONG = -(1 << 63)

# Reduces any rows of a table to the ones to keep. The result must not depend on how rows are batched.
MergeFunction = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table that is range-partitioned into buckets by key, so a batch rewrites only the affected buckets.

    Each bucket covers a range of `position`, a long computed from the keys. It defaults to the first key, which
    suits sequential ids: a batch of recent ids falls into only a few ranges.

    One in `spark.starloft.bucketRows` incoming rows, sampled by hash, becomes a new range boundary. Buckets therefore
    split as the table grows, and hold about that many rows regardless of key distribution and batching.

    If a key can have multiple rows, `row_id` lists the columns that distinguish them. `screen` is applied to merged
    rows before they are written. See `Table` for `own_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        position: Column | None = None,
        row_id: Sequence[str] = (),
        screen: Callable[[DataFrame], DataFrame] = lambda df: df,
        own_folders: set[str] | None = None,
    ):
        self.storage = Table(spark, path, _BUCKET_COLUMN, own_folders)
        self.screen = screen
        self.keys = list(keys)
        self.row_id = row_id
        self.position = (col(keys[0]) if position is None else position).cast("long")
        self._follows_keys = position is None and not row_id

    def read(self, version: Version | None = None) -> DataFrame:
        return self.storage.read(version).drop(_BUCKET_COLUMN)

    def upsert(
        self,
        batch: DataFrame,
        merge: MergeFunction,
        load_id: str | None = None,
        **metadata: object,
    ) -> Version:
        """Merge the batch into the table and commit. This is idempotent, and keys not in the batch are unchanged."""
        if self.storage.current() is None:
            boundaries = sorted({_MIN_LONG, *batch.agg(self.new_borders()).first()[0]})
            reduced_df, in_ranges = self.reduced(batch, merge)
            staged = _stage_buckets(self, boundaries, reduced_df, in_ranges=in_ranges)
        else:
            staged = BatchUpsert(self, batch, merge).stage_merged()
        return self.storage.commit(staged, load_id, **metadata)

    def reduced(self, batch: DataFrame, merge: MergeFunction) -> tuple[DataFrame, bool]:
        """Apply `merge` within the batch, and return the result and whether it is range-partitioned by position.

        For a large batch, one range shuffle serves both the merge and the write. A batch with a hot key uses the
        merge's own shuffle instead, which reduces rows on the map side.
        """
        partitioned_df = (
            try_range_partition(batch, self.keys)
            if self._follows_keys and not fits_broadcast(batch)
            else None
        )
        return (
            merge(batch if partitioned_df is None else partitioned_df),
            partitioned_df is not None,
        )

    def new_borders(self) -> Column:
        """Return an aggregate expression that samples new bucket boundaries from a batch's positions."""
        rows_per_bucket = int(
            self.storage.spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))
        )
        return collect_set(
            when(
                xxhash64(*self.keys, *self.row_id) % rows_per_bucket == 0, self.position
            )
        )


def _find_bucket(position: Column, boundaries: list[int]) -> Column:
    """Binary-search the sorted boundaries for the greatest one less than or equal to the position."""
    if len(boundaries) == 1:
        return lit(boundaries[0])
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<long>")
    steps = lit([1 << power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step) <= position, index + step
        ).otherwise(index)

    return get(boundary_array, aggregate(steps, lit(0), advance))


def _stage_buckets(
    table: KeyedTable,
    boundaries: list[int],
    df: DataFrame,
    passthrough_df: DataFrame | None = None,
    buckets: Collection[str] | None = (),
    in_ranges: bool = False,
) -> Version:
    """Stage a version that replaces the given buckets with `df` and `passthrough_df`; the latter isn't shuffled."""
    bucket = _find_bucket(table.position, boundaries)
    screened_df = table.screen(df)
    needs_rebalance = not in_ranges or screened_df is not df
    df = screened_df.withColumn(_BUCKET_COLUMN, bucket)
    # This shuffle is only needed to stop each task from writing a file into every bucket.
    if len(boundaries) > 1 and needs_rebalance:
        file_no = pmod(F.hash(*table.keys, *table.row_id), _FILES_PER_BUCKET)
        df = (
            df.withColumn("_file", file_no)
            .hint("rebalance", _BUCKET_COLUMN, "_file")
            .drop("_file")
        )
    if passthrough_df is not None:
        df = df.unionByName(passthrough_df.withColumn(_BUCKET_COLUMN, bucket))
    staged = table.storage.stage(df, buckets)
    return replace(staged, notes=staged.notes | {"borders": boundaries})


class BatchUpsert:
    """A pending upsert into a keyed table, holding the batch and the existing rows that match its keys.

    Only those rows are merged. The other rows of the affected buckets are copied, without a shuffle where possible.
    """

    def __init__(self, table: KeyedTable, batch: DataFrame, merge: MergeFunction):
        self._table, self._merge = table, merge
        stored_boundaries = table.storage.note("borders")
        boundaries = stored_boundaries or [_MIN_LONG]
        batch_stats = array(
            collect_set(_find_bucket(table.position, boundaries)),
            table.new_borders(),
            array(count("*")),
        )
        reduced_df, self._in_ranges = table.reduced(batch, merge)
        self._batch, (affected_buckets, new_boundaries, [self._row_count]) = (
            materialize_with_aggregate(reduced_df, batch_stats)
        )
        self._borders = sorted({*boundaries, *new_boundaries})
        # Without stored boundaries, a row could be in any bucket, so none can be pruned.
        self._buckets = list(map(str, affected_buckets)) if stored_boundaries else None
        self._stored = self._shared = None
        if (existing_df := self._touched(table)) is None:
            return
        if table.row_id:
            self._stored = self._look_up(table, existing_df, "left_semi").drop(
                _BUCKET_COLUMN
            )
        else:
            self._shared = self._keys_for(existing_df)
            self._stored = self._shared.matching(existing_df).drop(_BUCKET_COLUMN)

    def _touched(self, table: KeyedTable) -> DataFrame | None:
        version = table.storage.current()
        return None if version is None else table.storage.read(version, self._buckets)

    def _keys_for(self, existing_df: DataFrame) -> KeySet:
        """Return the batch's keys, restricted to those in `existing_df` if there are too many to broadcast."""
        keys = self._batch.select(self._table.keys)
        if can_broadcast_keys(keys, self._row_count):
            return KeySet(keys, self._row_count)
        matched_keys = existing_df.select(keys.columns).join(
            keys.hint("merge"), keys.columns, "left_semi"
        )
        return KeySet(*materialize_with_aggregate(matched_keys, count("*")))

    def _look_up(
        self, table: KeyedTable, existing_df: DataFrame, how: str
    ) -> DataFrame:
        batch_keys = self._batch.select(table.keys).distinct()
        return lookup_join(
            existing_df, batch_keys, table.keys, [*table.keys, *table.row_id], how
        )

    def _untouched(self, table: KeyedTable) -> DataFrame | None:
        """Return the rows of the affected buckets whose keys are not in the batch."""
        if (existing_df := self._touched(table)) is None:
            return None
        if table.row_id:
            return self._look_up(table, existing_df, "left_anti")
        batch_keys = (
            self._shared
            if self._shared and table is self._table
            else self._keys_for(existing_df)
        )
        return batch_keys.others(
            existing_df,
            _BUCKET_COLUMN if _BUCKET_COLUMN in existing_df.columns else table.keys[0],
        )

    def stored(self) -> DataFrame:
        """Return the existing rows for the batch's keys, before the merge."""
        return self._batch.limit(0) if self._stored is None else self._stored

    def merged(self) -> DataFrame:
        """Return the rows for the batch's keys after the merge."""
        return (
            self._batch
            if self._stored is None
            else self._merge(self._batch.unionByName(self._stored))
        )

    def count_changes(self, order_by: Sequence[str]) -> dict[str, int]:
        """Count the batch's keys that are `inserted`, and those `updated` by a row with greater `order_by` values."""
        keys = self._table.keys
        sort_key = struct(*order_by)
        incoming_df = self._batch.select(*keys, sort_key.alias("new"))
        existing_df = self.stored().select(*keys, sort_key.alias("old"))
        count_exprs = (
            "count_if(old IS NULL) AS inserted",
            "count_if(new > old) AS updated",
        )
        return (
            incoming_df.join(existing_df.hint("merge"), keys, "left")
            .selectExpr(*count_exprs)
            .first()
            .asDict()
        )

    def stage(self, df: DataFrame, table: KeyedTable | None = None) -> Version:
        """Stage `df` to replace all existing rows for the batch's keys.

        `table` may be another table with the same keys, if it is always committed in one transaction with the first.
        """
        table = table or self._table
        return _stage_buckets(
            table, self._borders, df, self._untouched(table), self._buckets
        )

    def stage_merged(self) -> Version:
        """Stage the merged rows. For a large batch, rows with new keys are written without another shuffle."""
        table, batch = self._table, self._batch
        if self._stored is None:
            return _stage_buckets(
                table, self._borders, batch, None, self._buckets, self._in_ranges
            )
        if not self._in_ranges or table.screen(batch) is not batch:
            return self.stage(self.merged())
        inserts_df = self._shared.others(
            batch.withColumn(
                _BUCKET_COLUMN, _find_bucket(table.position, self._borders)
            ),
            _BUCKET_COLUMN,
        )
        merged_df = self._merge(self._shared.matching(batch).unionByName(self._stored))
        passthrough_df = (
            self._untouched(table)
            .drop(_BUCKET_COLUMN)
            .unionByName(inserts_df.drop(_BUCKET_COLUMN))
        )
        return _stage_buckets(
            table, self._borders, merged_df, passthrough_df, self._buckets
        )

    def commit(
        self, df: DataFrame, load_id: str | None = None, table: KeyedTable | None = None
    ) -> Version:
        """Stage `df` and commit the new version."""
        return (table or self._table).storage.commit(self.stage(df, table), load_id)
