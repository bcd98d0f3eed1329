"""Skew-tolerant window functions for groups of any size.

A Spark window processes each group in a single task. Here, hot groups are range-partitioned into slices of
consecutive rows, and the window runs per slice. The contribution of the group's other slices is computed from one
summary row per slice and joined back. Without hot groups, this reduces to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starloft.functions import ColumnOrName, as_column
from starloft.operators.skew import find_hot_keys
from starloft.session import get_shuffle_partitions
from starloft.sources.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Scan(NamedTuple):
    """A window function decomposed into steps that can be evaluated per slice."""

    # Computes the local result within a row's slice, given that slice's window.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice into one summary value, given the sort key.
    summary: Callable[[Column], Column]
    # Computes the contribution of the other slices, given their summaries and a window over them.
    across: Callable[[Column, WindowSpec], Column]
    # Combines `within` and `across` into the final result.
    combine: Callable[[Column, Column], Column]


def _sum_scan(value: ColumnOrName, frame: tuple[int, int]) -> Scan:
    return Scan(
        lambda window: zeroifnull(F.sum(value).over(window.rowsBetween(*frame))),
        lambda _: F.sum(value),
        lambda slice_sum, window: F.sum(slice_sum).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Compute the cumulative sum, including the current row."""
    return _sum_scan(value, _CUMULATIVE_FRAME)


def exclusive_running_sum(value: ColumnOrName) -> Scan:
    """Compute the sum of all preceding rows, or 0 for the first row."""
    return _sum_scan(value, _PRECEDING_FRAME)


def row_number() -> Scan:
    """Number the rows in each group, starting at 1."""
    return running_sum(lit(1))


def group_aggregate(
    agg_func: Callable[[ColumnOrName], Column], value: ColumnOrName
) -> Scan:
    """Aggregate `value` over the entire group. `agg_func` must be `F.sum`, `F.min` or `F.max`."""
    return Scan(
        lambda window: agg_func(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        lambda _: agg_func(value),
        lambda slice_agg, window: agg_func(slice_agg).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda local_agg, group_agg: coalesce(group_agg, local_agg),
    )


def last_non_null(value: ColumnOrName) -> Scan:
    """Forward-fill `value` with the last non-null value up to and including the current row."""
    return Scan(
        lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        lambda sort_key: max_by(value, when(as_column(value).isNotNull(), sort_key)),
        lambda last_value, window: last(last_value, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        coalesce,
    )


def _adjacent_row_scan(
    columns: Sequence[str],
    shift: Callable[[Column], Column],
    boundary_agg: Callable[..., Column],
) -> Scan:
    row = struct(*columns)
    return Scan(
        lambda window: shift(row).over(window),
        lambda sort_key: boundary_agg(row, sort_key),
        lambda boundary_row, window: shift(boundary_row).over(window),
        coalesce,
    )


def previous_row(*columns: str) -> Scan:
    """Get `columns` from the previous row (lag) as a struct, or null for the first row."""
    return _adjacent_row_scan(columns, lag, max_by)


def next_row(*columns: str) -> Scan:
    """Get `columns` from the next row (lead) as a struct, or null for the last row."""
    return _adjacent_row_scan(columns, lead, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support chained scans and filters. Create instances with `ordered_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice", "_all")

    def where(self, condition: Column | str) -> Self:
        """Filter rows. Subsequent scans see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> Self:
        """Add one column per scan."""
        window = Window.partitionBy(*self._keys, *["_slice"] * self._sliced).orderBy(
            *self._order
        )
        df = self._rows.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )
        if self._sliced:
            # Materialize the summaries so Spark knows whether they are small enough to broadcast.
            carry_df = materialize(self._carried_into_slices(scans))
            df = df.withColumn("_place", struct(*self._keys, "_slice")).join(
                carry_df, "_place", "left"
            )
            combined_cols = {
                name: scan.combine(col(name), col("_carried")[name])
                for name, scan in scans.items()
            }
            df = df.withColumns(combined_cols).drop("_place", "_carried")
        return replace(self, _rows=df)

    def _carried_into_slices(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self._order)
        slices = self._rows.where(isnotnull("_slice")).groupBy(*self._keys, "_slice")
        summaries_df = slices.agg(
            *[scan.summary(sort_key).alias(name) for name, scan in scans.items()]
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry = struct(
            *[
                scan.across(col(name), window).alias(name)
                for name, scan in scans.items()
            ]
        )
        return summaries_df.select(
            struct(*self._keys, "_slice").alias("_place"), carry.alias("_carried")
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: Sequence[str] | None = None,
) -> OrderedGroups:
    """Group rows by `keys` (one global group if empty) and sort them ascending by `order_by`, nulls first.

    `order_by` must be unique within each group. `row_id` is passed to `find_hot_keys` and defaults to `keys`
    plus `order_by`.
    """
    if not keys:
        ranges_df = df.withColumn("_all", lit(0)).repartitionByRange(*order_by)
        return OrderedGroups(
            materialize(_assign_slice_ids(ranges_df)), ["_all"], order_by, True
        )
    [hot] = find_hot_keys(df, [keys], row_id or [*keys, *order_by])
    if hot.slots is None:
        return OrderedGroups(df, keys, order_by, False)
    df = hot.with_tasks(df)
    # An explicit partition count stops AQE from coalescing a hot group of narrow rows back into a few partitions.
    ranges_df = df.where("_tasks > 1").repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order_by
    )
    union_df = _assign_slice_ids(ranges_df).unionByName(
        df.where("_tasks = 1"), allowMissingColumns=True
    )
    return OrderedGroups(materialize(union_df.drop("_tasks")), keys, order_by, True)


def _assign_slice_ids(ranges_df: DataFrame) -> DataFrame:
    """Add the partition ID as `_slice`. Range bounds are resampled on every run, so the result must be materialized."""
    return ranges_df.withColumn("_slice", spark_partition_id())
