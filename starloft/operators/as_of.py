"""As-of (point-in-time) joins that look up the state valid at a given time.

A range join on key and time compares each of a key's rows with each of its states, which is quadratic for an
account with many purchases and many changes. To avoid this, a long history is indexed hierarchically: consecutive
states are grouped into blocks, those blocks into larger blocks, and so on. Each row descends the index with one
equi-join per level and is compared with only one block of entries at each. The rows, which far outnumber the
states, are never sorted by time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, zeroifnull

from starloft.operators.ordered import next_row, ordered_groups, exclusive_running_sum
from starloft.operators.skew import HotKeys, find_hot_keys, fits_broadcast, lookup_join
from starloft.sources.scratch import materialize, materialize_with_aggregate

STATES_PER_BLOCK = 64
# If no history exceeds this length, scanning each one in full is cheaper than another level of joins.
SHORT_HISTORY_THRESHOLD = 512


class History:
    """The materialized state history of all keys, for point-in-time lookups.

    `states` has the columns `valid_from`, `valid_to` (exclusive; null if open-ended) and `position`, the zero-based
    chronological index of a state within its key. Validity intervals must not overlap but may have gaps. A lookup
    adds all other columns, except the key, to each row.
    """

    def __init__(self, states: DataFrame, key: str, block_size: int | None = None):
        self._key = key
        self._columns = [
            name
            for name in states.columns
            if name not in (key, "valid_from", "valid_to", "position")
        ]
        renames = {"valid_from": "_from", "valid_to": "_to", "position": "_position"}
        self._states, max_position = materialize_with_aggregate(
            states.withColumnsRenamed(renames), F.max("_position")
        )
        self._longest = (max_position or 0) + 1
        self._block_size = block_size or (
            SHORT_HISTORY_THRESHOLD
            if self._longest <= SHORT_HISTORY_THRESHOLD
            else STATES_PER_BLOCK
        )
        self._block = expr(f"_position DIV {self._block_size}")

    @classmethod
    def of_changes(
        cls,
        changes: DataFrame,
        key: str,
        order_by: Sequence[str],
        block_size: int | None = None,
    ) -> "History":
        """Build a history from deduplicated changes, each valid until the next change for its key.

        `order_by` lists the timestamp column first, followed by any tie-breakers.
        """
        deduplicated = changes.dropna(subset=[key, order_by[0]]).distinct()
        ordered = ordered_groups(deduplicated, [key], order_by).scan(
            position=exclusive_running_sum(lit(1)), next=next_row(order_by[0])
        )
        validity = f"{order_by[0]} AS valid_from", f"next.{order_by[0]} AS valid_to"
        return cls(
            ordered.rows.selectExpr(*changes.columns, "position", *validity),
            key,
            block_size,
        )

    def as_of(
        self, df: DataFrame, row_id: str, at: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Join each row to its key's state at the time in column `at`, with nulls if no state was valid.

        Pass `hot_keys` if the hot keys of `df` have already been computed.
        """
        return self._locate(df, row_id, at, hot_keys).select(
            *df.columns, *self._columns
        )

    def as_known(
        self, df: DataFrame, row_id: str, at: str, known_by: str, known_since: str
    ) -> DataFrame:
        """Run a bitemporal `as_of`, using only changes whose `known_since` is at or before the row's `known_by`.

        For most rows the effective change was already known. The remaining rows search backward from it.
        """
        located = materialize(self._locate(df, row_id, at))
        is_late_arriving = expr(f"{known_since} > {known_by}").eqNullSafe(True)
        entries = self._states.selectExpr(
            self._key, "_position", f"{known_since} AS _known"
        )
        repositioned = self._last_known(
            located.where(is_late_arriving).drop(*self._columns),
            row_id,
            known_by,
            entries,
            self._longest,
        )
        resolved = lookup_join(
            repositioned, self._states, [self._key, "_position"], [row_id], "left"
        )
        columns = [*df.columns, *self._columns]
        return (
            located.where(~is_late_arriving)
            .select(columns)
            .union(resolved.select(columns))
        )

    def _locate(
        self, df: DataFrame, row_id: str, at: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        levels, span = [self._states], self._block_size
        while span < self._longest:
            # Unmatched rows default to a key's first block, so it needs no entry and short histories add no overhead.
            after_first_block = levels[-1].where(col("_position") >= self._block_size)
            blocks = after_first_block.groupBy(self._key, self._block.alias("_block"))
            block_ranges = blocks.agg(
                F.min("_from").alias("_from"), max_by("_to", "_position").alias("_to")
            )
            levels.append(
                materialize(block_ranges.withColumnRenamed("_block", "_position"))
            )
            span *= self._block_size

        in_range = expr(f"_from <= {at} AND (_to IS NULL OR {at} < _to)")
        if hot_keys is None and not fits_broadcast(self._states):
            [hot_keys] = find_hot_keys(df, [[self._key]], [row_id])
        df = df.withColumn("_position", lit(0))
        for level in reversed(levels):
            with_block = df.withColumn("_block", zeroifnull("_position")).drop(
                "_position"
            )
            entries = level.withColumn("_block", self._block)
            df = lookup_join(
                with_block,
                entries,
                [self._key, "_block"],
                [row_id],
                "left",
                where=in_range,
                hot=hot_keys,
            )
            df = df.drop("_block", "_from", "_to")
        return df

    def _last_known(
        self,
        df: DataFrame,
        row_id: str,
        known_by: str,
        entries: DataFrame,
        max_entries: int,
    ) -> DataFrame:
        """Move each row's `_position` back to the nearest entry known as of `known_by`, or null if there is none.

        Rows with no match in their own block recursively search the earlier blocks, each represented by its
        earliest `_known` time, and then search within the matching block.
        """
        grouped = entries.groupBy(self._key, self._block.alias("_block"))
        blocks = materialize(
            grouped.agg(expr("collect_list(struct(_known, _position)) AS _entries"))
        )

        def search_current_block(probe_df: DataFrame) -> DataFrame:
            known_sql = f"filter(_entries, e -> e._position <= _position AND e._known <= {known_by})"
            probe_df = probe_df.withColumn("_block", self._block)
            with_entries = lookup_join(
                probe_df, blocks, [self._key, "_block"], [row_id], "left"
            )
            return with_entries.withColumn(
                "_position", expr(f"array_max({known_sql}._position)")
            ).drop("_entries")

        if max_entries <= self._block_size:
            return search_current_block(df).drop("_block")
        first_pass = materialize(search_current_block(df))
        needs_earlier_block = expr("_position IS NULL AND _block > 0")
        unmatched = (
            first_pass.where(needs_earlier_block)
            .withColumn("_position", col("_block") - 1)
            .drop("_block")
        )
        block_entries = blocks.selectExpr(
            self._key, "_block AS _position", "array_min(_entries._known) AS _known"
        )
        block_matches = self._last_known(
            unmatched,
            row_id,
            known_by,
            block_entries,
            -(-max_entries // self._block_size),
        )
        at_block_end = block_matches.withColumn(
            "_position", (col("_position") + 1) * self._block_size - 1
        )
        return (
            first_pass.where(~needs_earlier_block)
            .unionByName(search_current_block(at_block_end))
            .drop("_block")
        )
