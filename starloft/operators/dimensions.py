"""Builders for the dimension and fact tables of a star schema."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct, when

from starloft.functions import ColumnOrName
from starloft.functions.keys import KEY_DIGITS, UNKNOWN_KEY, surrogate_key
from starloft.operators.as_of import History
from starloft.operators.cleaning import deduplicate
from starloft.operators.ordered import (
    next_row,
    ordered_groups,
    previous_row,
    running_sum,
)
from starloft.operators.quality import ForeignKeyTarget, check_foreign_keys
from starloft.operators.skew import HotKeys, find_hot_keys, fits_broadcast, lookup_join
from starloft.session import estimate_task_count
from starloft.sources.scratch import materialize

UNKNOWN = "Unknown"


def build_dimension(
    entity: DataFrame,
    name: str,
    natural_key: Sequence[str],
    parents: Mapping[str, DataFrame] | None = None,
    key_digits: int = KEY_DIGITS,
) -> DataFrame:
    """Denormalize an entity into a dimension with the surrogate key `<name>_key` and one unknown member.

    `parents` maps join keys, in join order, to parent tables that are unique on that key. A null or unmatched
    join key leaves the parent's attributes null. The unknown member's string columns are set to 'Unknown'.
    """
    for join_key, parent_df in (parents or {}).items():
        entity = lookup_join(entity, parent_df, [join_key], natural_key, "left")
    key_col = f"{name}_key"
    members_df = entity.select(
        surrogate_key(name, *natural_key, digits=key_digits).alias(key_col), "*"
    )
    unknown_exprs = [
        f"'{UNKNOWN}' AS {column}"
        for column, dtype in entity.dtypes
        if dtype == "string"
    ]
    unknown_df = entity.sparkSession.sql(
        f"SELECT '{UNKNOWN_KEY}' AS {key_col}"
    ).selectExpr(key_col, *unknown_exprs)
    return members_df.unionByName(unknown_df, allowMissingColumns=True)


def build_scd2_history(
    cdc_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    at: str,
    sequence_col: str,
    deleted_col: str,
) -> DataFrame:
    """Build SCD Type 2 history from a change feed, adding `valid_from`, `valid_to` and `version_no`.

    Each output row is the change that opens a version. Changes with the same key and timestamp are deduplicated
    to the highest `sequence_col`. Changes that don't modify a tracked column are ignored. A delete closes the
    current version and leaves a gap. `valid_to` is exclusive, and null for the current version.
    """
    state = when(~col(deleted_col), struct(*tracked_cols))
    deduped_df = deduplicate(cdc_df, [*keys, at], [sequence_col]).withColumn(
        "_state", state
    )
    transitions = ordered_groups(deduped_df, keys, [at]).scan(
        _before=previous_row("_state")
    )
    transitions = transitions.where("NOT _state <=> _before._state")
    transitions = transitions.scan(
        _after=next_row(at), version_no=running_sum(expr("int(_state IS NOT NULL)"))
    )
    return transitions.rows.where("_state IS NOT NULL").selectExpr(
        *cdc_df.columns,
        f"{at} AS valid_from",
        f"_after.{at} AS valid_to",
        "int(version_no) AS version_no",
    )


class DimensionLookup(NamedTuple):
    """A fact-to-dimension lookup by natural key and, for SCD Type 2, as of the timestamp column `at`.

    `entity` is the name `build_dimension` used to generate surrogate keys from the natural key (plus `valid_from`
    for SCD Type 2). When set, the keys can be recomputed instead of being carried through the fact's shuffles.
    """

    dimension: DataFrame
    key: str
    natural_key: str
    at: str | None = None
    entity: str | None = None


def lookup_keys(
    df: DataFrame,
    row_id: str,
    lookup: DimensionLookup,
    hot: HotKeys | None = None,
    deferred: bool = False,
) -> DataFrame:
    """Add the dimension's surrogate key, or the unknown member's key if unmatched. Never adds or drops rows.

    With `deferred`, the key column holds only a match marker: the member's `valid_from` for SCD Type 2, true for
    other dimensions, or null if unmatched.
    """
    dim_df, key_col, natural_key, at, _ = lookup
    members_df = dim_df.where(isnotnull(natural_key))
    if deferred:
        members_df = members_df.withColumn(
            key_col, col("valid_from") if at else lit(True)
        )
    if at is None:
        joined_df = lookup_join(
            df,
            members_df.select(natural_key, key_col),
            [natural_key],
            [row_id],
            "left",
            hot=hot,
        )
    else:
        history_df = members_df.selectExpr(
            natural_key, key_col, "valid_from", "valid_to", "version_no - 1 AS position"
        )
        joined_df = History(history_df, natural_key).as_of(df, row_id, at, hot)
    return joined_df if deferred else joined_df.fillna({key_col: UNKNOWN_KEY})


def _resolve_deferred_key(lookup: DimensionLookup) -> Column:
    key_cols = [lookup.natural_key, lookup.key] if lookup.at else [lookup.natural_key]
    return when(isnull(lookup.key), UNKNOWN_KEY).otherwise(
        surrogate_key(lookup.entity, *key_cols)
    )


def _unmatched_keys(source: DataFrame, lookup: DimensionLookup) -> DataFrame:
    """Return the source's natural keys missing from the dimension, often broadcastable when the dimension isn't."""
    orphan_df = check_foreign_keys(
        source,
        {lookup.natural_key: ForeignKeyTarget(lookup.dimension, lookup.natural_key)},
    )
    return materialize(orphan_df.select(col("missing_id").alias(lookup.natural_key)))


def _mark_matches_by_exclusion(
    df: DataFrame,
    row_id: str,
    lookup: DimensionLookup,
    unmatched_df: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Add the `deferred` match marker of `lookup_keys` by joining to the unmatched keys instead of the dimension."""
    unmatched_df = unmatched_df.withColumn("_unmatched", lit(True))
    joined_df = lookup_join(
        df, unmatched_df, [lookup.natural_key], [row_id], "left", hot=hot
    )
    is_matched = isnotnull(lookup.natural_key) & isnull("_unmatched")
    return joined_df.withColumn(lookup.key, when(is_matched, True)).drop("_unmatched")


def _range_partitioned_join(
    df: DataFrame,
    row_id: str,
    lookup_df: DataFrame,
    value: str,
    hot: HotKeys,
    num_partitions: int,
) -> DataFrame:
    """Add `value` from `lookup_df`, joining on all its other columns and range-partitioning the result by them.

    A regular join would hash-partition the rows, so clustering them for a write would need a second shuffle.
    """
    if hot.slots is not None:
        df = hot.dealt(df, [row_id])
        lookup_df = hot.copied(lookup_df)
    keys = lookup_df.drop(value).columns
    union_df = df.withColumn("_is_row", lit(True)).unionByName(
        lookup_df, allowMissingColumns=True
    )
    joined_df = union_df.repartitionByRange(num_partitions, *keys).withColumn(
        value, F.max(value).over(Window.partitionBy(*keys))
    )
    return joined_df.where("_is_row").drop("_is_row")


def build_fact(
    source: DataFrame,
    row_id: str,
    lookups: Sequence[DimensionLookup],
    columns: Sequence[ColumnOrName],
    cluster_by: str | None = None,
) -> DataFrame:
    """Build a fact table with `columns` and each dimension's key, one row per source row (identified by `row_id`).

    Hot keys for all lookups are detected in one upfront pass, so the source should ideally be materialized.
    `cluster_by` clusters rows for a partitioned write while they are still narrow, before deferred keys are resolved.

    Large dimensions with `entity` set are probed only with the source's distinct keys and timestamps. SCD Type 2
    matches are joined back during the clustering shuffle, which is usually the only shuffle of the fact rows.
    """
    large_dims = {
        lookup.key for lookup in lookups if not fits_broadcast(lookup.dimension)
    }
    distinct_lookups = {
        lookup.key: lookup
        for lookup in lookups
        if lookup.key in large_dims and lookup.entity
    }
    scd2_lookup = next(
        (lookup for lookup in distinct_lookups.values() if lookup.at and cluster_by),
        None,
    )
    join_keys = {lookup.key: [lookup.natural_key] for lookup in lookups}
    if scd2_lookup:
        join_keys["_moment"] = list(
            dict.fromkeys([cluster_by, scd2_lookup.natural_key, scd2_lookup.at])
        )
    hot = (
        dict(
            zip(
                join_keys,
                find_hot_keys(source, list(join_keys.values()), [row_id]),
                strict=True,
            )
        )
        if large_dims
        else {}
    )

    df = source
    for lookup in lookups:
        if lookup.key in distinct_lookups and not lookup.at:
            df = _mark_matches_by_exclusion(
                df, row_id, lookup, _unmatched_keys(source, lookup), hot[lookup.key]
            )
        elif lookup is not scd2_lookup:
            df = lookup_keys(
                df, row_id, lookup, hot.get(lookup.key), deferred=bool(lookup.entity)
            )
    if scd2_lookup:
        probe_df = source.select(join_keys["_moment"]).distinct()
        versions_df = lookup_keys(
            probe_df, scd2_lookup.at, scd2_lookup, hot[scd2_lookup.key], deferred=True
        )
        num_partitions = estimate_task_count(source.sparkSession, source.count())
        df = _range_partitioned_join(
            df, row_id, versions_df, scd2_lookup.key, hot["_moment"], num_partitions
        )
    elif cluster_by:
        df = df.hint("rebalance", cluster_by)
    df = df.withColumns(
        {
            lookup.key: _resolve_deferred_key(lookup)
            for lookup in lookups
            if lookup.entity
        }
    )
    return df.select(*columns, *[lookup.key for lookup in lookups])
