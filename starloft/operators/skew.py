"""Hot key detection and skew-resistant joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import isqrt
from operator import and_
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from starloft.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
    estimate_task_count,
)
from starloft.sources.scratch import materialize_with_aggregate

HOT_KEY_ROWS_CONF = "spark.starloft.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

_SAMPLE_ROWS_PER_HOT_KEY = 250
# Hot keys are hashed into this many slots, which bounds the size of the hot key table.
# A regular key that collides with a hot key is also salted, which is harmless.
_NUM_SLOTS = 1 << 20


def rows_per_task(spark: SparkSession) -> int:
    """How many rows of one key a task should take: the setting `spark.starloft.hotKeyRows`."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


class HotKeys(NamedTuple):
    """Keys with too many rows for a single task. `slots` is None if there are no hot keys."""

    slot: Column
    slots: DataFrame | None

    def with_tasks(self, rows: DataFrame) -> DataFrame:
        """Add `_tasks`, the number of tasks that the row's key needs."""
        joined_df = rows.withColumn("_slot", self.slot).join(
            broadcast(self.slots), "_slot", "left"
        )
        return joined_df.drop("_slot").fillna({"_tasks": 1})

    def dealt(self, rows: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add `_salt`, derived from a hash of `row_id`, to distribute each hot key's rows across tasks."""
        return (
            self.with_tasks(rows)
            .withColumn("_salt", pmod(F.hash(*row_id), "_tasks"))
            .drop("_tasks")
        )

    def copied(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per `_salt` value that `dealt` can assign to its key."""
        return (
            self.with_tasks(table)
            .withColumn("_salt", expr("explode(sequence(0, _tasks - 1))"))
            .drop("_tasks")
        )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[Sequence[str]], row_id: Sequence[str]
) -> list[HotKeys]:
    """Detect hot values for several single-column or composite keys in one pass.

    Row counts are estimated from a sample selected by hashing `row_id`. The estimates affect only how work is
    partitioned, never the results.
    """
    spark = rows.sparkSession
    limit = rows_per_task(spark)
    stride = max(1, limit // _SAMPLE_ROWS_PER_HOT_KEY)
    # Cast so that a key hashes identically in tables that store it as a wider or narrower type.
    hashes = [
        xxhash64(*[col(name).try_cast(rows.schema[name].dataType) for name in key])
        for key in keys
    ]
    sample_df = rows.where(xxhash64(*row_id) % stride == 0).select(
        posexplode(array(*hashes)).alias("key", "hash")
    )
    hot_keys_df = (
        sample_df.groupBy("key", "hash").count().where(col("count") * stride > limit)
    )
    task_count = expr(
        f"int(least(max(count) * {stride} DIV {limit} + 1, {get_shuffle_partitions(spark)})) AS _tasks"
    )
    hot_slots = (
        hot_keys_df.groupBy("key", pmod("hash", lit(_NUM_SLOTS)).alias("_slot"))
        .agg(task_count)
        .toArrow()
    )
    slot_tables = [
        hot_slots.filter(pc.field("key") == index).drop_columns("key")
        for index in range(len(keys))
    ]
    return [
        HotKeys(
            pmod(key_hash, lit(_NUM_SLOTS)),
            spark.createDataFrame(table) if len(table) else None,
        )
        for key_hash, table in zip(hashes, slot_tables, strict=True)
    ]


def try_range_partition(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Range-partition by `keys` so each partition fits in task memory; return None if sampling finds a hot key."""
    spark = rows.sparkSession
    limit = rows_per_task(spark)
    stride = max(1, limit // _SAMPLE_ROWS_PER_HOT_KEY)
    counts_df = rows.select(*keys).sample(1 / stride, seed=0).groupBy(*keys).count()
    total_rows, max_key_rows = (
        stride * (count or 0)
        for count in counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    return (
        None
        if max_key_rows > limit
        else rows.repartitionByRange(estimate_task_count(spark, total_rows), *keys)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    A small table is broadcast. Otherwise hot keys are salted by `row_id`, and the matching lookup rows are
    replicated for each salt. Spark's built-in skew join optimization isn't enough, because it doesn't apply
    when the table is an aggregate or the result is grouped by the join key.

    `how` may be any inner or left join type. `where` is an additional join condition. Passing `hot` skips the
    hot key detection pass; it may have been computed on a subset of the join keys.
    """
    join_keys = list(keys)
    if fits_broadcast(table):
        table = broadcast(table)
    elif (hot := hot or find_hot_keys(rows, [keys], row_id)[0]).slots is not None:
        rows = hot.dealt(rows, row_id)
        table = hot.copied(table)
        join_keys.append("_salt")
    if where is None:
        return rows.join(table, join_keys, how).drop("_salt")
    right_aliases = {key: f"_their_{key}" for key in join_keys}
    condition = reduce(
        and_, [col(key) == col(right_aliases[key]) for key in join_keys], where
    )
    return rows.join(table.withColumnsRenamed(right_aliases), condition, how).drop(
        "_salt", *right_aliases.values()
    )


def lookup_join_all(
    rows: DataFrame, tables: Mapping[str, DataFrame], row_id: Sequence[str], how: str
) -> DataFrame:
    """Apply `lookup_join` for each key column and its table. Hot keys are detected once, before any join."""
    hot_keys = [None] * len(tables)
    if not all(map(fits_broadcast, tables.values())):
        hot_keys = find_hot_keys(rows, [[key] for key in tables], row_id)
    for (key, table), hot in zip(tables.items(), hot_keys, strict=True):
        rows = lookup_join(rows, table, [key], row_id, how, hot=hot)
    return rows


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on both sides.

    A key's output can explode even when its input is too small for Spark to detect skew. Its row pairs are split
    into tiles of about `rows_per_task`, each with its own join key. Both sides are scanned more than once.
    """
    limit = rows_per_task(left.sparkSession)
    keys_df = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false AS _left")
    )
    counts_df = keys_df.groupBy(*keys).agg(
        expr("count_if(_left) AS _rows"), expr("count_if(NOT _left) AS _columns")
    )
    salt_count_exprs = [
        f"int(ceil({name} / {isqrt(limit)})) AS {name}"
        for name in ("_rows", "_columns")
    ]
    hot_keys_df = counts_df.where(f"double(_rows) * _columns > {limit}").selectExpr(
        *keys, *salt_count_exprs
    )
    hot_keys_df, num_hot_keys = materialize_with_aggregate(hot_keys_df, F.count("*"))
    if not num_hot_keys:
        return left.join(right, list(keys))

    def assign_tiles(
        rows: DataFrame, row_id: Sequence[str], salt_col: str, replica_col: str
    ) -> DataFrame:
        joined_df = lookup_join(rows, hot_keys_df, keys, row_id, "left").fillna(
            {salt_col: 1, replica_col: 1}
        )
        salted_df = joined_df.withColumn(salt_col, pmod(F.hash(*row_id), salt_col))
        return salted_df.withColumn(
            replica_col, expr(f"explode(sequence(0, {replica_col} - 1))")
        )

    left = assign_tiles(left, left_id, "_rows", "_columns")
    right = assign_tiles(right, right_id, "_columns", "_rows")
    return (
        left.hint("merge")
        .join(right, [*keys, "_rows", "_columns"])
        .drop("_rows", "_columns")
    )
