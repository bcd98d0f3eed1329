"""Exact column profiles and value distributions."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    expr,
    isnotnull,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from starloft.operators.skew import find_hot_keys, rows_per_task
from starloft.session import estimate_task_count
from starloft.sources.literals import create_literal_df


class ValueSlots:
    """Long-format layout for mixed-type values: one slot column per data type, with the unused slots set to null.

    This preserves each type's equality and ordering semantics, which casting to string would lose.
    """

    def __init__(self, schema: StructType):
        self._schema = schema
        data_types = dict.fromkeys(field.dataType for field in schema)
        self._kinds = {f"slot_{index}": dtype for index, dtype in enumerate(data_types)}
        self.names = list(self._kinds)

    def slot_of(self, column: str) -> str:
        return next(
            slot
            for slot, dtype in self._kinds.items()
            if dtype == self._schema[column].dataType
        )

    def holding(self, column: str) -> str:
        """Return a SQL select list with the column in its type's slot and null in all other slots."""
        column_type = self._schema[column].dataType
        return ", ".join(
            (
                f"`{column}` AS {slot}"
                if dtype == column_type
                else f"CAST(NULL AS {dtype.simpleString()}) AS {slot}"
            )
            for slot, dtype in self._kinds.items()
        )

    def is_filled(self) -> Column:
        return expr(" OR ".join(f"{slot} IS NOT NULL" for slot in self.names))

    def shown(self, struct: str) -> Column:
        """Format the value in a struct of slots as a string, truncating timestamps to seconds."""
        string_exprs = [
            (
                f"substring_index(string({struct}.{slot}), '.', 1)"
                if isinstance(dtype, TimestampNTZType | TimestampType)
                else f"string({struct}.{slot})"
            )
            for slot, dtype in self._kinds.items()
        ]
        return expr(f"coalesce({', '.join(string_exprs)})")


def list_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its `column_name`, 1-based `column_no` and `data_type`."""
    columns = [
        (name, column_no, dtype) for column_no, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return create_literal_df(
        df.sparkSession, columns, "column_name string, column_no int, data_type string"
    )


def _value_counts(df: DataFrame, slots: Sequence[str]) -> DataFrame:
    """Return the `count` of each value per `column_no`, with the value stored in its column's slot.

    Each task pre-aggregates one column of one input split before the shuffle. Only the non-hot values of
    high-cardinality columns are repartitioned first, with an explicit partition count: they compress so well that
    Spark would otherwise assign too many to one task.
    """
    spark = df.sparkSession
    row_count = df.count()
    limit = rows_per_task(spark)
    hot_keys_by_column = {}
    df = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    if row_count > limit:
        distinct_counts = df.agg(*map(approx_count_distinct, df.columns)).first()
        if high_cardinality := [
            name
            for name, count in zip(df.columns, distinct_counts, strict=True)
            if count > limit
        ]:
            indexed_df = df.withColumn("row_no", monotonically_increasing_id())
            hot_keys_by_column = dict(
                zip(
                    high_cardinality,
                    find_hot_keys(
                        indexed_df, [[name] for name in high_cardinality], ["row_no"]
                    ),
                    strict=True,
                )
            )

    count_dfs = []
    frequent_by_slot = defaultdict(list)
    for column_no, (name, slot) in enumerate(zip(df.columns, slots, strict=True), 1):
        projection = (f"{column_no} AS column_no", f"{name} AS {slot}")
        hot_keys = hot_keys_by_column.get(name)
        if hot_keys is None:
            frequent_by_slot[slot].append(df.selectExpr(*projection))
            continue
        non_hot_df = df
        if hot_keys.slots is not None:
            frequent_by_slot[slot].append(
                hot_keys.with_tasks(df).where("_tasks > 1").selectExpr(*projection)
            )
            non_hot_df = hot_keys.with_tasks(df).where("_tasks = 1")
        repartitioned_df = non_hot_df.repartition(
            estimate_task_count(spark, row_count), name
        )
        count_dfs.append(
            repartitioned_df.groupBy(name).count().selectExpr(*projection, "count")
        )
    count_dfs += [
        reduce(DataFrame.union, dfs).groupBy("column_no", slot).count()
        for slot, dfs in frequent_by_slot.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `list_columns` with exact statistics. Each column is scanned separately, so prefer a materialized input.

    The statistics are `row_count`, `null_count`, `distinct_count`, `min_value`, `max_value`, and the most frequent
    value (the smallest on ties) as `top_value` with its `top_count`. Neither skewed values nor high-cardinality
    columns overload a single task.
    """
    slots = ValueSlots(df.schema)
    counts_df = _value_counts(df, list(map(slots.slot_of, df.columns)))
    is_not_null = slots.is_filled()
    stats_df = counts_df.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(~is_not_null, col("count"))).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, col("count"))).alias("top_count"),
        F.struct(*[F.min(slot).alias(slot) for slot in slots.names]).alias("min_value"),
        F.struct(*[F.max(slot).alias(slot) for slot in slots.names]).alias("max_value"),
        F.min(when(is_not_null, F.struct(-col("count"), *slots.names))).alias(
            "top_value"
        ),
    )
    profile_df = list_columns(df).join(stats_df, "column_no", "left")
    return profile_df.select(
        "column_name",
        "column_no",
        "data_type",
        *[
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        *[
            slots.shown(name).alias(name)
            for name in ("min_value", "max_value", "top_value")
        ],
        zeroifnull("top_count").alias("top_count"),
    )


def value_distribution(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` of each `column_value`, including null, per `column_name` and group."""
    unpivoted_df = df.unpivot(list(by), list(columns), "column_name", "column_value")
    return unpivoted_df.groupBy("column_name", "column_value", *by).agg(
        F.count("*").alias("row_count")
    )


def histogram(
    df: DataFrame, value_col: str, start: int, width: int, bins: int
) -> DataFrame:
    """Return the `row_count` and `total` of non-null values in equal-width bins, including empty bins.

    `lower_bound` is inclusive and `upper_bound` is exclusive. `bin_no` 0 is the underflow bin and
    `bins` + 1 is the overflow bin; their unbounded side is null.
    """
    bin_expr = f"int(least(greatest(floor(({value_col} - {start}) / {width}) + 1, 0), {bins + 1})) AS bin_no"
    binned_df = df.where(isnotnull(value_col)).selectExpr(bin_expr, value_col)
    all_bins_df = df.sparkSession.range(0, bins + 2, numPartitions=1).selectExpr(
        "int(id) AS bin_no"
    )
    by_bin = binned_df.unionByName(all_bins_df, allowMissingColumns=True).groupBy(
        "bin_no"
    )
    return by_bin.agg(
        expr(f"if(bin_no > 0, {start} + {width} * (bin_no - 1), NULL) AS lower_bound"),
        expr(f"if(bin_no <= {bins}, {start} + {width} * bin_no, NULL) AS upper_bound"),
        F.count(value_col).alias("row_count"),
        zeroifnull(F.sum(value_col)).alias("total"),
    )
