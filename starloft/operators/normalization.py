"""Functional dependency profiling and normalization of flat tables."""

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit, max_by, when

from starloft.functions.text import true_condition_names
from starloft.operators.profiling import ValueSlots
from starloft.operators.skew import find_hot_keys
from starloft.session import estimate_task_count
from starloft.sources.inputs import hash_source_position
from starloft.sources.scratch import materialize_with_aggregate

# Number of counted values that use roughly as much memory as one wide row.
_VALUES_PER_WIDE_ROW = 4


class Entity(NamedTuple):
    """A key in a flat table and the attributes expected to be functionally dependent on it alone."""

    key: str
    attributes: Sequence[str]


def extract_entity(df: DataFrame, entity: Entity, order_by: Sequence[str]) -> DataFrame:
    """Return one row per non-null key, with each attribute's latest non-null value by `order_by`.

    `disputed` lists the attributes that have conflicting values for the key.
    """
    sort_key = F.struct(*order_by)
    latest_values = [
        max_by(name, when(isnotnull(name), sort_key)).alias(name)
        for name in entity.attributes
    ]
    conflicts = true_condition_names(
        {name: expr(f"min({name}) != max({name})") for name in entity.attributes}
    )
    return (
        df.where(isnotnull(entity.key))
        .groupBy(entity.key)
        .agg(*latest_values, conflicts.alias("disputed"))
    )


def profile_dependencies(
    df: DataFrame, dependencies: Sequence[tuple[str, str]], count_null: bool
) -> DataFrame:
    """Profile the dependent values for each (determinant, dependent) column pair and determinant `key_value`.

    `variant_count` is the key's number of distinct dependent values, `row_count` its number of rows, and
    `majority_rows` the count of its most frequent value. The dependency holds if no `variant_count` exceeds 1.
    With `count_null`, a null dependent is a distinct value; otherwise those rows are ignored, as null keys are.
    The input is evaluated once, and all determinants must have the same type.

    One shuffle per determinant co-locates each key's rows in partitions of bounded size, where all its dependents
    are counted. Hot keys are instead pre-aggregated before the shuffle, one column pair at a time.
    """
    input_df, row_count = materialize_with_aggregate(
        df.select(*dict.fromkeys(chain(*dependencies))), count("*")
    )
    slots = ValueSlots(input_df.schema)
    determinants = list(dict.fromkeys(key for key, _ in dependencies))
    hot_keys = find_hot_keys(
        input_df.select("*", hash_source_position()),
        [[key] for key in determinants],
        ["source_row"],
    )

    def compute_stats(unpivoted_df: DataFrame) -> DataFrame:
        by_value = unpivoted_df.where(lit(count_null) | slots.is_filled()).groupBy(
            "pair_no", "key_value", *slots.names
        )
        by_key = by_value.count().groupBy("pair_no", "key_value")
        agg_exprs = (
            "count(1) AS variant_count",
            "sum(count) AS row_count",
            "max(count) AS majority_rows",
        )
        return by_key.agg(*map(expr, agg_exprs))

    stats_dfs, hot_dfs = [], []
    for key, hot in zip(determinants, hot_keys, strict=True):
        dependents = [
            (i, col)
            for i, (determinant, col) in enumerate(dependencies)
            if determinant == key
        ]
        structs = [
            f"struct({i} AS pair_no, {slots.holding(col)})" for i, col in dependents
        ]
        keyed_df = input_df.where(isnotnull(key))
        if hot.slots is not None:
            hot_df, keyed_df = (
                hot.with_tasks(keyed_df).where(condition)
                for condition in ("_tasks > 1", "_tasks = 1")
            )
            hot_dfs += [
                hot_df.selectExpr(f"{key} AS key_value", f"inline(array({struct}))")
                for struct in structs
            ]
        partitioned_df = keyed_df.repartition(
            estimate_task_count(
                df.sparkSession, row_count * len(dependents) // _VALUES_PER_WIDE_ROW
            ),
            key,
        )
        stats_dfs.append(
            compute_stats(
                partitioned_df.selectExpr(
                    f"{key} AS key_value", f"inline(array({', '.join(structs)}))"
                )
            )
        )
    if hot_dfs:
        stats_dfs.append(compute_stats(reduce(DataFrame.union, hot_dfs)))
    pairs_sql = ", ".join(
        f"struct('{key}' AS determinant, '{col}' AS dependent)"
        for key, col in dependencies
    )
    result_df = reduce(DataFrame.union, stats_dfs).withColumn(
        "pair", expr(f"array({pairs_sql})[pair_no]")
    )
    return result_df.select("pair.*", *stats_dfs[0].columns[1:])
