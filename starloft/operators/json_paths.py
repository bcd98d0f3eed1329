"""Profiling of paths and value types in arbitrarily nested JSON documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    struct,
    transform,
    when,
)

from starloft.functions.variants import variant_to_array, variant_to_map, scalar_type
from starloft.sources.scratch import materialize, materialize_with_aggregate

# Nesting levels expanded per pass, without a shuffle. Deeper documents need additional passes.
LEVELS_PER_PASS = 6


def count_paths(df: DataFrame, variant_col: str) -> DataFrame:
    """Return the `value_count` per document, `json_path` and `json_type`, excluding the root value.

    `variant_col` holds the document, and the remaining columns identify it. Paths use dot notation for object
    keys and [] for array elements.
    """
    id_cols = [name for name in df.columns if name != variant_col]
    group_cols = [*id_cols, "json_path", "json_type"]
    pending_df = df.selectExpr(
        *id_cols, "string(NULL) AS json_path", f"{variant_col} AS value"
    )
    count_dfs = []
    while True:
        nodes_df = pending_df.withColumn("json_type", lit(None).cast("string"))
        for _ in range(LEVELS_PER_PASS):
            nodes_df = _expand_level(nodes_df, id_cols)
        counts_df = nodes_df.groupBy(group_cols).agg(count("*").alias("value_count"))
        counts_df, num_unexpanded = materialize_with_aggregate(
            counts_df, count_if(isnull("json_type"))
        )
        count_dfs.append(counts_df.dropna(subset=["json_path", "json_type"]))
        if not num_unexpanded:
            break
        pending_df = materialize(nodes_df.where("json_type IS NULL").drop("json_type"))
    if len(count_dfs) == 1:
        return count_dfs[0]
    # Re-aggregate across passes: keys containing dots can produce the same path at different depths.
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy(group_cols)
        .agg(F.sum("value_count").alias("value_count"))
    )


def _build_node(
    path: Column, json_type: Column | None = None, value: Column | None = None
) -> Column:
    return struct(
        path.alias("json_path"),
        lit(json_type).cast("string").alias("json_type"),
        lit(value).cast("variant").alias("value"),
    )


def _expand_level(nodes_df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Resolve the type of each unexpanded node and add a row per child. Other nodes pass through unchanged."""
    path = col("json_path")
    json_type = (
        when(isnull("value"), col("json_type"))
        .when(isnotnull("members"), "object")
        .when(isnotnull("elements"), "array")
        .otherwise(scalar_type("value"))
    )
    children = coalesce(
        transform(
            map_entries("members"),
            lambda m: _build_node(concat_ws(".", path, m.key), value=m.value),
        ),
        transform(
            "elements",
            lambda element: _build_node(concat(path, lit("[]")), value=element),
        ),
        array(),
    )
    parsed_df = nodes_df.withColumns(
        {"members": variant_to_map("value"), "elements": variant_to_array("value")}
    )
    return parsed_df.select(
        *id_cols, inline(array_append(children, _build_node(path, json_type)))
    )
