"""Exact ranks, quantiles and correlations, computed from value counts rather than from sorted rows."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starloft.operators.ordered import (
    Scan,
    ordered_groups,
    group_aggregate,
    exclusive_running_sum,
)
from starloft.operators.skew import lookup_join
from starloft.sources.literals import create_literal_df
from starloft.sources.scratch import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], weight: str = "1", **extra_scans: Scan
) -> DataFrame:
    """Return a cumulative frequency table with one row per group and distinct `value`.

    `weight` is the value's frequency, `below` is the count of smaller values in the group, and `total` is the
    group's value count. Nulls have zero weight. Unlike Spark's built-in exact percentile, this doesn't hold all
    of a group's distinct values in one task's memory.
    """
    counts_df = df.groupBy(*keys, "value").agg(
        expr(f"sum(if(value IS NULL, 0, {weight})) AS weight")
    )
    sorted_groups = ordered_groups(materialize(counts_df), keys, ["value"])
    return sorted_groups.scan(
        below=exclusive_running_sum("weight"),
        total=group_aggregate(F.sum, "weight"),
        **extra_scans,
    ).rows


def quantile(level: float) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile of a `rank_values` group."""

    def build_value_expr(rounding: str) -> str:
        return f"max(value) FILTER (WHERE {rounding}({level} * (total - 1)) BETWEEN below AND below + weight - 1)"

    fraction = f"CAST({level} * (max(total) - 1) % 1 AS decimal(7,6))"
    return expr(
        f"{build_value_expr('floor')} + ({build_value_expr('ceil')} - {build_value_expr('floor')}) * {fraction}"
    )


def _weighted_group_sum() -> Scan:
    return group_aggregate(F.sum, col("value") * col("weight"))


def describe_numeric(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group and `measure_name`."""
    keys = [*by, "measure_name"]
    unpivoted_df = df.unpivot(list(by), list(measures), "measure_name", "value")
    ranked_df = rank_values(unpivoted_df, keys, value_sum=_weighted_group_sum())
    centered_df = ranked_df.withColumn(
        "deviation", expr("try_divide(double(value * total - value_sum), total)")
    )
    return centered_df.groupBy(*keys).agg(
        F.max("total").alias("value_count"),
        expr("try_divide(double(max(value_sum)), max(total))").alias("mean_value"),
        expr(
            "sqrt(try_divide(sum(weight * deviation * deviation), max(total) - 1))"
        ).alias("std_dev"),
        F.min("value").cast("double").alias("min_value"),
        *[
            quantile(quartile / 4).cast("double").alias(f"q{quartile}")
            for quartile in (1, 2, 3)
        ],
        F.max("value").cast("double").alias("max_value"),
    )


def _correlation(a: str, b: str) -> Column:
    return expr(
        f"try_divide(sum(rows * {a} * {b}), sqrt(sum(rows * {a} * {a}) * sum(rows * {b} * {b})))"
    )


def correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute `pearson` and `spearman` for each pair of measures, over the `row_count` rows where both are non-null.

    Ties get their average rank. Both coefficients are null with fewer than two rows or a constant measure.
    """
    pair_cols = ["measure_a", "measure_b"]
    measure_pairs = list(combinations(sorted(measures), 2))
    pair_structs = ", ".join(
        f"struct('{a}' AS measure_a, '{b}' AS measure_b, nvl2({b}, {a}, NULL) AS a, nvl2({a}, {b}, NULL) AS b)"
        for a, b in measure_pairs
    )
    value_pairs_df = (
        df.groupBy(*measures)
        .count()
        .selectExpr(f"inline(array({pair_structs}))", "count")
    )
    joint_counts_df = materialize(
        value_pairs_df.groupBy(*pair_cols, "a", "b").agg(F.sum("count").alias("rows"))
    )

    unpivoted_df = joint_counts_df.unpivot(
        [*pair_cols, "rows"], ["a", "b"], "side", "value"
    )
    ranked_df = rank_values(
        unpivoted_df,
        [*pair_cols, "side"],
        weight="rows",
        value_sum=_weighted_group_sum(),
    )
    centered_df = materialize(
        ranked_df.where("weight > 0").selectExpr(
            *pair_cols,
            "side",
            "value",
            "double(value * total - value_sum) / total AS deviation",
            "below + (weight - total) / 2 AS rank_deviation",
        )
    )
    for side in "ab":
        columns = (
            f"value AS {side}",
            f"deviation AS deviation_{side}",
            f"rank_deviation AS rank_{side}",
        )
        deviations_df = centered_df.where(col("side") == side).selectExpr(
            *pair_cols, *columns
        )
        joint_counts_df = lookup_join(
            joint_counts_df, deviations_df, [*pair_cols, side], [*pair_cols, "a", "b"]
        )
    correlations_df = joint_counts_df.groupBy(*pair_cols).agg(
        F.sum("rows").alias("row_count"),
        _correlation("deviation_a", "deviation_b").alias("pearson"),
        _correlation("rank_a", "rank_b").alias("spearman"),
    )
    all_pairs_df = create_literal_df(
        df.sparkSession, measure_pairs, "measure_a string, measure_b string"
    )
    return all_pairs_df.join(correlations_df, pair_cols, "left").fillna(
        {"row_count": 0}
    )
