"""Named metrics and their dashboard aggregations: marts, rollups, trends, rankings and crosstabs.

A metric is a Spark SQL aggregate expression. It is always computed from its group's underlying rows, so distinct
counts and ratios are correct at every level.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, expr, grouping, lag, struct, when

from starloft.functions import ColumnOrName
from starloft.functions.money import safe_divide
from starloft.operators.calendar import fill_gaps
from starloft.operators.ordered import (
    last_non_null,
    ordered_groups,
    previous_row,
    row_number,
)
from starloft.operators.skew import lookup_join_all
from starloft.sources.scratch import materialize

Metrics = Mapping[str, str]


def metric_columns(metrics: Metrics) -> list[Column]:
    """Convert metric definitions to aliased columns for `agg`."""
    return [expr(f"{definition} AS {name}") for name, definition in metrics.items()]


def compute_metrics(
    df: DataFrame, metrics: Metrics, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute one row of metrics per group. Null keys form their own groups."""
    return df.groupBy(*by).agg(*metric_columns(metrics))


def build_mart(
    fact_df: DataFrame,
    row_id: str,
    dimensions: Mapping[str, DataFrame],
    grain: Sequence[ColumnOrName],
    metrics: Metrics,
    condition: Column | str = "true",
) -> DataFrame:
    """Join a fact table to its dimensions, filter it and aggregate to `grain`.

    `dimensions` maps the fact's foreign keys to the dimensions needed by the grain and filter. Rows with
    unmatched keys are still included, with null dimension attributes.
    """
    return compute_metrics(
        lookup_join_all(fact_df, dimensions, [row_id], "left").where(condition),
        metrics,
        grain,
    )


def metric_rollup(
    df: DataFrame,
    levels: Sequence[str],
    breakdown_col: str,
    metrics: Metrics,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute subtotals at each hierarchy level, both per `breakdown_col` value and overall, always grouped by `by`.

    Rolled-up columns are null. Use `depth` (the number of grouped levels) and `all_values` to distinguish them from
    nulls in the data. The input is replicated for every grouping set, so pre-aggregate it where possible.
    """
    prefixes = [[*by, *levels[:depth]] for depth in range(len(levels) + 1)]
    grouping_sets = [
        prefix + extra for prefix in prefixes for extra in ([], [breakdown_col])
    ]
    depth = expr(
        f"{len(levels)} - " + " - ".join(f"grouping({level})" for level in levels)
    )
    indicators = depth.alias("depth"), (grouping(breakdown_col) == 1).alias(
        "all_values"
    )
    return df.groupingSets(grouping_sets, *by, *levels, breakdown_col).agg(
        *indicators, *metric_columns(metrics)
    )


def distinct_rollup(
    df: DataFrame,
    levels: Sequence[str],
    breakdown_col: str,
    counts: Mapping[str, str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute a `metric_rollup` of exact distinct counts and sums without replicating the input per subtotal.

    `counts` maps each output name to the column whose distinct non-null values it counts. Each value's finest-grain
    groups are sorted, and the value is counted only in the first group of each subtotal, making the counts additive.
    A task sees only one row per value and group, regardless of how often the value occurs.
    """
    grain = [*levels, breakdown_col]
    count_cols = list(counts.values())
    sum_exprs = [
        when(grouping(count_cols[0]) == 0, F.sum(name)).alias(name) for name in sum_cols
    ]
    distinct_df = df.groupingSets(
        [[*grain, col] for col in count_cols], *grain, *count_cols
    ).agg(count("*"), *sum_exprs)
    distinct_df = distinct_df.withColumn(
        "_new_over_all", _first_distinct_depth(count_cols, levels)
    )
    distinct_df = distinct_df.withColumn(
        "_new_per_value", _first_distinct_depth([*count_cols, breakdown_col], levels)
    )

    depths = range(len(levels) + 1)
    partials = {
        f"{name}{depth_col}_{depth}": f"count({col}) FILTER (WHERE {depth_col} <= {depth})"
        for name, col in counts.items()
        for depth_col in ("_new_over_all", "_new_per_value")
        for depth in depths
    }
    base_df = compute_metrics(
        distinct_df, partials | {name: f"sum({name})" for name in sum_cols}, grain
    )
    rollup_df = metric_rollup(
        base_df,
        levels,
        breakdown_col,
        {name: f"sum({name})" for name in [*partials, *sum_cols]},
    )

    def select_count(name: str) -> Column:
        by_depth = [
            expr(f"if(all_values, {name}_new_over_all_{n}, {name}_new_per_value_{n})")
            for n in depths
        ]
        return array(*by_depth)[F.col("depth")].alias(name)

    return rollup_df.select(
        "depth", "all_values", *grain, *map(select_count, counts), *sum_cols
    )


def _first_distinct_depth(group_cols: Sequence[str], levels: Sequence[str]) -> Column:
    """Return the fewest leading levels that distinguish a row from all earlier rows in its group; null if none do."""
    window = Window.partitionBy(*group_cols).orderBy(*levels)
    depth_expr = when(F.row_number().over(window) == 1, 0)
    for depth, level in enumerate(levels, 1):
        depth_expr = depth_expr.when(
            ~lag(level).over(window).eqNullSafe(F.col(level)), depth
        )
    return depth_expr


def metric_trend(
    daily_df: DataFrame,
    by: Sequence[str],
    date_col: str,
    metric: str,
    average_days: int,
) -> DataFrame:
    """Fill gaps in a daily metric and add its day-over-day `change`, `running_total` and `moving_average`."""
    window = Window.partitionBy(*by).orderBy(date_col)
    rolling_window = window.rowsBetween(1 - average_days, Window.currentRow)
    return fill_gaps(daily_df, by, date_col).withColumns(
        {
            "change": F.col(metric) - lag(metric).over(window),
            "running_total": F.sum(metric).over(window),
            "moving_average": safe_divide(
                F.sum(metric).over(rolling_window), count(metric).over(rolling_window)
            ),
        }
    )


def metric_ranking(
    df: DataFrame, by: Sequence[str], member_col: str, metric: str, top: int
) -> DataFrame:
    """Return each group's `top` members by an additive metric, with `rank_no` and their `share` of the group total.

    Ties are broken by ascending `member_col`. Each task emits only its local top rows, so no group is fully sorted.
    """
    df = materialize(df).withColumn("_group", struct(*by))
    window = Window.partitionBy("_group").orderBy(desc(metric), member_col)
    top_df = df.withColumn("rank_no", F.row_number().over(window)).where(
        F.col("rank_no") <= top
    )
    totals_df = df.groupBy("_group").agg(F.sum(metric).alias("_whole"))
    return (
        top_df.join(totals_df, "_group")
        .withColumn("share", safe_divide(metric, "_whole"))
        .drop("_group", "_whole")
    )


def rank_members(
    df: DataFrame, by: Sequence[str], member_col: str, metric: str
) -> DataFrame:
    """Add each member's `rank_no` within its group by descending metric. Ties share a rank, as in SQL `RANK`."""
    groups = ordered_groups(
        materialize(df).withColumn("_lack", -F.col(metric)), by, ["_lack", member_col]
    )
    groups = groups.scan(_place_no=row_number(), _better=previous_row(metric))
    rank_start = expr(f"if({metric} <=> _better.{metric}, NULL, _place_no)")
    return groups.scan(rank_no=last_non_null(rank_start)).rows.drop(
        "_lack", "_place_no", "_better"
    )


def metric_crosstab(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    pivot_col: str,
    values: Sequence[str],
    other_label: str,
    metric: str,
) -> DataFrame:
    """Pivot the metric into one column per listed value, plus `other_label` for the rest. Empty cells are null."""
    label = when(F.col(pivot_col).isin(*values), F.col(pivot_col)).otherwise(
        other_label
    )
    return (
        df.withColumn("_heading", label)
        .groupBy(*by)
        .pivot("_heading", [*values, other_label])
        .agg(expr(metric))
    )
