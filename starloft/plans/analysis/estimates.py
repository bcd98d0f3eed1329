"""Low-cost approximate statistics using sketches: bounded-size summaries built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloft.functions.dates import month_start, period_start
from starloft.operators.metrics import compute_metrics
from starloft.plans.sales import current_lines, located_lines, metrics
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

CUSTOMER_SKETCHES = "marts.daily_customer_sketches"

PROFILED_COLUMNS = (
    "line_id",
    "order_id",
    "customer_id",
    "product_id",
    "supplier_id",
    "product_name",
    "note",
)
JOIN_KEYS = ("customer_id", "product_id", "supplier_id", "city_id")
PERIOD_TYPES = ("week", "month", "quarter", "year")
PERCENT_LEVELS = (25, 50, 75, 90, 99)

# 2^13 registers take about 4 KB and have a standard error of 1.2%.
_HLL_REGISTER_BITS = 13
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 10_000
# This many counters keep the error in a key's estimated share of rows below 0.1%.
_FREQUENT_ITEM_COUNTERS = 2000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 64


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_REGISTER_BITS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per received month and column."""
    by_month = read_input(spark, data_dir, "sales_flat").groupBy(
        month_start("received_at").alias("received_month")
    )
    profiles = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_estimate"),
        )
        for column in PROFILED_COLUMNS
    ]
    return by_month.agg(array(*profiles).alias("profiles")).select(
        "received_month", inline("profiles")
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a customer HLL sketch per day and region, and return `customers_per_period` from the published table."""
    lines_df = located_lines(spark, data_dir).dropna(
        subset=["customer_id", "ordered_at"]
    )
    daily_sketches_df = lines_df.groupBy("order_date", "region").agg(
        count("*").alias("line_count"),
        _distinct_sketch("customer_id").alias("customers"),
    )
    published_df = Warehouse(spark, warehouse_dir).publish(
        CUSTOMER_SKETCHES, daily_sketches_df, ["sales_flat", "cities"]
    )
    return customers_per_period(published_df)


def customers_per_period(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate each region's distinct customers per week, month, quarter and year without rescanning the sales."""
    starts_df = daily_sketches_df.withColumns(
        {period: period_start("order_date", period) for period in PERIOD_TYPES}
    )
    periods_df = starts_df.unpivot(
        ["region", "line_count", "customers"],
        PERIOD_TYPES,
        "period_type",
        "period_start",
    )
    return periods_df.groupBy("period_type", "period_start", "region").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quartiles and upper percentiles of order value. Each estimate is an actual order's value."""
    order_metrics = metrics("revenue", order_month="min(order_month)")
    orders_df = compute_metrics(
        current_lines(spark, data_dir), order_metrics, by=["order_id"]
    ).dropna(subset="order_month")
    estimates = percentile_approx(
        "revenue", [level / 100 for level in PERCENT_LEVELS], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(PERCENT_LEVELS)), estimates)
    monthly_df = orders_df.groupBy("order_month").agg(
        count("*").alias("order_count"), percentile_map.alias("by_level")
    )
    percentiles_df = monthly_df.select(
        "*", explode("by_level").alias("percent_level", "value_estimate")
    )
    return percentiles_df.select(
        "order_month", "percent_level", "order_count", "value_estimate"
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find heavy hitters that would skew a join: keys estimated to account for at least `min_share` of the raw rows.

    The default finds every key with 1% of the rows and none with under 0.5%, in one scan that shuffles only sketches.
    """
    sales_df = read_input(spark, data_dir, "sales_flat").withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    )
    sketches = [
        expr(f"approx_top_k_accumulate({key}, {_FREQUENT_ITEM_COUNTERS}) AS {key}")
        for key in JOIN_KEYS
    ]
    partial_sketches_df = sales_df.groupBy("merge_group").agg(
        count("*").alias("total_rows"), *sketches
    )
    by_column = partial_sketches_df.unpivot(
        "total_rows", JOIN_KEYS, "column_name", "sketch"
    ).groupBy("column_name")
    merged_df = by_column.agg(
        F.sum("total_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_FREQUENT_ITEM_COUNTERS}) AS sketch"),
    )
    top_k_df = merged_df.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {_FREQUENT_ITEM_COUNTERS}))"
    )
    heavy_hitters_df = top_k_df.where(
        isnotnull("item") & (col("count") >= col("total_rows") * min_share)
    )
    return heavy_hitters_df.selectExpr(
        "column_name", "item AS key_value", "total_rows", "count AS row_estimate"
    )
