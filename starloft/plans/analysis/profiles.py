"""Exact profiles and distributions of the sales export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year, zeroifnull

from starloft.functions.dates import days_between
from starloft.functions.money import to_money
from starloft.operators.metrics import compute_metrics
from starloft.operators.profiling import histogram, profile_columns, value_distribution
from starloft.operators.statistics import correlations, describe_numeric
from starloft.plans.sales import current_lines, metrics
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize

CATEGORY_COLUMNS = ("segment", "channel", "payment", "status", "brand")


def profile_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, range and most frequent value of each column in the raw export."""
    return profile_columns(read_input(spark, data_dir, "sales_flat")).drop(
        "column_no", "data_type"
    )


def describe_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for quantity, price and discount per channel."""
    return describe_numeric(
        current_lines(spark, data_dir),
        ["quantity", "unit_price", "discount"],
        by=["channel"],
    )


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical value's share of lines per year, and its prior-year share if that year has lines."""
    lines_df = (
        current_lines(spark, data_dir)
        .withColumn("order_year", year("ordered_at"))
        .dropna(subset="order_year")
    )
    counts_df = materialize(
        value_distribution(lines_df, CATEGORY_COLUMNS, by=["order_year"])
    )
    single_column_counts_df = counts_df.where(col("column_name") == CATEGORY_COLUMNS[0])
    stack_years_expr = "stack(2, order_year, row_count, NULL, order_year + 1, NULL, row_count) AS (order_year, now, before)"
    by_year = single_column_counts_df.selectExpr(stack_years_expr).groupBy("order_year")
    totals_df = materialize(
        by_year.agg(F.sum("now").alias("lines"), F.sum("before").alias("lines_before"))
    )
    prior_year_window = (
        Window.partitionBy("column_name", "column_value")
        .orderBy("order_year")
        .rangeBetween(-1, -1)
    )
    return counts_df.join(totals_df, "order_year").select(
        "column_name",
        "column_value",
        "order_year",
        col("row_count").alias("line_count"),
        (col("row_count") / col("lines")).alias("share"),
        (
            zeroifnull(F.sum("row_count").over(prior_year_window)) / col("lines_before")
        ).alias("previous_share"),
    )


def order_value_histogram(
    spark: SparkSession, data_dir: str, bin_width: int = 50, bins: int = 20
) -> DataFrame:
    """Return order count and revenue in equal-width order value bins from 0, plus underflow and overflow bins."""
    orders_df = compute_metrics(
        current_lines(spark, data_dir), metrics("revenue"), by=["order_id"]
    )
    return histogram(orders_df, "revenue", 0, bin_width, bins).select(
        "bin_no",
        to_money("lower_bound").alias("lower_bound"),
        to_money("upper_bound").alias("upper_bound"),
        col("row_count").alias("order_count"),
        to_money("total").alias("revenue"),
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between quantity, price, discount, shipping delay and returns."""
    measures_df = current_lines(spark, data_dir).select(
        "discount",
        "quantity",
        col("returned").cast("int"),
        days_between("ordered_at", "ship_date").alias("ship_days"),
        "unit_price",
    )
    return correlations(measures_df, measures_df.columns).withColumnRenamed(
        "row_count", "line_count"
    )
