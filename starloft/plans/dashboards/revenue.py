"""Revenue views: headline metrics, drill-down, trends and a crosstab."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lag,
    lit,
    when,
    year,
    zeroifnull,
)

from starloft.functions.dates import period_start
from starloft.functions.money import to_money, money_sum, safe_divide
from starloft.operators.calendar import each_month, fill_gaps, global_aggregate
from starloft.operators.metrics import (
    compute_metrics,
    distinct_rollup,
    metric_crosstab,
    metric_rollup,
    metric_trend,
)
from starloft.plans.dashboards.star_views import get_dashboard_lines
from starloft.plans.sales import CHANNELS, SALES_METRICS, metrics
from starloft.sources.scratch import materialize


def dashboard_headline_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    channels: Sequence[str] = ("web", "app"),
    quarter: str = "2024-10-01",
) -> DataFrame:
    """Return headline metrics per country for `channels`, in the quarter containing `quarter` and the prior one."""
    quarter_start = period_start(lit(quarter), "quarter")
    month_range = add_months(quarter_start, -3), add_months(quarter_start, 2)
    lines = get_dashboard_lines(
        spark, data_dir, warehouse_dir, ["country", "channel", "returned"], month_range
    )
    lines = lines.where(col("channel").isin(*channels)).withColumn(
        "chosen", col("order_month") >= quarter_start
    )
    measures = metrics("revenue", "order_count", "avg_order_value", "return_rate")
    by_country = compute_metrics(lines, measures, ["country", "chosen"]).groupBy(
        "country"
    )
    pivoted = by_country.agg(
        *[expr(f"max({name}) FILTER (WHERE chosen) AS {name}") for name in measures],
        *[
            expr(f"max({name}) FILTER (WHERE NOT chosen) AS prior_{name}")
            for name in ("revenue", "order_count")
        ],
    )
    return pivoted.fillna(
        0, ["revenue", "order_count", "prior_revenue", "prior_order_count"]
    )


def geography_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the grand total and subtotals by region, country and city, per channel and across channels."""
    levels = ["region", "country", "city_id"]
    lines = get_dashboard_lines(
        spark, data_dir, warehouse_dir, ["region", "country", "channel"]
    )
    distinct_counts = {"order_count": "order_id", "customer_count": "customer_id"}
    return distinct_rollup(lines, levels, "channel", distinct_counts, ["net"]).select(
        col("depth").alias("geo_depth"),
        col("all_values").alias("all_channels"),
        *levels,
        "channel",
        to_money(col("net")).alias("revenue"),
        *distinct_counts,
        safe_divide("net", "order_count").alias("avg_order_value"),
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return gap-filled daily revenue per region, with the daily change, running total and 7-day moving average."""
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir, ["region"]).dropna(
        subset="ordered_at"
    )
    daily = compute_metrics(lines, metrics("revenue"), ["region", "order_date"])
    return metric_trend(
        daily, ["region"], "order_date", "revenue", average_days=7
    ).select(
        "region",
        "order_date",
        "revenue",
        to_money("change").alias("revenue_change"),
        to_money("running_total").alias("running_revenue"),
        col("moving_average").alias("moving_avg_7d"),
    )


def year_over_year_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each category's monthly and year-to-date revenue with the same period of the prior year."""
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir).dropna(
        subset="ordered_at"
    )
    monthly = compute_metrics(lines, metrics("revenue"), ["category_id", "order_month"])
    category_window = Window.partitionBy("category_id").orderBy("order_month")
    ytd_window = Window.partitionBy("category_id", year("order_month")).orderBy(
        "order_month"
    )
    prior = col("prior_revenue")
    return (
        fill_gaps(monthly, ["category_id"], "order_month", each_month)
        .withColumn("ytd_revenue", to_money(F.sum("revenue").over(ytd_window)))
        .withColumns(
            {
                f"prior_{name}": lag(name, 12).over(category_window)
                for name in ("revenue", "ytd_revenue")
            }
        )
        .withColumn(
            "growth_rate", when(prior > 0, safe_divide(col("revenue") - prior, prior))
        )
    )


def revenue_crosstab(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot revenue with countries and quarters as rows and channels as columns. Cells with no lines are null."""
    row_keys = ["country", period_start("ordered_at", "quarter").alias("order_quarter")]
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir, ["country", "channel"])
    pivoted = metric_crosstab(
        lines, row_keys, "channel", CHANNELS, "other_channels", SALES_METRICS["revenue"]
    )
    return pivoted.withColumn(
        "total_revenue",
        to_money(sum(zeroifnull(c) for c in pivoted.columns[len(row_keys) :])),
    )


def revenue_change_breakdown(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decompose each category's year-over-year change in quarterly revenue into a price-volume bridge.

    For a product sold in both quarters, `volume_effect` is the change in units at the prior average price and
    `price_effect` is the remainder. Other products count as new or dropped. Lines without a positive quantity have no
    unit price, so their revenue change goes to `adjustments`. The five components sum exactly to the total change.
    """
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir).dropna(
        subset="ordered_at"
    )
    grain = [
        "category_id",
        "product_id",
        period_start("ordered_at", "quarter").alias("order_quarter"),
    ]
    measures = {
        "units": "sum(quantity) FILTER (WHERE quantity > 0)",
        "sales": "sum(net) FILTER (WHERE quantity > 0)",
        "revenue": "sum(net)",
    }
    quarterly = materialize(compute_metrics(lines, measures, grain))
    bounds = global_aggregate(
        quarterly,
        expr(
            "struct(add_months(min(order_quarter), 12) AS first, max(order_quarter) AS last)"
        ),
    )
    stack_expr = """stack(2,
        order_quarter, units, sales, revenue, NULL, NULL, NULL,
        add_months(order_quarter, 12), NULL, NULL, NULL, units, sales, revenue
    ) AS (order_quarter, units, sales, revenue, prior_units, prior_sales, prior_revenue)"""
    products = (
        quarterly.selectExpr("category_id", "product_id", stack_expr)
        .where(col("order_quarter").between(bounds["first"], bounds["last"]))
        .groupBy("category_id", "order_quarter", "product_id")
        .agg(
            *[
                F.max(prefix + name).alias(prefix + name)
                for prefix in ("", "prior_")
                for name in measures
            ]
        )
        .withColumn(
            "volume",
            expr("(prior_sales * 100 * (units - prior_units)) DIV prior_units * 0.01"),
        )
    )
    revenue_change, sales_change = (
        money_sum(name) - money_sum(f"prior_{name}") for name in ("revenue", "sales")
    )
    return products.groupBy("category_id", "order_quarter").agg(
        money_sum("prior_revenue").alias("prior_revenue"),
        money_sum("volume").alias("volume_effect"),
        money_sum(expr("sales - prior_sales - volume")).alias("price_effect"),
        money_sum(expr("if(prior_units IS NULL, sales, NULL)")).alias("new_products"),
        money_sum(expr("if(units IS NULL, -prior_sales, NULL)")).alias(
            "dropped_products"
        ),
        to_money(revenue_change - sales_change).alias("adjustments"),
        money_sum("revenue").alias("revenue"),
    )
