"""Product views: best sellers, ABC classes and basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from starloft.functions.money import safe_divide
from starloft.operators.baskets import frequent_pairs
from starloft.operators.calendar import global_aggregate
from starloft.operators.metrics import compute_metrics, metric_ranking
from starloft.operators.ordered import (
    ordered_groups,
    group_aggregate,
    row_number,
    exclusive_running_sum,
)
from starloft.plans.dashboards.star_views import get_dashboard_lines
from starloft.plans.sales import metrics
from starloft.sources.scratch import materialize

# Cumulative revenue share thresholds. A product gets the first class whose threshold exceeds the combined share of
# all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Return the top products by revenue per month and region, with their share of that group's total revenue."""
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir, ["region"]).dropna(
        subset=["product_id", "ordered_at"]
    )
    group_keys = ["order_month", "region"]
    totals = compute_metrics(
        lines, metrics("revenue", "units"), [*group_keys, "product_id"]
    )
    ranked = metric_ranking(totals, group_keys, "product_id", "revenue", top)
    return ranked.selectExpr(
        *group_keys,
        "rank_no",
        "product_id",
        "revenue",
        "units",
        "share AS revenue_share"
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank products with positive revenue and classify them A, B or C by the revenue share of higher-ranked ones."""
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir).dropna(
        subset="product_id"
    )
    products = materialize(
        compute_metrics(lines, metrics("revenue"), ["product_id"]).where("revenue > 0")
    )
    by_revenue = ordered_groups(
        products.withColumn("shortfall", -col("revenue")),
        [],
        ["shortfall", "product_id"],
    )
    ranked = by_revenue.scan(
        rank_no=row_number(),
        better=exclusive_running_sum("revenue"),
        total=group_aggregate(F.sum, "revenue"),
    )
    preceding_sum = col("better")
    total = col("total")
    abc_class = when(preceding_sum * 100 < total * CLASS_A_PERCENT, "A").when(
        preceding_sum * 100 < total * CLASS_B_PERCENT, "B"
    )
    return ranked.rows.select(
        "product_id",
        "revenue",
        "rank_no",
        safe_divide(preceding_sum + col("revenue"), total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_orders: int = 3,
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with lift and confidence both ways."""
    lines = get_dashboard_lines(spark, data_dir, warehouse_dir).dropna(
        subset="product_id"
    )
    items = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    pairs = frequent_pairs(items, min_orders).withColumn(
        "baskets", global_aggregate(items, count_distinct("basket"))
    )
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "pair_baskets AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "pair_baskets / baskets_a AS confidence_ab",
        "pair_baskets / baskets_b AS confidence_ba",
        "pair_baskets / baskets_a * baskets / baskets_b AS lift",
    )
