"""Product, customer, supplier and gross margin marts, built from the output of `read_source_lines`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    median,
    when,
)

from starloft.functions.dates import days_between, period_start
from starloft.functions.money import money_sum, safe_divide
from starloft.operators.as_of import History
from starloft.operators.metrics import compute_metrics, rank_members
from starloft.plans.sales import (
    SALES_LINES,
    SALES_METRICS,
    read_current_products,
    metrics,
    read_source_lines,
)
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

PRODUCT_MART = "marts.products"
CUSTOMER_MART = "marts.customers"
SUPPLIER_MART = "marts.suppliers"
MARGIN_MART = "marts.gross_margin"


def product_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish sales, buyer and return metrics per product, including products that never sold or were never listed."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines, source = read_source_lines(warehouse, data_dir)
    totals = metrics(
        "line_count",
        "units",
        "revenue",
        "order_count",
        buyer_count=SALES_METRICS["customer_count"],
    )
    nullable_metrics = metrics(
        "return_rate", first_sold_on="min(order_date)", last_sold_on="max(order_date)"
    )
    required_columns = (
        "product_id",
        "order_id",
        "customer_id",
        "quantity",
        "net",
        "returned",
        "order_date",
    )
    lines = lines.dropna(subset="product_id").select(*required_columns)
    if source != SALES_LINES:
        lines = materialize(lines)
    # Compute distinct counts separately: in a single aggregation, a task would buffer all the other metrics for each
    # distinct order and buyer of a product.
    distinct_metrics = "order_count", "buyer_count"
    additive_metrics = {
        name: definition
        for name, definition in totals.items()
        if name not in distinct_metrics
    }
    sales = compute_metrics(lines, additive_metrics | nullable_metrics, ["product_id"])
    for name in distinct_metrics:
        sales = sales.join(
            compute_metrics(lines, {name: totals[name]}, ["product_id"]).hint("merge"),
            "product_id",
        )
    catalogue = read_current_products(spark, data_dir).selectExpr(
        "product_id", "true AS in_catalogue", "product_name"
    )
    mart = catalogue.join(
        sales.select("product_id", *totals, *nullable_metrics), "product_id", "full"
    )
    mart = mart.fillna({"in_catalogue": False} | dict.fromkeys(totals, 0))
    return warehouse.publish(PRODUCT_MART, mart, [source, "product_snapshots"])


def customer_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each customer's lifetime value, order frequency and most used channel."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines, source = read_source_lines(warehouse, data_dir)
    lines = lines.dropna(subset="customer_id")
    order_metrics = metrics("line_count", "revenue", "returned_lines")
    orders = materialize(
        compute_metrics(
            lines, order_metrics, ["customer_id", "order_id", "order_date", "channel"]
        )
    )
    totals = orders.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count"),
        money_sum("revenue").alias("revenue"),
        safe_divide(F.sum("revenue"), count_distinct("order_id")).alias(
            "avg_order_value"
        ),
        safe_divide(F.sum("returned_lines"), F.sum("line_count")).alias("return_rate"),
    )
    # At most one row per customer and day, so window partitions stay bounded regardless of order volume.
    order_dates = orders.select("customer_id", "order_date").dropna().distinct()
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = order_dates.withColumn("gap", datediff("order_date", previous_order_date))
    order_frequency = gaps.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        median("gap").alias("median_gap_days"),
    )
    channels = (
        orders.dropna(subset="channel")
        .groupBy("customer_id", "channel")
        .agg(F.sum("line_count").alias("lines"))
    )
    top_channels = channels.groupBy("customer_id").agg(
        expr("min(struct(-lines, channel)).channel AS top_channel")
    )
    mart = totals.join(order_frequency, "customer_id", "left").join(
        top_channels, "customer_id", "left"
    )
    return warehouse.publish(CUSTOMER_MART, mart, [source])


def supplier_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a quarterly scorecard per supplier.

    Lines shipped before their order date are excluded from the shipping time metrics.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines, source = read_source_lines(warehouse, data_dir)
    delay = days_between("ordered_at", "ship_date")
    lines = lines.dropna(subset=["supplier_id", "ordered_at"]).withColumns(
        {
            "order_quarter": period_start("ordered_at", "quarter"),
            "delay": when(delay >= 0, delay),
        }
    )
    measures = metrics(
        *("line_count", "revenue", "return_rate"),
        timed_lines="count(delay)",
        avg_ship_days="avg(delay)",
        # The exact percentile keeps one counter per distinct delay in days, so its buffer stays small for any supplier.
        p90_ship_days="int(percentile_disc(0.9) WITHIN GROUP (ORDER BY delay))",
    )
    scorecards = compute_metrics(lines, measures, ["supplier_id", "order_quarter"])
    ranked = rank_members(scorecards, ["order_quarter"], "supplier_id", "revenue")
    enriched = ranked.join(
        read_input(spark, data_dir, "supplier_register"), "supplier_id", "left"
    )
    mart = enriched.selectExpr(
        "supplier_id",
        "order_quarter",
        "supplier_name",
        *measures,
        "rank_no AS revenue_rank",
    )
    return warehouse.publish(SUPPLIER_MART, mart, [source, "supplier_register"])


def gross_margin_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish gross margin by month and category, using each line's latest unit cost as of its order date.

    Lines without a matching cost are counted separately and excluded from the margin.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines, source = read_source_lines(warehouse, data_dir)
    snapshots = read_input(spark, data_dir, "product_snapshots").select(
        "product_id", "snapshot_date", "unit_cost"
    )
    cost_history = History.of_changes(
        snapshots.dropna(), "product_id", ["snapshot_date"]
    )
    lines = cost_history.as_of(lines, "line_id", "order_date")
    totals = lines.groupBy("order_month", "category_id").agg(
        count("*").alias("line_count"),
        count_if(isnull("unit_cost")).alias("uncosted_lines"),
        money_sum("net").alias("revenue"),
        money_sum(expr("nvl2(unit_cost, net, NULL)")).alias("costed_revenue"),
        money_sum(col("quantity") * col("unit_cost")).alias("goods_cost"),
    )
    mart = totals.withColumn(
        "margin_rate",
        safe_divide(col("costed_revenue") - col("goods_cost"), "costed_revenue"),
    )
    return warehouse.publish(MARGIN_MART, mart, [source, "product_snapshots"])
