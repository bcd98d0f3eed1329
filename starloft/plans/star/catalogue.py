"""Product changes, price history and tags derived from the quarterly catalogue snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lag,
    lower,
    max_by,
    struct,
    transform,
)

from starloft.functions.money import to_money, money_sum
from starloft.functions.text import blank_to_null
from starloft.operators.calendar import successive_dates
from starloft.operators.merging import detect_changes
from starloft.operators.metrics import compute_metrics
from starloft.plans.sales import current_lines, read_current_products, metrics
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

TAG_BRIDGE = "dds.bridge_product_tag"


def _with_next_snapshot(listings: DataFrame) -> DataFrame:
    """Deduplicate listings and add the date of the next catalogue snapshot as `next_date`."""
    # Safe to broadcast: there is only one row per snapshot date.
    dates = broadcast(successive_dates(listings, "snapshot_date", "next_date"))
    return listings.distinct().join(dates, "snapshot_date")


def detect_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each snapshot's products as new, changed, unchanged or absent relative to the previous snapshot."""
    listings = _with_next_snapshot(read_input(spark, data_dir, "product_snapshots"))
    previous_listings = listings.dropna(subset="next_date").withColumn(
        "snapshot_date", col("next_date")
    )
    return detect_changes(
        previous_listings, listings.drop("next_date"), ["snapshot_date", "product_id"]
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each product was continuously listed at the same price and cost."""
    snapshots = read_input(spark, data_dir, "product_snapshots")
    listings = _with_next_snapshot(
        snapshots.select("product_id", "snapshot_date", "list_price", "unit_cost")
    )
    # A product has at most one row per snapshot date, so the window partitions stay small.
    window = Window.partitionBy("product_id").orderBy("snapshot_date")
    previous = lag(struct("next_date", "list_price", "unit_cost")).over(window)
    is_period_start = ~previous.eqNullSafe(
        struct("snapshot_date", "list_price", "unit_cost")
    )
    numbered = listings.withColumn("starts", is_period_start).withColumn(
        "period", count_if("starts").over(window)
    )
    periods = numbered.groupBy("product_id", "period").agg(
        F.min("snapshot_date").alias("valid_from"),
        max_by("next_date", "snapshot_date").alias("valid_to"),
        F.max("list_price").alias("list_price"),
        F.max("unit_cost").alias("unit_cost"),
        count("*").cast("int").alias("snapshot_count"),
    )
    previous_price = lag("list_price").over(
        Window.partitionBy("product_id").orderBy("period")
    )
    return periods.withColumn(
        "price_change", to_money(col("list_price") - previous_price)
    ).drop("period")


def product_tag_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the product-to-tag bridge table and return revenue by tag.

    Each product's tag weights sum to 1, so `weighted_revenue` is additive across tags, whereas `full_revenue`
    counts a product once per tag. Untagged products get a null tag.
    """
    tags = array_distinct(
        array_compact(transform("tags", lambda tag: lower(blank_to_null(tag))))
    )
    product_tags = read_current_products(spark, data_dir).select(
        "product_id", tags.alias("tags")
    )
    links = product_tags.selectExpr(
        "product_id",
        "explode_outer(tags) AS tag",
        "1 / greatest(size(tags), 1) AS weight",
    )
    bridge = Warehouse(spark, warehouse_dir).publish(
        TAG_BRIDGE, links, ["product_snapshots"]
    )
    sales = compute_metrics(
        current_lines(spark, data_dir), metrics("revenue"), by=["product_id"]
    )
    tag_sales = bridge.join(sales, "product_id", "left").groupBy("tag")
    return tag_sales.agg(
        count("*").alias("product_count"),
        money_sum("revenue").alias("full_revenue"),
        expr("zeroifnull(sum(revenue * weight))").alias("weighted_revenue"),
    )
