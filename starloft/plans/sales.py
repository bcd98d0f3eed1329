"""Shared business definitions: current order lines, products and customers, and sales metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from starloft.functions.dates import month_start
from starloft.functions.money import MONEY_TYPE, net_amount
from starloft.operators.calendar import global_aggregate
from starloft.operators.cleaning import deduplicate
from starloft.operators.metrics import Metrics, compute_metrics
from starloft.operators.skew import lookup_join
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

SALES_EXPORT = "sales_flat"
SALES_LINES = "nds.sales_lines"
CHANNELS = ("web", "app", "shop", "phone", "dealer")
HAS_CUSTOMER_AND_ORDER_TIME = "customer_id IS NOT NULL AND ordered_at IS NOT NULL"

# The order in which a customer's changes take effect, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")

SALES_METRICS = {
    "line_count": "count(1)",
    "units": "zeroifnull(sum(quantity))",
    "revenue": f"CAST(zeroifnull(sum(net)) AS {MONEY_TYPE})",
    "order_count": "count(DISTINCT order_id)",
    "customer_count": "count(DISTINCT customer_id)",
    "avg_order_value": "try_divide(double(sum(net)), count(DISTINCT order_id))",
    "returned_lines": "count_if(returned)",
    "return_rate": "try_divide(count_if(returned), count(1))",
}


def metrics(*names: str, **custom_metrics: str) -> Metrics:
    """Return the named sales metrics, followed by any custom metrics."""
    return {name: SALES_METRICS[name] for name in names} | custom_metrics


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Compute the line count and revenue, which must match across all layers."""
    return compute_metrics(lines, metrics("line_count", "revenue"))


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add each line's `net` amount, `order_date` and `order_month`."""
    return lines.withColumns(
        {
            "net": net_amount(),
            "order_date": to_date("ordered_at"),
            "order_month": month_start("ordered_at"),
        }
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each line's highest revision, regardless of arrival time, with the derived columns."""
    return with_derived_columns(deduplicate(revisions, ["line_id"], ["revision"]))


def current_lines(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read the latest revision of each line in the sales export, optionally filtered by `predicate`.

    The predicate is pushed down to the scan. For non-matching rows, only ids and revisions are read, to exclude
    matching rows that have been superseded.
    """
    revisions = read_input(spark, data_dir, SALES_EXPORT)
    if predicate is None:
        return get_latest_revisions(revisions)
    matching = revisions.where(predicate)
    could_supersede = ~predicate.eqNullSafe(True) & (
        col("revision") > global_aggregate(matching, F.min("revision"))
    )
    other_revisions = (
        revisions.where(could_supersede)
        .groupBy("line_id")
        .agg(F.max("revision").alias("other"))
    )
    candidates = get_latest_revisions(matching).join(other_revisions, "line_id", "left")
    return candidates.where("other IS NULL OR other < revision").drop("other")


def read_stored_lines(warehouse: Warehouse) -> DataFrame:
    """Read the warehouse's sales line table and add the derived columns."""
    return with_derived_columns(warehouse.read(SALES_LINES))


def read_source_lines(warehouse: Warehouse, data_dir: str) -> tuple[DataFrame, str]:
    """Return current lines and their source name: the sales line table if it exists, otherwise the export."""
    if warehouse.has(SALES_LINES):
        return read_stored_lines(warehouse), SALES_LINES
    return current_lines(warehouse.spark, data_dir), SALES_EXPORT


def with_cities(lines: DataFrame, data_dir: str) -> DataFrame:
    """Add the name, country, region and currency of each line's destination; null for unmatched cities."""
    return lookup_join(
        lines,
        read_input(lines.sparkSession, data_dir, "cities"),
        ["city_id"],
        ["line_id"],
        "left",
    )


def located_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current lines enriched with city attributes."""
    return with_cities(current_lines(spark, data_dir), data_dir)


def read_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current lines with a non-null `customer_id` and `ordered_at`."""
    return current_lines(spark, data_dir).where(HAS_CUSTOMER_AND_ORDER_TIME)


def read_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot of each product, including products no longer in the catalogue."""
    return deduplicate(
        read_input(spark, data_dir, "product_snapshots"),
        ["product_id"],
        ["snapshot_date"],
    )


def read_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest change record for each customer, excluding deleted customers."""
    changes = read_input(spark, data_dir, "customer_changes")
    return deduplicate(changes, ["customer_id"], CHANGE_ORDER).where("NOT is_deleted")
