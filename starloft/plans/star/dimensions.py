"""Date, customer, product and line status dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, to_date, year

from starloft.functions.keys import surrogate_key
from starloft.operators.calendar import build_date_dimension, global_aggregate
from starloft.operators.dimensions import UNKNOWN, build_dimension, build_scd2_history
from starloft.operators.skew import lookup_join
from starloft.plans.sales import read_current_products
from starloft.sources.inputs import read_input, hash_source_position
from starloft.sources.warehouse import Warehouse

DIM_DATE = "dds.dim_date"

# Line flags are combined into one junk dimension to avoid a tiny dimension per flag.
STATUS_FLAGS = ("status", "channel", "payment", "returned")
# This low-cardinality key is dictionary-encoded in Parquet, so the full hash is cheap to store.
STATUS_KEY_DIGITS = 64
CUSTOMER_VERSION_KEY = ("customer_id", "valid_from")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering all order and ship years, with an unknown member."""
    return build_date_dimension(
        read_input(spark, data_dir, "sales_flat"), ["ordered_at", "ship_date"]
    )


def extend_calendar(
    warehouse: Warehouse,
    df: DataFrame,
    date_columns: Sequence[str],
    inputs: Sequence[str],
) -> DataFrame:
    """Extend the stored date dimension to cover `date_columns`. All star schemas share it, so it never shrinks."""
    dates = df.select(
        explode(array(*[to_date(name) for name in date_columns])).alias("calendar_date")
    )
    if warehouse.has(DIM_DATE):
        dates = dates.union(warehouse.read(DIM_DATE).select("calendar_date"))
    return warehouse.publish(
        DIM_DATE, build_date_dimension(dates, ["calendar_date"]), inputs
    )


def compute_status_key() -> Column:
    """Compute the status dimension's surrogate key from a line's flags."""
    return surrogate_key("status", *STATUS_FLAGS, digits=STATUS_KEY_DIGITS).alias(
        "status_key"
    )


def status_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load year's flag combinations with their keys, which are deterministic across independent loads."""
    grouped = read_input(spark, data_dir, "sales_flat").groupBy(
        year("received_at").alias("load_year"), *STATUS_FLAGS
    )
    return grouped.agg(count("*").alias("row_count"), compute_status_key())


def build_customer_versions(changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version for each period in which a customer's city and tier were unchanged."""
    tracked_columns = ["city_id", "tier"]
    versions = build_scd2_history(
        changes,
        ["customer_id"],
        tracked_columns,
        "changed_at",
        "change_id",
        "is_deleted",
    )
    return versions.selectExpr(
        *CUSTOMER_VERSION_KEY,
        "valid_to",
        "version_no",
        *tracked_columns,
        "valid_to IS NULL AS is_current",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension by adding a surrogate key to each row of `build_customer_versions`."""
    versions = build_customer_versions(read_input(spark, data_dir, "customer_changes"))
    return versions.withColumn(
        "customer_key", surrogate_key("customer", *CUSTOMER_VERSION_KEY)
    )


def inferred_customer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inferred members for customers whose sales arrived before their master record, with resolution times."""
    changes = read_input(spark, data_dir, "customer_changes")
    resolutions = changes.groupBy("customer_id").agg(
        F.min("received_at").alias("resolved_at")
    )
    sales = (
        read_input(spark, data_dir, "sales_flat")
        .select("*", hash_source_position())
        .dropna(subset="customer_id")
    )
    joined = lookup_join(sales, resolutions, ["customer_id"], ["source_row"], "left")
    early_sales = joined.where("resolved_at IS NULL OR received_at < resolved_at")
    return early_sales.groupBy("customer_id").agg(
        expr("min(received_at) AS inferred_at"),
        expr("min(resolved_at) AS resolved_at"),
        expr("count(DISTINCT line_id) AS early_lines"),
        expr(
            "min_by(segment, nvl2(segment, struct(received_at, line_id, revision), NULL)) AS segment"
        ),
        expr("min(resolved_at) IS NULL AS is_placeholder"),
    )


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, denormalized with category, parent category, supplier and supplier geography.

    Null strings are filled with 'Unknown' so that dashboards have a label to show.
    """
    categories = read_input(spark, data_dir, "categories")
    cities = read_input(spark, data_dir, "cities")
    lookups = {
        "category_id": categories,
        "parent_id": categories.selectExpr(
            "category_id AS parent_id", "category_name AS parent_category_name"
        ),
        "supplier_id": read_input(spark, data_dir, "supplier_register").drop(
            "parent_id"
        ),
        "city_id": cities.selectExpr(
            "city_id", "country AS supplier_country", "region AS supplier_region"
        ),
    }
    last_snapshot = global_aggregate(
        read_input(spark, data_dir, "product_snapshots"), F.max("snapshot_date")
    )
    products = read_current_products(spark, data_dir).withColumn(
        "is_listed", col("snapshot_date") == last_snapshot
    )
    dimension = build_dimension(products, "product", ["product_id"], lookups).select(
        *(
            "product_id",
            "product_key",
            "product_name",
            "brand",
            "list_price",
            "category_name",
        ),
        *(
            "parent_category_name",
            "supplier_name",
            "supplier_country",
            "supplier_region",
            "is_listed",
        ),
    )
    return dimension.fillna(UNKNOWN).fillna(False)
