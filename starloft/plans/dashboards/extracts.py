"""Flat-file dashboard extracts: the full denormalized star schema, or a small sample for prototyping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from starloft.operators.ordered import ordered_groups, group_aggregate, row_number
from starloft.operators.skew import lookup_join
from starloft.plans.sales import read_source_lines, with_cities
from starloft.sources.extracts import Extract
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

SALES_EXTRACT = "extracts.sales"
SAMPLE_EXTRACT = "extracts.sales_sample"


def export_sales(warehouse: Warehouse, data_dir: str) -> Extract:
    """Overwrite the extract of all current lines. It omits the customer id, so erased notes are removed first."""
    lines_df, source = read_source_lines(warehouse, data_dir)
    lines_df = warehouse.screened(lines_df.drop("overridden"))
    categories_df = read_input(warehouse.spark, data_dir, "categories")
    lines_df = lookup_join(
        with_cities(lines_df, data_dir),
        categories_df,
        ["category_id"],
        ["line_id"],
        "left",
    )
    extract_df = lines_df.select(
        *("line_id", "order_date", "city_name", "country", "region", "category_name"),
        *("segment", "product_name", "quantity", "net", "returned", "note"),
    )
    return warehouse.export(SALES_EXTRACT, extract_df, [source, "cities", "categories"])


def export_dashboard_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export all current lines with dimension labels as CSV and Parquet, and return them as read back from the CSV."""
    return export_sales(Warehouse(spark, warehouse_dir), data_dir).read_csv()


def sample_orders_for_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    one_in: int = 20,
) -> DataFrame:
    """Export all lines for one in every `one_in` orders, stratified by month, with their sampling weights.

    Orders are selected by a hash of their id, so the sample is deterministic.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines_df, source = read_source_lines(warehouse, data_dir)
    lines_df = materialize(lines_df.select("line_id", "order_id", "order_month", "net"))
    orders_df = lines_df.groupBy("order_id").agg(
        F.min("order_month").alias("order_month")
    )
    hashed_df = orders_df.withColumn("lot", xxhash64("order_id"))
    strata = ordered_groups(
        hashed_df, ["order_month"], ["lot", "order_id"], ["order_id"]
    )
    ranked_df = strata.scan(
        draw=row_number(), orders=group_aggregate(F.sum, lit(1))
    ).rows
    sample_size = f"((orders + {one_in - 1}) DIV {one_in})"
    sampled_orders_df = ranked_df.where(f"draw <= {sample_size}").selectExpr(
        "order_id", "order_month", f"orders / {sample_size} AS sample_weight"
    )
    sampled_lines_df = lookup_join(
        lines_df.drop("order_month"),
        materialize(sampled_orders_df),
        ["order_id"],
        ["line_id"],
    )
    extract_df = sampled_lines_df.select(
        "line_id", "order_id", "order_month", "net", "sample_weight"
    )
    return warehouse.export(SAMPLE_EXTRACT, extract_df, [source]).read_parquet()
