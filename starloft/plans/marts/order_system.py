"""Build a star schema and a revenue mart from the order system's already normalized tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from starloft.functions.dates import date_key, month_start
from starloft.functions.money import MONEY_TYPE, to_money
from starloft.operators.dimensions import (
    UNKNOWN,
    DimensionLookup,
    build_dimension,
    build_fact,
)
from starloft.operators.metrics import build_mart
from starloft.operators.skew import lookup_join
from starloft.plans.sales import SALES_METRICS, metrics
from starloft.plans.star.dimensions import DIM_DATE, extend_calendar
from starloft.plans.star.sales_star import check_fact
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input, hash_source_position
from starloft.sources.warehouse import Warehouse

DIM_ACCOUNT = "dds.dim_account"
FACT_ORDER_ITEMS = "dds.fact_order_items"
REGIONAL_REVENUE = "marts.regional_revenue"


def _build_account_dimension(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build a separate dimension for the order system's customers, whose IDs differ from the customer system's."""
    parents = {
        "c_nationkey": nations.withColumnRenamed("n_nationkey", "c_nationkey"),
        "n_regionkey": regions.withColumn("n_regionkey", col("r_regionkey")),
    }
    return build_dimension(customers, "account", ["c_custkey"], parents).selectExpr(
        "account_key",
        "c_custkey AS account_id",
        "c_name AS account_name",
        "c_mktsegment AS segment",
        "n_name AS nation_name",
        f"nvl2(r_regionkey, r_name, '{UNKNOWN}') AS region_name",
    )


def _with_decimal_amounts(items: DataFrame) -> DataFrame:
    """Compute each item's net amount, casting the source's doubles to decimals before any arithmetic."""
    price = zeroifnull(col("l_extendedprice").try_cast(MONEY_TYPE))
    discount = zeroifnull(col("l_discount").try_cast("decimal(18,4)"))
    net = to_money(price * (1 - discount)).alias("net")
    return items.select(
        hash_source_position(), col("l_orderkey").alias("order_id"), net
    )


def normalized_tables_to_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the order system's star schema, then aggregate it to net revenue by month and customer region.

    Every line item produces a fact row, even if its order or customer is missing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    read = partial(read_input, spark, data_dir)
    account_sources = ["customer", "nation", "region"]
    accounts, calendar = run_concurrently(
        spark,
        lambda: warehouse.publish(
            DIM_ACCOUNT,
            _build_account_dimension(*map(read, account_sources)),
            account_sources,
        ),
        lambda: extend_calendar(warehouse, read("orders"), ["o_orderdate"], ["orders"]),
    )

    items = _with_decimal_amounts(read("lineitem"))
    orders = read("orders").selectExpr(
        "o_orderkey AS order_id", "o_custkey AS account_id", "o_orderdate"
    )
    order_items = lookup_join(items, orders, ["order_id"], ["source_row"], "left")
    date_columns = date_key("o_orderdate").alias("date_key"), month_start(
        "o_orderdate"
    ).alias("order_month")
    lookups = [DimensionLookup(accounts, "account_key", "account_id")]
    fact = warehouse.publish(
        FACT_ORDER_ITEMS,
        build_fact(
            order_items,
            "source_row",
            lookups,
            ["source_row", "order_id", "net", *date_columns],
        ),
        ["lineitem", "orders", DIM_ACCOUNT, DIM_DATE],
        partition_by="order_month",
        check=partial(
            check_fact,
            source=items,
            dimensions={"account_key": accounts, "date_key": calendar},
        ),
    )

    measures = metrics(
        "line_count", "order_count", net_revenue=SALES_METRICS["revenue"]
    )
    mart = build_mart(
        fact,
        "source_row",
        {"account_key": accounts},
        ["order_month", "region_name"],
        measures,
    )
    return warehouse.publish(REGIONAL_REVENUE, mart, [FACT_ORDER_ITEMS, DIM_ACCOUNT])
