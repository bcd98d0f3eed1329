"""Drill-across of orders, shipments and deliveries, from two fact tables with conformed date and city dimensions."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, zeroifnull

from starloft.functions.dates import date_key, month_start, period_start
from starloft.operators.dimensions import DimensionLookup, lookup_keys
from starloft.operators.metrics import Metrics, compute_metrics
from starloft.operators.quality import require_key_integrity
from starloft.operators.skew import lookup_join_all, lookup_join
from starloft.plans.nds.tracking import get_order_parcel_events
from starloft.plans.sales import SALES_METRICS
from starloft.plans.star.dimensions import DIM_DATE, extend_calendar
from starloft.plans.star.sales_star import (
    DIMENSIONS,
    FACT_SALES,
    StarSnapshot,
    build_star_schema,
)
from starloft.sources.inputs import read_input_repartitioned
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

FACT_DELIVERIES = "dds.fact_deliveries"
WEEKLY_OPERATIONS = "extracts.weekly_operations"

_COUNT = SALES_METRICS["line_count"]
_NET = SALES_METRICS["revenue"]


def build_delivery_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the first delivery per order and parcel, taking the destination from the order's first line."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(FACT_SALES):
        build_star_schema(spark, data_dir, warehouse.root)
    star = StarSnapshot(warehouse)
    events = get_order_parcel_events(
        read_input_repartitioned(spark, data_dir, "api_payloads")
    )
    deliveries = events.where("status = 'delivered' AND event_at IS NOT NULL").groupBy(
        "order_id", "parcel"
    )
    parcels = materialize(deliveries.agg(F.min("event_at").alias("delivered_at")))
    # Aggregate city_id rather than city_key: aggregating a string would make Spark sort the whole fact table.
    destinations = (
        star.fact()
        .groupBy("order_id")
        .agg(min_by("city_id", "line_id").alias("city_id"))
    )
    with_city_id = lookup_join(parcels, destinations, ["order_id"], ["parcel"], "left")
    city_lookup = DimensionLookup(star.dimension("city_key"), "city_key", "city_id")
    keyed = lookup_keys(with_city_id, "parcel", city_lookup).select(
        *parcels.columns, "city_key"
    )
    fact_rows = keyed.withColumns(
        {
            "date_key": date_key("delivered_at"),
            "delivery_month": month_start("delivered_at"),
        }
    )

    def check_keys(fact: DataFrame) -> None:
        require_key_integrity(
            {
                "date_key": (dim_date, [fact]),
                "city_key": (star.dimension("city_key"), [fact]),
            }
        )

    with warehouse.all_or_nothing():
        dim_date = extend_calendar(
            warehouse, parcels, ["delivered_at"], ["api_payloads"]
        )
        inputs = ["api_payloads", FACT_SALES, DIM_DATE]
        return warehouse.publish(
            FACT_DELIVERIES,
            fact_rows,
            inputs,
            partition_by="delivery_month",
            check=check_keys,
        )


def drill_across_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    reload_deliveries: bool = False,
) -> DataFrame:
    """Export order, shipment and delivery metrics by week and region, building any missing tables first.

    Each fact table is aggregated separately to avoid fan-out between an order's lines and its parcels.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if reload_deliveries or not warehouse.has(FACT_DELIVERIES):
        build_delivery_fact(spark, data_dir, warehouse.root)
    star = StarSnapshot(warehouse)
    week_start = period_start("calendar_date", "week").alias("week_start")
    conformed_dimensions = {
        "date_key": warehouse.read(DIM_DATE).select("date_key", week_start),
        "city_key": star.dimension("city_key").selectExpr(
            "city_key", "nvl2(city_id, region, NULL) AS region"
        ),
    }

    def aggregate_weekly(fact: DataFrame, row_id: str, measures: Metrics) -> DataFrame:
        joined = lookup_join_all(fact, conformed_dimensions, [row_id], "left").where(
            "week_start IS NOT NULL"
        )
        return compute_metrics(joined, measures, ["week_start", "region"])

    order_metrics = {
        "ordered_lines": _COUNT,
        "ordered_net": _NET,
        "customer_count": SALES_METRICS["customer_count"],
    }
    shipment_metrics = {"shipped_lines": _COUNT, "shipped_net": _NET}
    delivery_metrics = {
        "delivered_parcels": _COUNT,
        "delivered_orders": SALES_METRICS["order_count"],
    }
    aggregates = [
        aggregate_weekly(star.fact(), "line_id", order_metrics),
        aggregate_weekly(
            star.fact().withColumn("date_key", col("ship_date_key")),
            "line_id",
            shipment_metrics,
        ),
        aggregate_weekly(warehouse.read(FACT_DELIVERIES), "parcel", delivery_metrics),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregates
    )
    agg_exprs = [
        zeroifnull(F.max(name)).cast(dtype).alias(name)
        for name, dtype in unioned.dtypes[2:]
    ]
    inputs = [FACT_SALES, FACT_DELIVERIES, DIM_DATE, DIMENSIONS["city_key"]]
    weekly_totals = unioned.groupBy("week_start", "region").agg(*agg_exprs)
    return warehouse.export(WEEKLY_OPERATIONS, weekly_totals, inputs).read_parquet()
