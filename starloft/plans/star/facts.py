"""Facts at other grains: order fulfilment, daily backlog snapshots and line-level fee allocation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, expr, greatest, least

from starloft.functions.dates import whole_seconds_between
from starloft.functions.money import to_money
from starloft.operators.allocation import allocate
from starloft.operators.calendar import each_day, global_aggregate
from starloft.operators.metrics import compute_metrics
from starloft.plans.nds.tracking import get_order_parcel_events
from starloft.plans.sales import current_lines, located_lines, metrics
from starloft.sources.inputs import read_input_repartitioned
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

FACT_FULFILMENT = "dds.fact_order_fulfilment"
FACT_BACKLOG = "dds.fact_daily_backlog"


def order_fulfilment_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish an accumulating snapshot with one row of milestones per order.

    An order counts as shipped only once all its lines have shipped, and as delivered once all its parcels have arrived.
    """
    lines = current_lines(spark, data_dir)
    orders = lines.groupBy("order_id").agg(
        expr("min(ordered_at) AS ordered_at"),
        expr("if(every(ship_date IS NOT NULL), max(ship_date), NULL) AS shipped_on"),
    )
    events = get_order_parcel_events(
        read_input_repartitioned(spark, data_dir, "api_payloads")
    )
    parcels = events.groupBy("order_id", "parcel").agg(
        expr("min(event_at) FILTER (WHERE status = 'accepted') AS accepted_at"),
        expr("min(event_at) FILTER (WHERE status = 'delivered') AS delivered_at"),
    )
    shipments = parcels.groupBy("order_id").agg(
        expr("count(1) AS parcel_count"),
        expr("count(delivered_at) AS delivered_parcels"),
        expr("min(accepted_at) AS accepted_at"),
        expr(
            "if(every(delivered_at IS NOT NULL), max(delivered_at), NULL) AS delivered_at"
        ),
    )
    fact = (
        orders.join(shipments, "order_id", "left")
        .fillna(0, ["parcel_count", "delivered_parcels"])
        .withColumn(
            "delivery_seconds", whole_seconds_between("ordered_at", "delivered_at")
        )
    )
    return Warehouse(spark, warehouse_dir).publish(
        FACT_FULFILMENT, fact, ["sales_flat", "api_payloads"]
    )


def daily_backlog_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish an end-of-day snapshot of ordered but unshipped lines per country.

    To avoid exploding each line into one row per open day, the backlog is a running total: lines are added when
    ordered and subtracted when shipped.
    """
    lines = located_lines(spark, data_dir).dropna(subset="ordered_at")
    group_columns = ["country", "order_date", "ship_date"]
    intervals = materialize(
        compute_metrics(lines, metrics("line_count", "revenue"), group_columns)
    )
    end_date_exclusive = global_aggregate(intervals, date_add(F.max("order_date"), 1))
    intervals = intervals.withColumn(
        "closes_on", least("ship_date", end_date_exclusive)
    ).where("closes_on > order_date")
    deltas = intervals.selectExpr(
        "country",
        "stack(2, order_date, line_count, revenue, closes_on, -line_count, -revenue) AS (snapshot_date, lines, net)",
    )
    combined = deltas.unionByName(
        _get_oldest_open_order_dates(intervals), allowMissingColumns=True
    )
    daily = combined.groupBy("snapshot_date", "country").agg(
        F.sum("lines").alias("lines"),
        F.sum("net").alias("net"),
        F.max("order_date").alias("oldest_order_date"),
    )
    running_window = Window.partitionBy("country").orderBy("snapshot_date")
    backlog = daily.select(
        "snapshot_date",
        "country",
        F.sum("lines").over(running_window).alias("open_lines"),
        to_money(F.sum("net").over(running_window)).alias("open_net"),
        "oldest_order_date",
    ).where("open_lines > 0")
    return Warehouse(spark, warehouse_dir).publish(
        FACT_BACKLOG, backlog, ["sales_flat", "cities"]
    )


def _get_oldest_open_order_dates(intervals: DataFrame) -> DataFrame:
    """Return the oldest open `order_date` for each country and day with a backlog.

    An order date becomes the oldest once all lines ordered before it have closed.
    """
    order_days = intervals.groupBy("country", "order_date").agg(
        F.max("closes_on").alias("closes_on")
    )
    preceding_window = (
        Window.partitionBy("country")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_periods = order_days.withColumn(
        "oldest_from", greatest("order_date", F.max("closes_on").over(preceding_window))
    )
    snapshot_date = each_day("oldest_from", date_sub("closes_on", 1)).alias(
        "snapshot_date"
    )
    return oldest_periods.where("oldest_from < closes_on").select(
        "country", snapshot_date, "order_date"
    )


def allocate_shipping_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's shipping fee to its lines pro rata by net amount. Allocations sum exactly to the fee."""
    lines = current_lines(spark, data_dir).select(
        "line_id", "order_id", "net", "shipping_fee"
    )
    allocated = allocate(
        lines, group="order_id", row_id="line_id", amount="shipping_fee", weight="net"
    )
    return allocated.selectExpr(
        "line_id",
        "order_id",
        "net",
        "group_amount AS order_fee",
        "allocated AS allocated_fee",
    )
