"""Compute delivery times by joining the order stream with the carrier response stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloft.functions.dates import whole_seconds_between
from starloft.operators.skew import lookup_join
from starloft.plans.nds.tracking import get_order_parcel_events
from starloft.session import run_concurrently
from starloft.sources.keyed_tables import BatchUpsert
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse
from starloft.streaming.landing import Landing

ORDER_MILESTONES = "nds.order_milestones"
ORDER_DELIVERIES = "marts.order_deliveries"

# A delivery that takes longer than this, or precedes its order, is treated as a mismatch.
MAX_DELIVERY_DAYS = 14

_MATCH_COLUMNS = (
    "order_id",
    "parcel",
    "ordered_at",
    "delivered_at",
    "delivery_seconds",
)


def _get_earliest_milestones(milestones: DataFrame) -> DataFrame:
    return milestones.groupBy("order_id", "parcel").agg(
        F.min("reached_at").alias("reached_at")
    )


def match_delivery_batch(warehouse: Warehouse, milestones: DataFrame) -> None:
    """Recompute matches for the batch's orders, since an earlier timestamp on either side can add or remove one.

    A milestone is a parcel delivery, or the order placement when `parcel` is null.
    """
    milestones_table, deliveries_table = (
        warehouse.keyed_table(name, ["order_id"], row_id=["parcel"])
        for name in (ORDER_MILESTONES, ORDER_DELIVERIES)
    )
    upsert = BatchUpsert(milestones_table, milestones, _get_earliest_milestones)
    merged_df = materialize(upsert.merged())
    orders_df = merged_df.where("parcel IS NULL").selectExpr(
        "order_id", "reached_at AS ordered_at"
    )
    parcels_df = merged_df.where("parcel IS NOT NULL").withColumnRenamed(
        "reached_at", "delivered_at"
    )
    matches_df = (
        lookup_join(parcels_df, orders_df, ["order_id"], ["parcel"])
        .where(
            f"delivered_at BETWEEN ordered_at AND ordered_at + INTERVAL {MAX_DELIVERY_DAYS} DAYS"
        )
        .withColumn(
            "delivery_seconds", whole_seconds_between("ordered_at", "delivered_at")
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert.commit(merged_df, warehouse.load_id),
        lambda: upsert.commit(
            matches_df.select(*_MATCH_COLUMNS), warehouse.load_id, deliveries_table
        ),
    )


def start_order_deliveries(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Stream each parcel's delivery time once matching records have arrived in `sales_flat` and `api_payloads`."""
    orders_df = landing.rows(warehouse.spark, "sales_flat").selectExpr(
        "order_id", "string(NULL) AS parcel", "ordered_at AS reached_at"
    )
    events_df = get_order_parcel_events(landing.rows(warehouse.spark, "api_payloads"))
    delivered_df = events_df.where("status = 'delivered'").select(
        "order_id", "parcel", "event_at"
    )
    milestones = orders_df.union(delivered_df).dropna(subset="reached_at")
    return landing.start(
        milestones,
        warehouse,
        ORDER_DELIVERIES,
        ["sales_flat", "api_payloads"],
        match_delivery_batch,
    )


def order_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the matched deliveries as of the last micro-batch."""
    return warehouse.read(ORDER_DELIVERIES).select(*_MATCH_COLUMNS)
