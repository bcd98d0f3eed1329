"""Carrier delivery performance, based on tracking API events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from starloft.functions.dates import month_start, whole_seconds_between
from starloft.operators.statistics import quantile, rank_values
from starloft.plans.nds.tracking import PARCEL_EVENTS, load_tracking_api_to_nds
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

CARRIER_MART = "marts.carriers"


def carrier_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load parcel events and publish delivery volume, reliability and transit time by carrier and acceptance month.

    A parcel is attributed to the first carrier that accepted it. Transit time runs from then to its first delivery.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    parcel_summaries = (
        load_tracking_api_to_nds(spark, data_dir, warehouse.root)
        .groupBy("parcel")
        .agg(
            expr(
                "min(struct(event_at, carrier)) FILTER (WHERE status = 'accepted') AS accepted"
            ),
            expr("min(event_at) FILTER (WHERE status = 'delivered') AS delivered_at"),
            expr("count_if(status = 'failed') AS failures"),
        )
    )
    parcels = materialize(
        parcel_summaries.where("accepted IS NOT NULL").select(
            struct(
                "accepted.carrier",
                month_start("accepted.event_at").alias("accepted_month"),
            ).alias("scorecard"),
            whole_seconds_between("accepted.event_at", "delivered_at").alias("value"),
            "failures",
        )
    )
    counts = parcels.groupBy("scorecard").agg(
        expr("count(1) AS parcel_count"),
        expr("count(value) AS delivered_parcels"),
        expr("sum(failures) AS failed_attempts"),
        expr(
            "try_divide(count_if(value IS NOT NULL AND failures = 0), count(value)) AS first_attempt_rate"
        ),
    )
    quantiles = {"median_transit_hours": 0.5, "p90_transit_hours": 0.9}
    ranked = rank_values(parcels, ["scorecard"]).groupBy("scorecard")
    transit_hours = ranked.agg(
        *[
            (quantile(q).cast("double") / 3600).alias(name)
            for name, q in quantiles.items()
        ]
    )
    mart = counts.join(transit_hours, "scorecard").select(
        "scorecard.*", *counts.columns[1:], *quantiles
    )
    return warehouse.publish(CARRIER_MART, mart, [PARCEL_EVENTS])
