"""Parcel events from the carriers' tracking APIs."""

from pyspark.sql import DataFrame, SparkSession

from starloft.functions.dates import (
    parse_instant,
    timestamp_literal,
    whole_seconds_between,
)
from starloft.functions.evaluation import with_columns_once
from starloft.operators.merging import make_upsert_merge
from starloft.operators.quality import quarantine
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input_repartitioned
from starloft.sources.payloads import ingest_api_payloads, get_invalid_responses
from starloft.sources.schemas import TRACKING_BODY
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

PARCEL_EVENTS = "nds.parcel_events"
QUARANTINED_RESPONSES = "quarantine.tracking_responses"
DROPPED_EVENTS = "quarantine.parcel_events"

EVENT_RULES = {
    "no_parcel": "parcel IS NOT NULL",
    "no_status": "status IS NOT NULL",
    "unreadable_time": "event_at IS NOT NULL",
}

_EVENT_KEY = ("parcel", "status", "event_at")
_merge = make_upsert_merge(
    _EVENT_KEY, ["fetched_at", "request_id", "item_no"], earliest=["first_fetched_at"]
)


def explode_tracking_events(ingested: DataFrame) -> DataFrame:
    """Explode valid responses into one row per event, with `event_at` in UTC.

    An item without events produces one row with null event fields.
    """
    request_cols = "request_id", "fetched_at"
    items = ingested.selectExpr(
        *request_cols, "payload.carrier", "posexplode(payload.items) AS (item_no, item)"
    )
    events = items.selectExpr("*", "posexplode_outer(item.events) AS (event_no, event)")
    flat = events.select(
        *request_cols,
        "carrier",
        "item_no",
        "item.parcel",
        "item.order_id",
        "event_no",
        "event.*"
    )
    return with_columns_once(flat, {"event_at": parse_instant("at")})


def get_order_parcel_events(responses: DataFrame) -> DataFrame:
    """Return the `explode_tracking_events` rows with a non-null `order_id` and `parcel`."""
    return explode_tracking_events(
        ingest_api_payloads(responses, TRACKING_BODY)
    ).dropna(subset=["order_id", "parcel"])


def load_tracking_api_to_nds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert parcel events, deduplicated across polls, and return the event table.

    Each event takes its attributes from the latest response that contains it. Invalid responses and incomplete
    events are quarantined.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = ["api_payloads"]
    ingested = materialize(
        ingest_api_payloads(
            read_input_repartitioned(spark, data_dir, "api_payloads"), TRACKING_BODY
        )
    )
    valid, rejected = quarantine(
        explode_tracking_events(ingested).where("event_no IS NOT NULL"), EVENT_RULES
    )
    event_epoch_seconds = whole_seconds_between(
        timestamp_literal("1970-01-01"), "event_at"
    )
    table = warehouse.keyed_table(PARCEL_EVENTS, _EVENT_KEY, event_epoch_seconds)
    attributes = "order_id", "carrier", "request_id"

    def upsert_events() -> None:
        batch = valid.selectExpr(
            *_EVENT_KEY,
            *attributes,
            "item_no",
            "fetched_at",
            "fetched_at AS first_fetched_at"
        )
        with warehouse.log.record(warehouse.load_id, PARCEL_EVENTS, inputs) as outcome:
            outcome.row_count = table.upsert(
                batch, _merge, warehouse.load_id
            ).rows_written

    run_concurrently(
        spark,
        upsert_events,
        lambda: warehouse.append_new(
            QUARANTINED_RESPONSES,
            get_invalid_responses(ingested),
            inputs,
            unit="request_id",
        ),
        lambda: warehouse.append_new(
            DROPPED_EVENTS, rejected, inputs, unit="request_id"
        ),
    )
    return table.read().select(*_EVENT_KEY, *attributes, "first_fetched_at")
