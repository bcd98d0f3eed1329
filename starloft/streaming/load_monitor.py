"""Maintain alerts for failed, hanging and slow loads from the load log stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest
from pyspark.sql.streaming import StreamingQuery

from starloft.functions.dates import timestamp_literal
from starloft.operators.merging import make_upsert_merge
from starloft.plans.metadata.monitoring import ENTRY_ORDER, LOAD_KEY
from starloft.session import run_concurrently
from starloft.sources.keyed_tables import BatchUpsert
from starloft.sources.scratch import materialize_with_aggregate
from starloft.sources.warehouse import Warehouse
from starloft.streaming.landing import Landing

LOAD_STATES = "metadata.load_states"
LOAD_WATCHLIST = "metadata.load_watchlist"

LOAD_TIMEOUT_MINUTES = 30

# A batch covers few runs, so co-locate each run's loads while still letting a very large run span many buckets.
_BUCKET_POSITION_EXPR = "shiftleft(bigint(hash(load_id)), 32) | shiftrightunsigned(xxhash64(table_name), 32)"

_merge = make_upsert_merge(LOAD_KEY, ENTRY_ORDER, earliest=["started_at"])
_ALERT_EXPR = f"""CASE WHEN status = 'failed' THEN 'failed'
    WHEN status = 'started' AND clock > logged_at + INTERVAL {LOAD_TIMEOUT_MINUTES} MINUTES THEN 'hanging'
    WHEN status = 'succeeded' AND logged_at > started_at + INTERVAL {LOAD_TIMEOUT_MINUTES} MINUTES THEN 'slow' END"""


def monitor_batch(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert the state of the batch's loads, then re-evaluate alerts for them and for the watchlist.

    The watchlist holds loads that have an alert or are still running. Only these can be affected when the clock
    (the latest log timestamp) advances, so the many loads that succeeded without an alert are not rescanned.
    """
    states_table = warehouse.keyed_table(
        LOAD_STATES, LOAD_KEY, expr(_BUCKET_POSITION_EXPR)
    )
    watchlist = warehouse.table(LOAD_WATCHLIST)
    prev_version = watchlist.current()
    prev_clock = timestamp_literal(watchlist.note("clock"))

    started_at = expr("if(status = 'started', logged_at, NULL)")
    upsert = BatchUpsert(
        states_table, entries.withColumn("started_at", started_at), _merge
    )
    merged_df, clock = materialize_with_aggregate(
        upsert.merged(), greatest(F.max("logged_at"), prev_clock).cast("string")
    )
    loads_df = merged_df
    if prev_version:
        loads_df = loads_df.unionByName(
            watchlist.read(prev_version)
            .drop("alert")
            .join(merged_df, list(LOAD_KEY), "left_anti")
        )
    evaluated_df = loads_df.withColumn("clock", timestamp_literal(clock)).withColumn(
        "alert", expr(_ALERT_EXPR)
    )
    watchlist_df = evaluated_df.drop("clock").where(
        "alert IS NOT NULL OR status = 'started'"
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert.commit(merged_df, warehouse.load_id),
        lambda: watchlist.commit(
            watchlist.stage(watchlist_df), warehouse.load_id, clock=clock
        ),
    )


def start_load_monitor(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Start a query that maintains alerts from `load_log`. Later entries update or clear existing alerts."""
    entries_df = landing.rows(warehouse.spark, "load_log").select(
        *LOAD_KEY, *ENTRY_ORDER, "status"
    )
    return landing.start(
        entries_df, warehouse, LOAD_WATCHLIST, ["load_log"], monitor_batch
    )


def load_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the loads that have an alert as of the last micro-batch."""
    alerts_df = warehouse.read(LOAD_WATCHLIST).where("alert IS NOT NULL")
    return alerts_df.selectExpr(
        *LOAD_KEY,
        "alert",
        "started_at",
        "status AS last_status",
        "logged_at AS last_logged_at",
    )
