"""Maintain the SCD Type 2 history of loyalty tiers from the customer change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloft.operators.dimensions import build_scd2_history
from starloft.operators.merging import make_upsert_merge
from starloft.session import run_concurrently
from starloft.sources.keyed_tables import BatchUpsert
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse
from starloft.streaming.landing import Landing

TIER_CHANGES = "nds.tier_changes"
TIER_HISTORY = "dds.dim_tier_history"

_VERSION_COLUMNS = ("customer_id", "valid_from", "valid_to", "tier", "change_id")


def apply_tier_batch(warehouse: Warehouse, changes: DataFrame) -> None:
    """Rebuild the tier history for only the customers in the batch, using all of their changes.

    No-op changes are stored too, because a late-arriving change can turn them into tier transitions.
    """
    changes_table, history_table = (
        warehouse.keyed_table(name, ["customer_id"], row_id=["change_id"])
        for name in (TIER_CHANGES, TIER_HISTORY)
    )
    upsert = BatchUpsert(
        changes_table,
        changes,
        make_upsert_merge(["customer_id", "changed_at"], ["change_id"]),
    )
    merged_df = materialize(upsert.merged())
    history_df = build_scd2_history(
        merged_df, ["customer_id"], ["tier"], "changed_at", "change_id", "is_deleted"
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert.commit(merged_df, warehouse.load_id),
        lambda: upsert.commit(
            history_df.select(*_VERSION_COLUMNS), warehouse.load_id, history_table
        ),
    )


def start_tier_history(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Stream `customer_changes` into the tier history. Late-arriving changes split or merge existing versions."""
    columns = "customer_id", "changed_at", "change_id", "is_deleted", "tier"
    changes_df = landing.rows(warehouse.spark, "customer_changes").select(*columns)
    return landing.start(
        changes_df, warehouse, TIER_HISTORY, ["customer_changes"], apply_tier_batch
    )


def tier_history(warehouse: Warehouse) -> DataFrame:
    """Return the tier history as of the last micro-batch."""
    return warehouse.read(TIER_HISTORY).select(*_VERSION_COLUMNS)
