"""The customer master table, maintained from the customer system's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from starloft.functions.dates import period_start, within_months
from starloft.operators.merging import make_upsert_merge
from starloft.plans.sales import CHANGE_ORDER
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

CUSTOMER_MASTER = "nds.customer_master"

MASTER_COLUMNS = (
    "customer_id",
    "change_id",
    "changed_at",
    "full_name",
    "email",
    "phone",
    "city_id",
    "tier",
)
# Remaining columns of the latest change, stored but not returned by `get_active_customers`.
RECORD_COLUMNS = ("birth_date", "received_at", "is_deleted")
_merge = make_upsert_merge(["customer_id"], CHANGE_ORDER, earliest=["first_changed_at"])


def apply_customer_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert a batch of changes. Deletes leave a tombstone so a late-arriving older change can't undo them."""
    batch = changes.selectExpr(
        *MASTER_COLUMNS, "changed_at AS first_changed_at", *RECORD_COLUMNS
    )
    warehouse.upsert(
        CUSTOMER_MASTER, ["customer_id"], batch, _merge, ["customer_changes"]
    )


def get_active_customers(warehouse: Warehouse) -> DataFrame:
    """Return the stored customers, excluding soft-deleted ones."""
    return (
        warehouse.read(CUSTOMER_MASTER)
        .where("NOT is_deleted")
        .select(*MASTER_COLUMNS, "first_changed_at")
    )


def load_customers_to_nds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the full change feed in yearly batches by `received_at` and return the active customers."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes = read_input(spark, data_dir, "customer_changes")
    years = sorted(
        changes.agg(
            collect_set(period_start("received_at", "year").cast("string"))
        ).first()[0]
    )
    # Run one batch even if the feed is empty, so that the table is created.
    for batch in [
        changes.where(within_months("received_at", year, 12)) for year in years
    ] or [changes]:
        apply_customer_changes(warehouse, batch)
    return get_active_customers(warehouse)
