"""Master data for the sales star schema: customers, products, suppliers and cities."""

from functools import partial

from pyspark.sql import DataFrame

from starloft.operators.merging import make_upsert_merge
from starloft.plans.nds.sales import load_reference_table
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

CUSTOMER_STATES = "nds.customer_states"
CATALOGUE = "nds.catalogue"

# Change feed columns required by the star schema. Names and contact details stay in the customer master.
STATE_COLUMNS = (
    "change_id",
    "customer_id",
    "changed_at",
    "is_deleted",
    "city_id",
    "tier",
)


def load_customer_states(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert deduplicated customer changes, keeping no-ops because a late-arriving change can make them significant."""
    states = changes.select(*STATE_COLUMNS)
    warehouse.upsert(
        CUSTOMER_STATES, ["change_id"], states, DataFrame.distinct, ["customer_changes"]
    )


def load_master_data(
    warehouse: Warehouse, data_dir: str, with_customers: bool = True
) -> None:
    """Load each product's latest snapshot, suppliers, cities and, optionally, customer changes into the NDS."""
    read_source = partial(read_input, warehouse.spark, data_dir)
    merge_latest = make_upsert_merge(["product_id"], ["snapshot_date"])
    load_tasks = [
        lambda: warehouse.upsert(
            CATALOGUE,
            ["product_id"],
            read_source("product_snapshots"),
            merge_latest,
            ["product_snapshots"],
        ),
        lambda: load_reference_table(warehouse, data_dir, "supplier_register"),
        lambda: load_reference_table(warehouse, data_dir, "cities"),
    ]
    if with_customers:
        load_tasks.append(
            lambda: load_customer_states(warehouse, read_source("customer_changes"))
        )
    run_concurrently(warehouse.spark, *load_tasks)
