"""Point-in-time links from sales facts to customer changes, with repairs for late-arriving changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from starloft.operators.as_of import History
from starloft.plans.sales import CHANGE_ORDER, read_customer_lines
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize_with_aggregate
from starloft.sources.tables import format_partition_name
from starloft.sources.warehouse import Warehouse

CUSTOMER_LINKS = "dds.fact_customer_links"
LINK_REPAIRS = "quality.customer_link_repairs"

_LINE = ("line_id", "customer_id", "ordered_at", "order_month")


def build_change_history(changes: DataFrame) -> History:
    """Build the history of all customer changes, including deletes, with their tier and arrival time."""
    states = changes.selectExpr(
        "customer_id", *CHANGE_ORDER, "tier", "received_at AS known_since"
    )
    return History.of_changes(states, "customer_id", CHANGE_ORDER)


def store_initial_links(
    warehouse: Warehouse, lines: DataFrame, history: History
) -> None:
    """Publish each line's link to the change effective at order time, among those known when the line arrived."""
    lines = lines.select(*_LINE, "received_at")
    joined = history.as_known(
        lines,
        "line_id",
        at="ordered_at",
        known_by="received_at",
        known_since="known_since",
    )
    links = joined.select(*_LINE, "change_id", "tier")
    warehouse.publish(
        CUSTOMER_LINKS,
        links,
        ["sales_flat", "customer_changes"],
        partition_by="order_month",
    )


def repair_links(warehouse: Warehouse, history: History) -> DataFrame:
    """Relink stored lines that now resolve to a different change, and return their old and new links.

    Only month partitions that contain a stale link are rewritten.
    """
    table = warehouse.table(CUSTOMER_LINKS)
    existing = table.read().withColumnsRenamed(
        {"change_id": "old_change_id", "tier": "old_tier"}
    )
    relinked = history.as_of(existing, "line_id", "ordered_at")
    months_agg = collect_set(format_partition_name("order_month"))
    updates, affected_months = materialize_with_aggregate(
        relinked.where("NOT change_id <=> old_change_id"), months_agg
    )

    inputs = [CUSTOMER_LINKS, "customer_changes"]
    link_exprs = (
        "old_change_id",
        "change_id AS new_change_id",
        "old_tier",
        "tier AS new_tier",
    )
    repairs = warehouse.publish(
        LINK_REPAIRS,
        updates.selectExpr("line_id", "customer_id", "ordered_at", *link_exprs),
        inputs,
    )
    unchanged = table.read(partitions=affected_months).join(
        updates, "line_id", "left_anti"
    )
    rows = unchanged.union(updates.select(unchanged.columns))
    warehouse.publish(
        CUSTOMER_LINKS,
        rows,
        inputs,
        partition_by="order_month",
        replacing=affected_months,
    )
    return repairs


def repair_late_customer_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find and relink lines whose customer link is stale because of a late-arriving change.

    If the links table doesn't exist, it is first backfilled with the links as they would have been at load time.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = build_change_history(read_input(spark, data_dir, "customer_changes"))
    if not warehouse.has(CUSTOMER_LINKS):
        store_initial_links(warehouse, read_customer_lines(spark, data_dir), history)
    return repair_links(warehouse, history)
