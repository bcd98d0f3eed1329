"""Incremental upserts into a month-partitioned fact table, rewriting only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_union, col, collect_set, lit

from starloft.functions.dates import timestamp_literal
from starloft.plans.sales import get_latest_revisions
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize, materialize_with_aggregate
from starloft.sources.tables import format_partition_name
from starloft.sources.warehouse import Warehouse

FACT_LINES = "dds.fact_lines"

_COLUMNS = (
    "line_id",
    "revision",
    "order_id",
    "product_id",
    "quantity",
    "net",
    "order_month",
    "load_no",
)


def apply_to_fact(
    warehouse: Warehouse, revisions: DataFrame, load_no: int
) -> DataFrame:
    """Upsert one batch of revisions and return the fact table.

    A stored line is updated only by a higher revision. Month partitions that upserted rows enter or leave are
    rewritten; from all other partitions, only line ids and revisions are read.
    """
    rows = (
        get_latest_revisions(revisions)
        .withColumn("load_no", lit(load_no))
        .select(*_COLUMNS)
    )
    affected_months = None
    if warehouse.has(FACT_LINES):
        table = warehouse.table(FACT_LINES)
        incoming = materialize(rows)
        existing = table.read().join(incoming, "line_id", "left_semi")
        existing = existing.select(
            "line_id",
            col("revision").alias("held"),
            format_partition_name("order_month").alias("old_month"),
        )
        newer_revisions = incoming.join(existing, "line_id", "left").where(
            "held IS NULL OR revision > held"
        )
        months_agg = array_union(
            collect_set(format_partition_name("order_month")), collect_set("old_month")
        )
        upserts, affected_months = materialize_with_aggregate(
            newer_revisions, months_agg
        )
        rows = (
            table.read(partitions=affected_months)
            .join(upserts, "line_id", "left_anti")
            .union(upserts.select(*_COLUMNS))
        )
    return warehouse.publish(
        FACT_LINES,
        rows,
        ["sales_flat"],
        partition_by="order_month",
        replacing=affected_months,
    )


def refresh_fact_incrementally(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_starts: Sequence[str] = ("2024-12-01", "2025-01-01"),
) -> DataFrame:
    """Upsert the export in batches by `received_at`: one before the first of `load_starts`, then one starting at each.

    The result matches a full rebuild except for `load_no`, which records the load that supplied each row.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    remaining = read_input(spark, data_dir, "sales_flat")
    for load_no, next_start in enumerate(load_starts, 1):
        in_batch = col("received_at") < timestamp_literal(next_start)
        apply_to_fact(warehouse, remaining.where(in_batch), load_no)
        remaining = remaining.where(~in_batch)
    return apply_to_fact(warehouse, remaining, len(load_starts) + 1)
