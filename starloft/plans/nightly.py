"""End-to-end pipelines that load new data into the sales line table, star schema and marts.

Each pipeline publishes the star schema and marts atomically, after reconciling them with the input.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloft.functions.dates import timestamp_literal
from starloft.operators.key_sets import KeySet
from starloft.operators.quality import QualityError
from starloft.plans.marts import sales as marts
from starloft.plans.marts.monthly import (
    SALES_MART,
    TIER_MART,
    compute_mart_totals,
    refresh_monthly_marts,
)
from starloft.plans.nds.lines import (
    validate_export_stored,
    merge_deliveries,
    merge_export,
)
from starloft.plans.nds.master_data import load_customer_states, load_master_data
from starloft.plans.quality.rules import RULE_RESULTS, run_data_quality_layer
from starloft.plans.sales import (
    SALES_EXPORT,
    SALES_LINES,
    compute_control_totals,
    read_stored_lines,
)
from starloft.plans.staging.deliveries import read_delivered_lines
from starloft.plans.staging.file_loads import MAX_MALFORMED_PERCENT
from starloft.plans.staging.ledger import stage_files, withdraw_files
from starloft.plans.star.sales_star import FACT_SALES, StarSnapshot, refresh_star
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input, stream_input
from starloft.sources.scratch import materialize_with_aggregate
from starloft.sources.warehouse import Warehouse
from starloft.streaming.sales import merge_available_revisions

LAYER_TOTALS = "quality.layer_totals"
WITHDRAWN_LINES = "quality.withdrawn_lines"

# These tables aggregate the entire history, so they are fully rebuilt from the sales line table.
_SUMMARY_MART_BUILDERS = {
    marts.PRODUCT_MART: marts.product_mart,
    marts.CUSTOMER_MART: marts.customer_mart,
    marts.SUPPLIER_MART: marts.supplier_mart,
    marts.MARGIN_MART: marts.gross_margin_mart,
    RULE_RESULTS: run_data_quality_layer,
}


def _carry_through(warehouse: Warehouse, data_dir: str, *required_marts: str) -> None:
    """Refresh the star schema and existing marts from the sales line table, creating any missing `required_marts`."""

    def refresh_star_and_monthly_marts() -> None:
        refresh_star(warehouse)
        refresh_monthly_marts(warehouse, *required_marts)

    jobs = [
        job
        for name, job in _SUMMARY_MART_BUILDERS.items()
        if name in required_marts or warehouse.has(name)
    ]
    with warehouse.all_or_nothing():
        summary_tasks = [
            partial(job, warehouse.spark, data_dir, warehouse.root) for job in jobs
        ]
        run_concurrently(
            warehouse.spark, refresh_star_and_monthly_marts, *summary_tasks
        )


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly load, refresh the star schema, marts and quality results, and return control totals per layer.

    A revision is new if it is missing from the sales line table, regardless of its timestamp. Changes are committed
    only if that table covers the entire export and every layer has the same line count and revenue.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export = read_input(spark, data_dir, SALES_EXPORT)
    with warehouse.all_or_nothing():
        run_concurrently(
            spark,
            lambda: merge_export(warehouse, export),
            lambda: load_master_data(warehouse, data_dir),
        )
        run_concurrently(
            spark,
            lambda: validate_export_stored(warehouse, export),
            lambda: _carry_through(
                warehouse, data_dir, SALES_MART, *_SUMMARY_MART_BUILDERS
            ),
        )
        totals = {
            SALES_LINES: compute_control_totals(read_stored_lines(warehouse)),
            FACT_SALES: compute_control_totals(warehouse.read(FACT_SALES)),
            **{
                name: compute_mart_totals(warehouse.read(name))
                for name in (SALES_MART, marts.MARGIN_MART)
            },
        }
        labeled = [
            df.select(lit(name).alias("table_name"), "*") for name, df in totals.items()
        ]
        return warehouse.publish(
            LAYER_TOTALS,
            reduce(DataFrame.union, labeled),
            list(totals),
            check=_validate_layer_totals,
        )


def _validate_layer_totals(totals: DataFrame) -> None:
    layers = totals.collect()
    if len({(layer.line_count, layer.revenue) for layer in layers}) > 1:
        raise QualityError(
            f"The layers don't add up: {[layer.asDict() for layer in layers]}"
        )


def integrate_sources_into_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    streamed_from: str = "2024-12-01",
) -> DataFrame:
    """Merge the export, stream and delivered files into the sales line table, and build the star schema and sales mart.

    Revisions received on or after `streamed_from` are read as a stream. Files must pass the quality gate. Returns the
    fact table with each line's source feed or file.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    export = read_input(spark, data_dir, SALES_EXPORT)

    def merge_revisions() -> None:
        merge_export(warehouse, export.where(_is_received_between(None, streamed_from)))
        merge_available_revisions(
            warehouse,
            stream_input(spark, data_dir, SALES_EXPORT).where(
                _is_received_between(streamed_from, None)
            ),
        )

    run_concurrently(
        spark,
        merge_revisions,
        lambda: stage_files(
            warehouse, read_delivered_lines(spark, data_dir), MAX_MALFORMED_PERCENT
        ),
        lambda: load_master_data(warehouse, data_dir),
    )
    with warehouse.all_or_nothing():
        merge_deliveries(warehouse)
        validate_export_stored(warehouse, export)
        _carry_through(warehouse, data_dir, SALES_MART)
    star = StarSnapshot(warehouse)
    attributes = ["tier", "brand", "region"]
    fact = star.with_attributes(star.fact(), attributes)
    return fact.select(
        "line_id", "source_name", "revision", "order_id", "date_key", *attributes, "net"
    )


def apply_load(
    warehouse: Warehouse, data_dir: str, revisions: DataFrame, changes: DataFrame
) -> None:
    """Apply one load of revisions and customer changes to all layers, recomputing only the affected months."""
    with warehouse.all_or_nothing():
        load_tasks = lambda: merge_export(
            warehouse, revisions
        ), lambda: load_customer_states(warehouse, changes)
        run_concurrently(warehouse.spark, *load_tasks)
        validate_export_stored(warehouse, revisions)
        _carry_through(warehouse, data_dir, TIER_MART)


def refresh_marts_incrementally(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_starts: Sequence[str] = ("2024-12-31", "2025-01-01"),
) -> DataFrame:
    """Load sales and customer changes incrementally by arrival time, and return a tier mart snapshot after each load.

    The first load covers everything received before the first of `load_starts`. Each snapshot matches a full rebuild.
    """
    root = Warehouse(spark, warehouse_dir).root
    load_master_data(Warehouse(spark, root), data_dir, with_customers=False)
    feeds = [
        read_input(spark, data_dir, name) for name in (SALES_EXPORT, "customer_changes")
    ]
    snapshots = []
    for load_no, period in enumerate(pairwise([None, *load_starts, None]), 1):
        warehouse = Warehouse(spark, root)
        apply_load(
            warehouse,
            data_dir,
            *[feed.where(_is_received_between(*period)) for feed in feeds],
        )
        snapshots.append(
            warehouse.read(TIER_MART).select(lit(load_no).alias("load_no"), "*")
        )
    return reduce(DataFrame.union, snapshots)


def _is_received_between(start: str | None, end: str | None) -> Column:
    start_filter = (
        col("received_at") >= timestamp_literal(start) if start else lit(True)
    )
    return (
        start_filter & (col("received_at") < timestamp_literal(end))
        if end
        else start_filter
    )


def withdraw_delivery(
    warehouse: Warehouse, data_dir: str, name_substring: str
) -> DataFrame:
    """Atomically roll back files whose name contains `name_substring` in all layers, and return each line's outcome.

    Overwritten rows are restored from the stored tables. Later runs don't reload the withdrawn deliveries.
    """
    file_filter = col("file_name").contains(name_substring)
    old_cols = (
        "file_name AS withdrawn_file",
        "revision AS old_revision",
        "net AS old_net",
    )
    before, count = materialize_with_aggregate(
        read_stored_lines(warehouse)
        .where(file_filter)
        .selectExpr("line_id", *old_cols),
        F.count("*"),
    )
    with warehouse.all_or_nothing(), warehouse.log.record(
        warehouse.load_id, "stage.withdrawal"
    ) as outcome:
        outcome.details = {"withdrawn": name_substring}
        withdraw_files(warehouse, file_filter)
        merge_deliveries(warehouse)
        _carry_through(warehouse, data_dir)
        after = KeySet(before.select("line_id"), count).matching(
            warehouse.read(FACT_SALES)
        )
        changes = before.join(after.hint("merge"), "line_id", "left").selectExpr(
            *before.columns,
            "nvl2(revision, 'restored', 'removed') AS outcome",
            f"if(source_name IN ('export', 'stream'), '{SALES_EXPORT}', source_name) AS source_name",
            *("revision", "order_month", "net"),
        )
        withdrawn_lines = warehouse.publish(
            WITHDRAWN_LINES, changes, [SALES_LINES, FACT_SALES], replacing=()
        )
    return withdrawn_lines.where(col("withdrawn_file").contains(name_substring))


def withdraw_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    delivery: str | int = "20250312",
) -> DataFrame:
    """Build the sales mart from the export and all files, then roll back one day's files with `withdraw_delivery`."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.all_or_nothing():
        run_concurrently(
            spark,
            lambda: merge_export(warehouse, read_input(spark, data_dir, SALES_EXPORT)),
            lambda: stage_files(warehouse, read_delivered_lines(spark, data_dir)),
            lambda: load_master_data(warehouse, data_dir),
        )
        merge_deliveries(warehouse)
        _carry_through(warehouse, data_dir, SALES_MART)
    return withdraw_delivery(Warehouse(spark, warehouse.root), data_dir, str(delivery))
