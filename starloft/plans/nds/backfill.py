"""Batched backfill of the line table that can resume after an interruption at any point."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloft.functions.dates import half_year_start, within_months
from starloft.functions.money import MONEY_TYPE
from starloft.plans.nds.lines import conform_to_line_schema, get_line_table, merge_lines
from starloft.plans.sales import (
    SALES_LINES,
    compute_control_totals,
    with_derived_columns,
)
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.keyed_tables import KeyedTable, BatchUpsert
from starloft.sources.tables import Version
from starloft.sources.warehouse import Warehouse

_LOAD_PREFIX = "backfill-"


class SimulatedCrash(BaseException):
    """Simulates a killed process. It bypasses `except Exception` handlers, so no outcome is logged."""


def backfill_lines(
    warehouse: Warehouse,
    revisions: DataFrame,
    after_write: Callable[[int, int], None] | None = None,
) -> None:
    """Upsert revisions chronologically in half-year batches by `received_at`, skipping completed batches.

    A batch becomes visible only when it is committed, together with its metrics. `after_write` is called just
    before the commit, with the batch number and the total batch count.
    """
    table = get_line_table(warehouse)
    batches = sorted(
        revisions.groupBy(half_year_start("received_at").cast("string"))
        .count()
        .collect()
    )
    completed_load_ids = warehouse.log.succeeded_loads(
        SALES_LINES, [_LOAD_PREFIX + start for start, _ in batches]
    )
    for batch_number, (batch_start, rows_read) in enumerate(batches, 1):
        load_id = _LOAD_PREFIX + batch_start
        if load_id in completed_load_ids:
            continue
        with warehouse.log.record(load_id, SALES_LINES, ["sales_flat"]) as outcome:
            if table.storage.note("last_batch") != load_id:
                staged_version, batch_metrics = _stage_batch(
                    table, revisions.where(within_months("received_at", batch_start, 6))
                )
                if after_write:
                    after_write(batch_number, len(batches))
                table.storage.commit(
                    staged_version, load_id, last_batch=load_id, figures=batch_metrics
                )
            outcome.row_count, outcome.details = rows_read, table.storage.note(
                "figures"
            )


def _stage_batch(table: KeyedTable, batch: DataFrame) -> tuple[Version, dict]:
    upsert = BatchUpsert(table, conform_to_line_schema(batch, "export"), merge_lines)
    staged_version, change_counts = run_concurrently(
        batch.sparkSession,
        upsert.stage_merged,
        lambda: upsert.count_changes(["revision"]),
    )
    totals = compute_control_totals(
        with_derived_columns(table.read(staged_version))
    ).first()
    return staged_version, change_counts | {
        "table_lines": totals.line_count,
        "table_net": str(totals.revenue),
    }


def build_backfill_report(warehouse: Warehouse) -> DataFrame:
    """Summarize each batch from the load log: attempts, rows read, lines changed and resulting table totals."""
    entries = warehouse.log.read().where(col("load_id").startswith(_LOAD_PREFIX))
    return entries.groupBy(
        expr(f"date(substr(load_id, {len(_LOAD_PREFIX) + 1})) AS batch_start")
    ).agg(
        expr("int(count_if(status = 'started')) AS attempts"),
        expr("max(row_count) AS rows_read"),
        expr("max(bigint(details.inserted)) AS inserted_lines"),
        expr("max(bigint(details.updated)) AS updated_lines"),
        expr("max(bigint(details.table_lines)) AS table_lines"),
        expr(f"max(CAST(details.table_net AS {MONEY_TYPE})) AS table_net"),
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_in_batch: int = 3,
) -> DataFrame:
    """Simulate a crash between writing and committing a batch, resume the backfill, and return its report.

    The restart relies only on state persisted in the warehouse. If there are fewer than `stop_in_batch` batches,
    the crash occurs in the last one.
    """

    def inject_crash(batch_number: int, batch_count: int) -> None:
        if batch_number == min(stop_in_batch, batch_count):
            raise SimulatedCrash

    initial_warehouse = Warehouse(spark, warehouse_dir)
    with suppress(SimulatedCrash):
        backfill_lines(
            initial_warehouse,
            read_input(spark, data_dir, "sales_flat"),
            after_write=inject_crash,
        )
    restarted_warehouse = Warehouse(spark, initial_warehouse.root)
    backfill_lines(restarted_warehouse, read_input(spark, data_dir, "sales_flat"))
    return build_backfill_report(restarted_warehouse)
