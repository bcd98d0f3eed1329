"""Compaction and archival of staged sales revisions without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, struct

from starloft.functions.dates import (
    half_year_start,
    month_start,
    timestamp_literal,
    within_months,
)
from starloft.functions.money import money_sum, net_amount
from starloft.operators.cleaning import deduplicate
from starloft.operators.quality import require_key_integrity
from starloft.operators.skew import lookup_join
from starloft.plans.sales import SALES_EXPORT
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input, hash_source_position
from starloft.sources.schemas import SALES_FLAT
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

STAGED_REVISIONS = "staging.sales_revisions"
ARCHIVED_REVISIONS = "archive.sales_revisions"
DROPPED_DUPLICATES = "quality.dropped_copies"

_REVISION_KEY = ["line_id", "revision"]


def stage_revisions(warehouse: Warehouse, export: DataFrame) -> None:
    """Append all rows of revisions not yet staged or archived, in one batch per half-year of `received_at`."""
    existing_tables = [
        warehouse.read(name)
        for name in (STAGED_REVISIONS, ARCHIVED_REVISIONS)
        if warehouse.has(name)
    ]
    if existing_tables:
        export = export.select("*", hash_source_position())
        for table in existing_tables:
            export = lookup_join(
                export,
                table.select(_REVISION_KEY).distinct(),
                _REVISION_KEY,
                ["source_row"],
                "left_anti",
            )
        export = materialize(export)
    rows = export.select(
        *SALES_FLAT.names, month_start("received_at").alias("received_month")
    )
    batch_starts = sorted(
        rows.agg(collect_set(half_year_start("received_at").cast("string"))).first()[0]
    )
    for batch in [
        rows.where(within_months("received_at", start, 6)) for start in batch_starts
    ] or [rows]:
        options = {
            "partition_by": "received_month",
            "replacing": (),
            "clustered": False,
        }
        warehouse.publish(STAGED_REVISIONS, batch, [SALES_EXPORT], **options)


def compact_and_archive_revisions(warehouse: Warehouse, retention_days: int) -> None:
    """Deduplicate staging, archive revisions superseded before the retention cutoff, and compact small files.

    Staging and archive are committed atomically, after validating that together they hold every revision exactly once.
    """
    original = warehouse.read(STAGED_REVISIONS)
    cutoff = original.agg(
        expr(f"string(max(received_at) - INTERVAL {retention_days} DAYS)")
    ).first()[0]
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    latest_at_cutoff = (
        original.where(is_before_cutoff)
        .groupBy("line_id")
        .agg(F.max("revision").alias("settled"))
    )
    deduped = materialize(deduplicate(original, _REVISION_KEY, ["received_at"]))
    joined = lookup_join(
        deduped.select(*_REVISION_KEY, "received_at"),
        latest_at_cutoff,
        ["line_id"],
        _REVISION_KEY,
    )
    superseded = materialize(
        joined.where(is_before_cutoff & expr("revision < settled")).select(
            _REVISION_KEY
        )
    )
    retained, archived = (
        deduped.join(superseded, _REVISION_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    row_deltas = original.selectExpr("received_month", "1L AS rows").union(
        deduped.selectExpr("received_month", "-1L")
    )
    duplicate_counts = (
        row_deltas.groupBy("received_month")
        .agg(F.sum("rows").alias("dropped_copies"))
        .where("dropped_copies > 0")
    )

    inputs = [STAGED_REVISIONS]
    options = {"partition_by": "received_month"}
    with warehouse.all_or_nothing(), warehouse.log.record(
        warehouse.load_id, "stage.tidy", inputs
    ) as outcome:
        staging, archive, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(STAGED_REVISIONS, retained, inputs, **options),
            lambda: warehouse.publish(
                ARCHIVED_REVISIONS, archived, inputs, replacing=(), **options
            ),
            lambda: warehouse.publish(
                DROPPED_DUPLICATES, duplicate_counts, inputs, replacing=()
            ),
        )
        key = struct(*_REVISION_KEY).alias("line_revision")
        require_key_integrity(
            {
                "line_revision": (
                    staging.union(archive).select(key),
                    [original.select(key)],
                )
            }
        )
        outcome.details = {
            "files_before": len(original.inputFiles()),
            "files_after": len(staging.inputFiles()),
        }


def archive_and_compact_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    retention_days: int = 90,
) -> DataFrame:
    """Stage, compact and archive revisions, then report dropped, archived and retained rows per `received_month`."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage_revisions(warehouse, read_input(spark, data_dir, SALES_EXPORT))
    compact_and_archive_revisions(warehouse, retention_days)
    rows = warehouse.read(DROPPED_DUPLICATES)
    for label, table_name in (
        ("archived", ARCHIVED_REVISIONS),
        ("kept", STAGED_REVISIONS),
    ):
        amounts = warehouse.read(table_name).select(
            "received_month", net_amount().alias(label)
        )
        rows = rows.unionByName(amounts, allowMissingColumns=True)
    return rows.groupBy("received_month").agg(
        expr(
            "zeroifnull(sum(dropped_copies)) + count(archived) + count(kept) AS rows_before"
        ),
        expr("zeroifnull(sum(dropped_copies)) AS dropped_copies"),
        *[count(label).alias(f"{label}_rows") for label in ("archived", "kept")],
        *[money_sum(label).alias(f"{label}_net") for label in ("archived", "kept")],
    )
