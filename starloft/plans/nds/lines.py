"""The consolidated table of current order lines, loaded from the sales export, the stream and delivered CSV files.

The highest revision of each line takes precedence. Ties are broken in favor of CSV records, then the latest file, then
the last record in that file. Each row stores its provenance, so the result is independent of load order. When a CSV
record overrides an exported row, that row is stored alongside it so it can be restored if the file is withdrawn.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starloft.functions.money import net_amount
from starloft.operators.quality import require_none
from starloft.operators.skew import lookup_join
from starloft.plans.sales import SALES_EXPORT, SALES_LINES
from starloft.plans.staging.deliveries import RECORD_PRECEDENCE, read_delivered_lines
from starloft.plans.staging.ledger import (
    DELIVERIES,
    RECORD_KEY,
    STAGED_RECORDS,
    read_ledger,
    stage_files,
)
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input, hash_source_position
from starloft.sources.keyed_tables import KeyedTable, BatchUpsert
from starloft.sources.schemas import COUNT, SALES_FLAT, SALES_RECORD, TEXT
from starloft.sources.scratch import materialize, materialize_with_aggregate
from starloft.sources.warehouse import Warehouse

MERGED_DELIVERIES = "metadata.merged_deliveries"

_RECORD_LOCATION_SCHEMA = (
    StructType().add("file_name", TEXT).add("source", TEXT).add("line_no", COUNT)
)
# Column order matters: a struct of these columns sorts by record precedence.
_RECORD_COLUMNS = [
    *RECORD_PRECEDENCE,
    "feed",
    *[name for name in SALES_FLAT.names if name not in ("line_id", "revision")],
]


def get_line_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(SALES_LINES, ["line_id"])


def merge_lines(rows: DataFrame) -> DataFrame:
    """Return the highest-precedence row per line, with any `overridden` export row and the earliest received time."""
    is_csv_record = isnotnull("file_name")
    candidates = rows.groupBy("line_id").agg(
        F.max(when(is_csv_record, struct(*_RECORD_COLUMNS))).alias("delivered"),
        F.max(
            when(is_csv_record, col("overridden")).otherwise(struct(*_RECORD_COLUMNS))
        ).alias("exported"),
        F.min("first_received_at").alias("first_received_at"),
    )
    overridden_expr = "if(delivered > exported, exported, NULL) AS overridden"
    resolved_lines = candidates.withColumn("winner", greatest("delivered", "exported"))
    return resolved_lines.selectExpr(
        "line_id", "winner.*", "first_received_at", overridden_expr
    )


def conform_to_line_schema(rows: DataFrame, feed: str) -> DataFrame:
    """Conform exported revisions or staged records to the line table schema, filling missing columns with nulls."""
    missing_fields = [
        field
        for field in [*SALES_FLAT, *_RECORD_LOCATION_SCHEMA]
        if field.name not in rows.columns
    ]
    rows = rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return _with_empty_overridden(
        rows.withColumns({"feed": lit(feed), "first_received_at": col("received_at")})
    )


def _with_empty_overridden(rows: DataFrame) -> DataFrame:
    null_struct = lit(None).cast(rows.select(_RECORD_COLUMNS).schema.simpleString())
    return rows.select(
        "line_id",
        *_RECORD_COLUMNS,
        "first_received_at",
        null_struct.alias("overridden"),
    )


def _read_lines_in_id_range(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Read the stored lines within the `line_id` range of `revisions`, letting the scan skip files outside it."""
    min_id, max_id = revisions.agg(F.min("line_id"), F.max("line_id")).first()
    return warehouse.read(SALES_LINES).where(col("line_id").between(min_id, max_id))


def merge_export(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Upsert new or changed lines from `revisions`, which must be read directly from the export files.

    Change detection uses only IDs, revisions and timestamps, so the merge is idempotent and order-independent.
    """
    if warehouse.has(SALES_LINES):
        incoming_lines = revisions.groupBy("line_id").agg(
            expr("max(revision) AS best"), expr("min(received_at) AS since")
        )
        is_up_to_date = "nvl2(file_name, overridden.revision, revision) >= best AND first_received_at <= since"
        joined_lines = incoming_lines.join(
            _read_lines_in_id_range(warehouse, revisions).hint("merge"),
            "line_id",
            "left",
        )
        changed_ids = materialize(
            joined_lines.where(f"({is_up_to_date}) IS NOT TRUE").select("line_id")
        )
        revisions = lookup_join(
            revisions.select("*", hash_source_position()),
            changed_ids,
            ["line_id"],
            ["source_row"],
            "left_semi",
        )
    warehouse.upsert(
        SALES_LINES,
        ["line_id"],
        conform_to_line_schema(revisions, "export"),
        merge_lines,
        [SALES_EXPORT],
    )


def validate_export_stored(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Raise unless each exported line's highest revision is stored with the same net amount or has been superseded."""
    comparison_columns = "revision", net_amount().alias("net")
    exported_lines = revisions.groupBy("line_id").agg(
        F.max(struct(*comparison_columns)).alias("exported")
    )
    stored_lines = (
        _read_lines_in_id_range(warehouse, revisions)
        .select("line_id", *comparison_columns, "file_name")
        .hint("merge")
    )
    matches_export = (
        "revision = exported.revision AND (net = exported.net OR file_name IS NOT NULL)"
    )
    mismatched_lines = exported_lines.join(stored_lines, "line_id", "left").where(
        f"(revision > exported.revision OR {matches_export}) IS NOT TRUE"
    )
    require_none(mismatched_lines, "The line table differs from the export")


def merge_deliveries(warehouse: Warehouse) -> None:
    """Sync the line table with staging and log the number of inserted and updated lines.

    Lines from a replaced, rejected or withdrawn file revert to the highest-precedence remaining row, or are
    deleted if none remains.
    """
    table = get_line_table(warehouse)
    staged_deliveries = (
        read_ledger(warehouse).where("status = 'staged'").select("file_name", "load_no")
    )
    merged_deliveries = (
        warehouse.read(MERGED_DELIVERIES)
        if warehouse.has(MERGED_DELIVERIES)
        else staged_deliveries.limit(0)
    )
    pending_loads = (
        staged_deliveries.subtract(merged_deliveries)
        .agg(collect_set(col("load_no").cast("string")))
        .first()[0]
    )
    staged_records = warehouse.table(STAGED_RECORDS).read(partitions=pending_loads)
    with warehouse.all_or_nothing(), warehouse.log.record(
        warehouse.load_id, SALES_LINES, [STAGED_RECORDS]
    ) as outcome:
        if warehouse.has(MERGED_DELIVERIES):
            _roll_back_deliveries(
                warehouse, merged_deliveries.subtract(staged_deliveries)
            )
        upsert = BatchUpsert(
            table, conform_to_line_schema(staged_records, "csv"), merge_lines
        )
        version, outcome.details, _ = run_concurrently(
            warehouse.spark,
            lambda: table.storage.commit(upsert.stage_merged(), warehouse.load_id),
            lambda: upsert.count_changes(RECORD_PRECEDENCE),
            lambda: warehouse.publish(
                MERGED_DELIVERIES, staged_deliveries, [DELIVERIES]
            ),
        )
        outcome.row_count = version.rows_written


def _roll_back_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    files, file_count = materialize_with_aggregate(
        deliveries.select("file_name").distinct(), count("*")
    )
    if not file_count:
        return
    table = get_line_table(warehouse)
    affected_lines = materialize(
        lookup_join(table.read(), files, ["file_name"], ["line_id"], "left_semi")
    )
    exported_lines = affected_lines.where("overridden IS NOT NULL").select(
        "line_id", "overridden.*", "first_received_at"
    )
    staged_records = lookup_join(
        warehouse.read(STAGED_RECORDS),
        affected_lines.select("line_id"),
        ["line_id"],
        RECORD_KEY,
        "left_semi",
    )
    restored_lines = merge_lines(
        _with_empty_overridden(exported_lines).unionByName(
            conform_to_line_schema(staged_records, "csv")
        )
    )
    BatchUpsert(table, affected_lines, merge_lines).commit(
        restored_lines, warehouse.load_id
    )


def upsert_csv_into_nds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the sales export and the delivered files into the line table, and return that table."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: stage_files(warehouse, read_delivered_lines(spark, data_dir)),
        lambda: merge_export(warehouse, read_input(spark, data_dir, SALES_EXPORT)),
    )
    merge_deliveries(warehouse)
    source_name = coalesce("file_name", lit(SALES_EXPORT)).alias("source_name")
    return warehouse.read(SALES_LINES).select(*SALES_RECORD.names, source_name)
