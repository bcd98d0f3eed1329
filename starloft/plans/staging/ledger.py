"""The file ingestion ledger, kept in sync with the staging and quarantine tables.

A delivery is identified by its path relative to the delivery folder and a fingerprint of its records. Every loader
checks the ledger, so none stages a delivery that is already staged, rejected or withdrawn. A known file name with
different records is a new delivery that replaces the previous one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from starloft.functions.keys import row_checksum
from starloft.operators.quality import require_matching_totals
from starloft.operators.skew import lookup_join
from starloft.session import run_concurrently
from starloft.sources.csv_files import IS_RECORD, parse_records
from starloft.sources.literals import create_literal_df
from starloft.sources.schemas import SALES_RECORD
from starloft.sources.scratch import materialize, materialize_with_aggregate
from starloft.sources.warehouse import Warehouse

DELIVERIES = "metadata.deliveries"
STAGED_RECORDS = "staging.sales_records"
MALFORMED_RECORDS = "quarantine.sales_records"

FINGERPRINT_COLUMNS = ["file_name", "record_count", "checksum"]
RECORD_KEY = ("source", "line_no")

_LEDGER_SCHEMA = "file_name string, load_no int, record_count long, malformed_count long, checksum decimal(38), status string"
_PROVENANCE_COLUMNS = ("load_no", "load_id", "file_name", "source", "line_no")


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per file and load that ingested its records. `status` is 'staged', 'refused' or 'withdrawn'."""
    return (
        warehouse.read(DELIVERIES)
        if warehouse.has(DELIVERIES)
        else create_literal_df(warehouse.spark, [], _LEDGER_SCHEMA)
    )


def get_known_files(warehouse: Warehouse) -> DataFrame:
    """Aggregate the ledger to one row per file, including files that were streamed across several loads."""
    sums = [
        F.sum(name).alias(name)
        for name in ("record_count", "malformed_count", "checksum")
    ]
    return (
        read_ledger(warehouse)
        .groupBy("file_name")
        .agg(*sums, F.max("status").alias("status"))
    )


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute `FINGERPRINT_COLUMNS` for each file from its numbered lines."""
    checksum = zeroifnull(F.sum(when(expr(IS_RECORD), _record_checksum())))
    return lines.groupBy("file_name").agg(
        expr(f"count_if({IS_RECORD}) AS record_count"), checksum.alias("checksum")
    )


def stage_files(
    warehouse: Warehouse,
    lines: DataFrame,
    max_malformed_percent: int | None = None,
    whole_files: bool = True,
    **notes: object,
) -> DataFrame:
    """Stage new deliveries atomically, committing only if record counts reconcile, and return the staging table.

    A file that exceeds `max_malformed_percent` is rejected and quarantined in full, even if it was previously staged
    without that threshold. If `whole_files` is false, new records under a known file name are appended to the
    existing delivery. Lines of known deliveries are only hashed, not parsed again.
    """
    threshold = 100 if max_malformed_percent is None else max_malformed_percent
    file_status = expr(
        f"if(malformed_count * 100 > record_count * {threshold}, 'refused', 'staged') AS status"
    )
    last_load = warehouse.table(DELIVERIES).current()
    files_to_replace = None
    if last_load:
        files_to_skip = get_known_files(warehouse)
        if max_malformed_percent is not None:
            files_to_skip = files_to_skip.where(
                (col("status") == "withdrawn") | (col("status") == file_status)
            )
        pending = materialize(
            compute_file_fingerprints(lines)
            .join(files_to_skip, FINGERPRINT_COLUMNS, "left_anti")
            .select("file_name")
        )
        lines = lookup_join(lines, pending, ["file_name"], RECORD_KEY, "left_semi")
        files_to_replace = pending if whole_files else None

    audit_columns = {
        "load_no": lit(last_load.number + 1 if last_load else 1),
        "load_id": lit(warehouse.load_id),
    }
    records = (
        parse_records(lines, SALES_RECORD)
        .drop("text")
        .withColumns(audit_columns | {"checksum": _record_checksum()})
    )
    if max_malformed_percent is None:
        records = records.withColumn("raw_line", expr("nvl2(reason, raw_line, NULL)"))
    records = materialize(records)
    agg_exprs = map(
        expr,
        (
            "count(1) AS record_count",
            "count(reason) AS malformed_count",
            "sum(checksum) AS checksum",
        ),
    )
    entries = (
        records.groupBy("file_name", "load_no").agg(*agg_exprs).select("*", file_status)
    )
    if max_malformed_percent is not None:
        rejected = materialize(
            entries.where("status = 'refused'").selectExpr(
                "file_name", "'refused_file' AS refusal"
            )
        )
        records = lookup_join(records, rejected, ["file_name"], RECORD_KEY, "left")
        records = records.withColumn("reason", coalesce("reason", "refusal"))

    retained = (
        read_ledger(warehouse)
        if files_to_replace is None
        else read_ledger(warehouse).join(files_to_replace, "file_name", "left_anti")
    )
    rows_by_table = {
        STAGED_RECORDS: records.where("reason IS NULL").select(
            *_PROVENANCE_COLUMNS, *SALES_RECORD.names
        ),
        MALFORMED_RECORDS: records.where("reason IS NOT NULL").select(
            *_PROVENANCE_COLUMNS, "raw_line", "reason", "bad_fields"
        ),
    }
    _publish_staging_tables(
        warehouse,
        retained.unionByName(entries),
        rows_by_table,
        files_to_replace,
        **notes,
    )
    return warehouse.read(STAGED_RECORDS)


def withdraw_files(warehouse: Warehouse, condition: Column) -> None:
    """Permanently remove files matching a condition on `file_name` from staging and quarantine."""
    entries = read_ledger(warehouse).withColumn(
        "status", when(condition, "withdrawn").otherwise(col("status"))
    )
    empty_tables = {
        name: warehouse.read(name).limit(0)
        for name in (STAGED_RECORDS, MALFORMED_RECORDS)
    }
    _publish_staging_tables(
        warehouse,
        entries,
        empty_tables,
        entries.where(condition).select("file_name").distinct(),
    )


def _record_checksum() -> Column:
    return row_checksum("line_no", "raw_line")


def _publish_staging_tables(
    warehouse: Warehouse,
    entries: DataFrame,
    added: dict[str, DataFrame],
    removed: DataFrame | None,
    **notes: object,
) -> None:
    """Publish the ledger and append to staging and quarantine, rewriting only partitions that hold a removed file."""
    affected_loads = []
    if removed is not None:
        removed_entries = (
            read_ledger(warehouse)
            .where("status != 'withdrawn'")
            .join(removed, "file_name", "left_semi")
        )
        removed, affected_loads = materialize_with_aggregate(
            removed_entries, collect_set(col("load_no").cast("string"))
        )

    def publish_table(name: str) -> DataFrame:
        rows = added[name]
        if affected_loads:
            existing = warehouse.table(name).read(partitions=affected_loads)
            rows = rows.unionByName(
                lookup_join(existing, removed, ["file_name"], RECORD_KEY, "left_anti")
            )
        return warehouse.publish(
            name,
            rows,
            ["sales_csv"],
            partition_by="load_no",
            replacing=affected_loads,
            clustered=False,
        )

    with warehouse.all_or_nothing():
        ledger, staged, quarantined = run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(DELIVERIES, entries, ["sales_csv"], **notes),
            lambda: publish_table(STAGED_RECORDS),
            lambda: publish_table(MALFORMED_RECORDS),
        )
        expected = ledger.where("status != 'withdrawn'").agg(
            zeroifnull(F.sum("record_count")).alias("records")
        )
        actual = (
            staged.select("load_no")
            .union(quarantined.select("load_no"))
            .agg(count("*"))
        )
        require_matching_totals(expected, actual, "Staging and quarantine")
