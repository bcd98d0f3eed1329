"""Erase customer PII from every warehouse layer while preserving all rows and totals.

Requests are recorded in an erasure registry, which the warehouse applies to every subsequent write. Existing
partitions that contain the PII are then rewritten. A run deletes only the superseded files that it wrote itself. Files
from earlier runs are listed in `privacy.folders_to_purge` for retention cleanup, and a request is complete only once
they are purged.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from starloft.functions.keys import row_checksum
from starloft.functions.money import MONEY_TYPE, net_amount
from starloft.operators.merging import make_upsert_merge
from starloft.operators.metrics import compute_metrics
from starloft.operators.quality import require_none, require_matching_totals
from starloft.operators.skew import fits_broadcast, lookup_join
from starloft.plans.dashboards.extracts import SALES_EXTRACT, export_sales
from starloft.plans.nds.customers import CUSTOMER_MASTER, apply_customer_changes
from starloft.plans.nds.lines import merge_export
from starloft.plans.sales import SALES_EXPORT, SALES_LINES
from starloft.session import run_concurrently
from starloft.sources.files import Folder
from starloft.sources.inputs import read_input
from starloft.sources.privacy import (
    ERASED_CUSTOMERS,
    has_pii_fields,
    get_non_pii_fields,
    count_pii_values,
)
from starloft.sources.scratch import materialize, materialize_with_aggregate, work_scope
from starloft.sources.tables import (
    FILE_FOLDER_PATTERN,
    format_partition_name,
    partition_of,
)
from starloft.sources.warehouse import Warehouse

REQUESTS = "erasure_requests"
CHANGES = "customer_changes"
STAGED_CHANGES = "staging.customer_changes"
STAGED_SALES = "staging.sales_export"
STORED_REQUESTS = "privacy.requests"
REQUEST_OUTCOMES = "privacy.request_outcomes"
FOLDERS_TO_PURGE = "privacy.folders_to_purge"

_CHANGE = ["change_id"]
_REVISION = ["line_id", "revision"]


def register_erasure_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Record the requests permanently, so that all subsequent writes exclude these customers' PII."""
    warehouse.upsert(
        STORED_REQUESTS, ["erasure_id"], requests, DataFrame.distinct, [REQUESTS]
    )
    identified = warehouse.read(STORED_REQUESTS).dropna(subset="customer_id")
    customers = identified.groupBy("customer_id").agg(
        F.min("requested_at").alias("requested_at")
    )
    warehouse.publish(ERASED_CUSTOMERS, customers, [STORED_REQUESTS])


def erase_from_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Rewrite partitions with PII of customers in the erasure registry, verifying that non-PII data is unchanged.

    Returns the `path` of each superseded folder still on disk, with each `customer_id` whose PII it contains.
    """
    table = warehouse.table(name)
    version = table.current()
    before = table.read(version)
    all_rows = _read_all_parquet_files(
        warehouse.spark, table.path, before.schema, FILE_FOLDER_PATTERN
    )
    pii_locations, folders = materialize_with_aggregate(
        _find_erased_customers_with_pii(warehouse, all_rows, "folder"),
        collect_set("folder"),
    )
    if active_folders := set(folders) & set(version.folders):
        partition_col = version.partition_column()
        partitions = (
            sorted(set(map(partition_of, active_folders))) if partition_col else None
        )
        is_affected = (
            format_partition_name(partition_col).isin(partitions)
            if partition_col
            else lit(True)
        )

        def check_erasure(after: DataFrame) -> None:
            require_matching_totals(
                _compute_non_pii_fingerprint(before.where(is_affected)),
                _compute_non_pii_fingerprint(after.where(is_affected)),
                name,
            )
            require_none(
                _find_erased_customers_with_pii(warehouse, after.where(is_affected)),
                f"{name} still has erased values",
            )

        # Rows are read partition by partition and are shuffled only if the registry is too large to broadcast.
        shuffled = not fits_broadcast(warehouse.read(ERASED_CUSTOMERS))
        options = {
            "partition_by": partition_col,
            "replacing": partitions,
            "check": check_erasure,
            "clustered": shuffled,
        }
        warehouse.publish(
            name, before.where(is_affected), [ERASED_CUSTOMERS], **options
        )
    to_purge = pii_locations.where(~col("folder").isin(table.discard_own_superseded()))
    return to_purge.select(
        concat(lit(f"{table.path}/"), "folder").alias("path"), "customer_id"
    )


def erase_from_extract(warehouse: Warehouse, data_dir: str) -> list[DataFrame]:
    """Re-export the sales extract if it contains an erased note. Returns folders to purge, like `erase_from_table`.

    The extract has no customer ID, so a note counts as erased if its line belongs to a customer in the erasure
    registry and no revision of that line still contains it.
    """
    extract = warehouse.extract(SALES_EXTRACT)
    revisions = warehouse.read(STAGED_SALES)

    def find_erased_notes(path: str) -> DataFrame:
        line_customers = revisions.select("line_id", "customer_id").distinct()
        erased_lines = lookup_join(
            line_customers,
            warehouse.read(ERASED_CUSTOMERS),
            ["customer_id"],
            ["line_id"],
            "left_semi",
        )
        notes = _read_all_parquet_files(
            warehouse.spark,
            path,
            revisions.select("line_id", "note").schema,
            "([^/]+)/parquet/[^/]+$",
        )
        erased_notes = (
            notes.dropna()
            .join(erased_lines, "line_id")
            .join(revisions, ["line_id", "note"], "left_anti")
        )
        return erased_notes.select(
            concat(lit(f"{path}/"), "folder").alias("path"), "customer_id"
        ).distinct()

    if (
        Folder(warehouse.spark, extract.path).exists()
        and not find_erased_notes(extract.path).isEmpty()
    ):
        export_sales(warehouse, data_dir)
    return (
        [find_erased_notes(extract.history)]
        if Folder(warehouse.spark, extract.history).exists()
        else []
    )


def erase_from_all_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Apply the erasure registry to every table with PII fields, regardless of which job wrote it.

    Each request's outcome is 'erased', 'awaiting_purge' (a superseded folder still has the PII) or 'unidentified'.
    """
    pii_tables = [
        name
        for name in warehouse.table_names()
        if has_pii_fields(warehouse.table(name).schema())
    ]
    to_purge = run_concurrently(
        warehouse.spark,
        *[partial(erase_from_table, warehouse, name) for name in pii_tables],
    )
    to_purge = materialize(
        reduce(DataFrame.union, to_purge + erase_from_extract(warehouse, data_dir))
    )

    pending_counts = to_purge.groupBy("customer_id").agg(
        count("*").alias("folders_left")
    )
    requests = lookup_join(
        warehouse.read(STORED_REQUESTS),
        pending_counts,
        ["customer_id"],
        ["erasure_id"],
        "left",
    )
    outcome_expr = "nvl2(customer_id, nvl2(folders_left, 'awaiting_purge', 'erased'), 'unidentified') AS outcome"
    outcomes = requests.selectExpr(
        "erasure_id", "customer_id", "requested_at", outcome_expr
    )
    folders = to_purge.groupBy("path").agg(count("*").alias("customers"))
    with warehouse.all_or_nothing():
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(
                REQUEST_OUTCOMES, outcomes, [STORED_REQUESTS, *pii_tables]
            ),
            lambda: warehouse.publish(FOLDERS_TO_PURGE, folders, pii_tables),
        )


def apply_erasure_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer feed and the sales export, then erase the PII of customers who requested it.

    Returns the row count, revenue and counts of retained and erased PII values per staging or normalized table and
    customer. Erasure also applies to rows newer than the request and to rows from later loads.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes, sales, requests = (
        read_input(spark, data_dir, name) for name in (CHANGES, SALES_EXPORT, REQUESTS)
    )

    def upsert_staging(name: str, keys: list[str], df: DataFrame, source: str) -> None:
        warehouse.upsert(
            name, keys, df, make_upsert_merge(keys, ["received_at"]), [source]
        )

    with work_scope(spark):
        run_concurrently(
            spark,
            lambda: upsert_staging(STAGED_CHANGES, _CHANGE, changes, CHANGES),
            lambda: upsert_staging(STAGED_SALES, _REVISION, sales, SALES_EXPORT),
            lambda: apply_customer_changes(warehouse, changes),
            lambda: merge_export(warehouse, sales),
        )
        register_erasure_requests(warehouse, requests)
        erase_from_all_tables(warehouse, data_dir)
    return _build_erasure_report(warehouse, changes, sales)


def _build_erasure_report(
    warehouse: Warehouse, changes: DataFrame, sales: DataFrame
) -> DataFrame:
    def count_pii(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select(
            *columns, count_pii_values(df.schema)[0]["personal_values"].alias(name)
        )

    def compare_pii_counts(
        label: str, stored: DataFrame, source: DataFrame, keys: list[str]
    ) -> DataFrame:
        stored = stored.withColumn(
            "net", net_amount() if source is sales else lit(None).cast(MONEY_TYPE)
        )
        retained = count_pii(stored, "kept", *keys, "customer_id", "net")
        original = count_pii(source, "had", *keys).distinct()
        return (
            retained.join(original, keys, "left")
            .drop(*keys)
            .withColumn("table_name", lit(label))
        )

    # A line overwritten by a CSV record no longer comes from the export, so it must not join to that revision.
    lines = warehouse.read(SALES_LINES).withColumn(
        "revision", expr("if(file_name IS NULL, revision, NULL)")
    )
    comparisons = [
        compare_pii_counts(
            "staged_changes", warehouse.read(STAGED_CHANGES), changes, _CHANGE
        ),
        compare_pii_counts(
            "customers",
            warehouse.read(CUSTOMER_MASTER).where("NOT is_deleted"),
            changes,
            _CHANGE,
        ),
        compare_pii_counts(
            "staged_sales", warehouse.read(STAGED_SALES), sales, _REVISION
        ),
        compare_pii_counts("lines", lines, sales, _REVISION),
    ]
    measures = {
        "row_count": "count(1)",
        "personal_values": "sum(kept)",
        "erased_values": "zeroifnull(sum(had - kept))",
        "revenue": f"CAST(sum(net) AS {MONEY_TYPE})",
    }
    totals = compute_metrics(
        reduce(DataFrame.union, comparisons), measures, ["table_name", "customer_id"]
    )
    report = totals.join(warehouse.read(ERASED_CUSTOMERS), "customer_id", "left")
    return report.select("table_name", "customer_id", "requested_at", *measures)


def _read_all_parquet_files(
    spark: SparkSession, path: str, schema: StructType, folder_pattern: str
) -> DataFrame:
    """Read all Parquet files under `path`, including superseded ones, extracting `folder` from each file's path."""
    df = (
        spark.read.schema(schema)
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .parquet(path)
    )
    return df.withColumn(
        "folder", regexp_extract("_metadata.file_path", folder_pattern, 1)
    )


def _find_erased_customers_with_pii(
    warehouse: Warehouse, df: DataFrame, *group_keys: str
) -> DataFrame:
    """Return the customers in the erasure registry who still have PII in `df`."""
    pii_records = df.select(*group_keys, inline(count_pii_values(df.schema))).where(
        "personal_values > 0"
    )
    customers_with_pii = pii_records.select(*group_keys, "customer_id").distinct()
    return customers_with_pii.join(
        warehouse.read(ERASED_CUSTOMERS), "customer_id", "left_semi"
    )


def _compute_non_pii_fingerprint(df: DataFrame) -> DataFrame:
    """Return the row count and a checksum of all non-PII fields, including keys and amounts."""
    return df.agg(
        count("*").alias("rows"),
        F.sum(row_checksum(*get_non_pii_fields(df.schema))).alias("checksum"),
    )
