"""File ingestion with a data quality threshold, logging each file as a separate load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from starloft.operators.cleaning import deduplicate
from starloft.operators.skew import lookup_join
from starloft.plans.staging.deliveries import read_delivered_lines
from starloft.plans.staging.ledger import (
    FINGERPRINT_COLUMNS,
    RECORD_KEY,
    STAGED_RECORDS,
    compute_file_fingerprints,
    get_known_files,
    stage_files,
)
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

MAX_MALFORMED_PERCENT = 20


def record_file_loads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_malformed_percent: int = MAX_MALFORMED_PERCENT,
) -> DataFrame:
    """Stage pending files that are within `max_malformed_percent`, and return `get_file_load_status`.

    A failed file stages no rows, doesn't block other files, and is retried on the next run. Files are processed
    together, so the number of Spark jobs doesn't grow with the number of files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = read_delivered_lines(spark, data_dir)
    known_files = get_known_files(warehouse)
    succeeded = (
        _get_latest_loads(warehouse)
        .where("status = 'succeeded'")
        .select(FINGERPRINT_COLUMNS)
    )
    # Another job may have replaced or rejected a file since it was loaded. Files with no records have no ledger entry.
    loaded = succeeded.join(known_files, FINGERPRINT_COLUMNS, "left").where(
        "status = 'staged' OR record_count = 0"
    )
    files_to_skip = loaded.unionByName(known_files.where("status = 'withdrawn'"))
    loads = materialize(
        compute_file_fingerprints(lines).join(
            files_to_skip, FINGERPRINT_COLUMNS, "left_anti"
        )
    )
    load_id = concat(lit(f"{warehouse.load_id}/"), "file_name")
    loads = loads.withColumns({"load_id": load_id, "table_name": lit(STAGED_RECORDS)})
    start_exprs = (
        "'started' AS status",
        "array('sales_csv') AS inputs",
        "map('file_name', file_name) AS details",
    )
    warehouse.log.add_all(loads.selectExpr("load_id", "table_name", *start_exprs))

    stage_files(
        warehouse,
        lookup_join(lines, loads, ["file_name"], RECORD_KEY, "left_semi"),
        max_malformed_percent,
    )
    results = get_known_files(warehouse).selectExpr(
        "file_name", "malformed_count", "status = 'refused' AS refused"
    )
    details = ", ".join(
        f"'{name}', string({name})"
        for name in (*FINGERPRINT_COLUMNS, "malformed_count")
    )
    warehouse.log.add_all(
        loads.join(results, "file_name", "left")
        .fillna({"malformed_count": 0, "refused": False})
        .selectExpr(
            "load_id",
            "table_name",
            "if(refused, 'failed', 'succeeded') AS status",
            "if(refused, 0, record_count - malformed_count) AS row_count",
            "if(refused, malformed_count || ' of ' || record_count || ' records are malformed', NULL) AS error",
            f"map({details}) AS details",
        )
    )
    return get_file_load_status(warehouse)


def get_file_load_status(warehouse: Warehouse) -> DataFrame:
    """Return the status, counts and timestamps of each file's latest finished load from the load log."""
    return _get_latest_loads(warehouse).drop("checksum")


def _get_latest_loads(warehouse: Warehouse) -> DataFrame:
    entries = (
        warehouse.log.read()
        .withColumn("file_name", col("details.file_name"))
        .where("file_name IS NOT NULL")
    )
    start_times = entries.where("status = 'started'").selectExpr(
        "load_id", "logged_at AS started_at"
    )
    outcomes = deduplicate(
        entries.where("status != 'started'"), ["file_name"], ["logged_at", "entry_id"]
    )
    return outcomes.join(start_times, "load_id").selectExpr(
        "file_name",
        "status",
        "bigint(details.record_count) AS record_count",
        "bigint(details.malformed_count) AS malformed_count",
        "row_count AS loaded_count",
        "load_id",
        "started_at",
        "logged_at AS finished_at",
        "error",
        "CAST(details.checksum AS decimal(38,0)) AS checksum",
    )
