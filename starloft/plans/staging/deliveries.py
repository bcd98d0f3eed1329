"""Profiling, staging and quarantine of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starloft.operators.profiling import list_columns
from starloft.plans.staging.ledger import stage_files
from starloft.sources.csv_files import parse_records, read_lines
from starloft.sources.files import Folder
from starloft.sources.inputs import get_input_path, read_input_repartitioned
from starloft.sources.schemas import SALES_RECORD
from starloft.sources.warehouse import Warehouse

CSV_ANALYSIS = "metadata.csv_analysis"

# Deduplication order: for each sales line, keep the record that sorts highest on these columns.
RECORD_PRECEDENCE = ("revision", "file_name", "source", "line_no")


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered lines from the `sales_csv` folder, or from the archive table of that name if there is no folder."""
    folder = Folder(spark, f"{data_dir}/sales_csv")
    if folder.exists():
        return read_lines(spark, folder.path)
    archive = read_input_repartitioned(spark, data_dir, "sales_csv")
    return archive.withColumn("source", lit(get_input_path(data_dir, "sales_csv")))


def load_csv_to_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage valid CSV records as typed rows and quarantine malformed records with their raw text.

    Duplicates are kept because staging mirrors the source files. A rerun loads only new deliveries.
    """
    staged = stage_files(
        Warehouse(spark, warehouse_dir), read_delivered_lines(spark, data_dir)
    )
    return staged.select("file_name", *SALES_RECORD.names)


def quarantine_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed records with their location, raw text and rejection reason, for the sender to fix."""
    records = parse_records(read_delivered_lines(spark, data_dir), SALES_RECORD)
    return records.where("reason IS NOT NULL").select(
        "file_name", "line_no", "raw_line", "reason", "bad_fields"
    )


def analyse_csv_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile each CSV field: count its empty, invalid and distinct values and find its maximum length.

    Structurally malformed records are excluded because their values can't be mapped to fields.
    """
    records = parse_records(read_delivered_lines(spark, data_dir), SALES_RECORD).where(
        "reason IS DISTINCT FROM 'shape'"
    )
    stack_args = ", ".join(
        f"'{name}', text.{name}, {name} IS NULL" for name in SALES_RECORD.names
    )
    unpivoted = records.selectExpr(
        f"stack({len(SALES_RECORD)}, {stack_args}) AS (field_name, value, untyped)"
    )
    counts_by_field = (
        unpivoted.groupBy("field_name", "value", "untyped")
        .count()
        .groupBy("field_name")
    )
    field_stats = counts_by_field.agg(
        expr("sum(count) AS record_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS empty_values"),
        expr(
            "sum(count) FILTER (WHERE value IS NOT NULL AND untyped) AS invalid_values"
        ),
        expr("count(value) AS distinct_values"),
        expr("max(length(value)) AS max_length"),
    )
    fields = list_columns(records.select("text.*")).selectExpr(
        "column_name AS field_name", "column_no AS field_no"
    )
    profile = fields.join(field_stats, "field_name", "left").fillna(0)
    return Warehouse(spark, warehouse_dir).publish(CSV_ANALYSIS, profile, ["sales_csv"])
