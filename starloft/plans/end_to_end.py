"""End-to-end pipeline from delivered CSV files to the dashboard extract, as a single schedulable job.

Each stage reads the output of upstream stages and commits its tables only after their totals reconcile with that
output. This allows an interrupted run to resume from the first incomplete stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, min_by, struct

from starloft.functions.dates import date_key
from starloft.functions.money import net_amount
from starloft.operators.cleaning import deduplicate
from starloft.operators.dimensions import DimensionLookup, build_dimension, build_fact
from starloft.operators.metrics import build_mart
from starloft.operators.normalization import Entity, extract_entity
from starloft.operators.quality import quarantine, require_matching_totals
from starloft.operators.skew import lookup_join
from starloft.plans.marts.monthly import check_mart
from starloft.plans.nds.sales import REFERENCE_TABLES, LINE_COLUMNS
from starloft.plans.quality.rules import REJECTION_RULES, validate_split_counts
from starloft.plans.sales import compute_control_totals, metrics, with_derived_columns
from starloft.plans.staging.deliveries import RECORD_PRECEDENCE, read_delivered_lines
from starloft.plans.staging.ledger import STAGED_RECORDS, stage_files
from starloft.plans.star.dimensions import DIM_DATE, extend_calendar
from starloft.plans.star.sales_star import DIMENSIONS, check_fact
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

ACCEPTED_LINES = "staging.accepted_lines"
REJECTED_LINES = "quarantine.rejected_lines"
ORDERS = "nds.delivered_orders"
LINES = "nds.delivered_lines"
CUSTOMERS = "nds.delivered_customers"
PRODUCTS = "nds.delivered_products"
CITIES = REFERENCE_TABLES["cities"]
DIM_CITY = DIMENSIONS["city_key"]
FACT = "dds.fact_delivered_sales"
MART = "marts.delivered_sales"
EXTRACT = "extracts.delivered_sales"


def _stage_records(warehouse: Warehouse, data_dir: str) -> str:
    stage_files(warehouse, read_delivered_lines(warehouse.spark, data_dir))
    return STAGED_RECORDS


def _validate_records(warehouse: Warehouse, _: str) -> str:
    staged = warehouse.read(STAGED_RECORDS)
    valid, invalid = quarantine(
        deduplicate(staged, ["line_id"], RECORD_PRECEDENCE), REJECTION_RULES
    )
    accepted, rejected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(ACCEPTED_LINES, valid, [STAGED_RECORDS]),
        lambda: warehouse.publish(REJECTED_LINES, invalid, [STAGED_RECORDS]),
    )
    validate_split_counts(staged, accepted, rejected)
    return ACCEPTED_LINES


def _load_nds(warehouse: Warehouse, data_dir: str) -> str:
    accepted = warehouse.read(ACCEPTED_LINES)
    first_line = min_by(
        struct("ordered_at", "city_id", "customer_id"), "line_id"
    ).alias("first_line")
    orders = (
        accepted.groupBy("order_id").agg(first_line).select("order_id", "first_line.*")
    )
    order_by = ["file_name", "source", "line_no"]
    customers = extract_entity(accepted, Entity("customer_id", ["segment"]), order_by)
    products = extract_entity(
        accepted, Entity("product_id", ["product_name"]), order_by
    )

    def check_lines(lines: DataFrame) -> None:
        expected, actual = (
            compute_control_totals(df.withColumn("net", net_amount()))
            for df in (accepted, lines)
        )
        require_matching_totals(expected, actual, "The normalized store")

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            LINES, accepted.select(*LINE_COLUMNS), [ACCEPTED_LINES], check=check_lines
        ),
        lambda: warehouse.publish(ORDERS, orders, [ACCEPTED_LINES]),
        lambda: warehouse.publish(CUSTOMERS, customers, [ACCEPTED_LINES]),
        lambda: warehouse.publish(PRODUCTS, products, [ACCEPTED_LINES]),
        lambda: warehouse.publish(
            CITIES, read_input(warehouse.spark, data_dir, "cities"), ["cities"]
        ),
    )
    return LINES


def _build_star(warehouse: Warehouse, _: str) -> str:
    lines = warehouse.read(LINES)
    orders = warehouse.read(ORDERS)
    dim_city, dim_date = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            DIM_CITY,
            build_dimension(warehouse.read(CITIES), "city", ["city_id"]),
            [CITIES],
        ),
        lambda: extend_calendar(warehouse, orders, ["ordered_at"], [ORDERS]),
    )
    order_lines = lookup_join(lines, orders, ["order_id"], ["line_id"])
    enriched = with_derived_columns(order_lines).withColumn(
        "date_key", date_key("ordered_at")
    )
    columns = (
        "line_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_month",
        "quantity",
        "net",
        "date_key",
    )
    source = lines.withColumn("net", net_amount())
    warehouse.publish(
        FACT,
        build_fact(
            enriched,
            "line_id",
            [DimensionLookup(dim_city, "city_key", "city_id")],
            columns,
        ),
        [LINES, ORDERS, DIM_CITY, DIM_DATE],
        partition_by="order_month",
        check=partial(
            check_fact,
            source=source,
            dimensions={"city_key": dim_city, "date_key": dim_date},
        ),
    )
    return FACT


def _build_mart(warehouse: Warehouse, _: str) -> str:
    fact = warehouse.read(FACT)
    measures = metrics(
        "line_count", "order_count", "units", "revenue", "avg_order_value"
    )
    # The dashboard groups unknown cities with cities whose region is null.
    dim_city = warehouse.read(DIM_CITY).withColumn(
        "region", expr("nvl2(city_id, region, NULL)")
    )
    mart = build_mart(
        fact, "line_id", {"city_key": dim_city}, ["order_month", "region"], measures
    )
    warehouse.publish(
        MART, mart, [FACT, DIM_CITY], check=partial(check_mart, lines=fact)
    )
    return MART


def _export_mart(warehouse: Warehouse, _: str) -> str:
    warehouse.export(EXTRACT, warehouse.read(MART), [MART])
    return MART


# Each stage returns the name of the table whose row count is logged for that stage.
STAGES = {
    "stage.staging": _stage_records,
    "stage.quality": _validate_records,
    "stage.nds": _load_nds,
    "stage.star": _build_star,
    "stage.mart": _build_mart,
    "stage.export": _export_mart,
}


def _get_remaining_stages(warehouse: Warehouse) -> list[str]:
    """Return the stages after the last successful one, or all stages if the last run completed or none succeeded."""
    names = list(STAGES)
    successes = warehouse.log.read().where(
        (col("status") == "succeeded") & col("table_name").isin(names)
    )
    last_stage = successes.agg(max_by("table_name", "entry_id")).first()[0]
    return (
        names
        if last_stage in (None, names[-1])
        else names[names.index(last_stage) + 1 :]
    )


def run_warehouse_end_to_end(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivered files through all warehouse layers and return the mart of monthly metrics by region.

    If the previous run was interrupted, resumes from the incomplete stage. Otherwise starts a new run,
    which stages only new files.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for name in _get_remaining_stages(warehouse):
        with warehouse.all_or_nothing(), warehouse.log.record(
            warehouse.load_id, name
        ) as outcome:
            main_table = STAGES[name](warehouse, data_dir)
            outcome.row_count = warehouse.table(main_table).current().rows_written
    return warehouse.read(MART)
