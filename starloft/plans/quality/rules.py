"""Row-level data quality rules for order lines: report-only rules and rejection rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from starloft.functions.dates import month_start
from starloft.operators.quality import check_rules, quarantine, require_matching_totals
from starloft.operators.skew import lookup_join
from starloft.plans.sales import current_lines, read_source_lines
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.schemas import SALES_FLAT
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

RULE_RESULTS = "quality.rule_results"
FAILING_LINES = "quality.failing_lines"
VALID_LINES = "staging.valid_lines"
INVALID_LINES = "quarantine.invalid_lines"

REPORTED_RULES = {
    "order_time_present": "ordered_at IS NOT NULL",
    "quantity_positive": "quantity > 0",
    "price_positive": "unit_price > 0",
    "discount_in_range": "discount BETWEEN 0 AND 1",
    "status_known": "status IN ('open', 'shipped', 'closed')",
    "payment_format": r"payment RLIKE r'\A[a-z]+\z'",
    "shipped_after_order": "ship_date >= order_date",
    "city_known": "city_listed",
}

# Keyed by the rejection reason assigned to lines that fail the rule.
REJECTION_RULES = {
    "no_order_time": "ordered_at IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_price": "unit_price > 0",
    "bad_discount": "discount IS NULL OR discount BETWEEN 0 AND 1",
}


def run_data_quality_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each rule's pass rate by arrival month and the failed rules per line. No lines are removed."""
    warehouse = Warehouse(spark, warehouse_dir)
    cities = read_input(spark, data_dir, "cities").selectExpr(
        "city_id", "true AS city_listed"
    )
    lines, source = read_source_lines(warehouse, data_dir)
    lines = lookup_join(lines, cities, ["city_id"], ["line_id"], "left")
    rule_exprs = [expr(rule).alias(name) for name, rule in REPORTED_RULES.items()]
    checked = materialize(
        lines.select(
            "line_id", month_start("received_at").alias("received_month"), *rule_exprs
        )
    )
    rule_cols = {name: name for name in REPORTED_RULES}

    results = check_rules(checked, rule_cols, ["received_month"]).selectExpr(
        "received_month",
        "rule_name",
        "checked_rows AS checked_lines",
        "failed_rows AS failed_lines",
        "(checked_rows - failed_rows) / checked_rows AS pass_rate",
    )
    failing = quarantine(checked, rule_cols)[1].selectExpr(
        "line_id", "received_month", "reasons AS failed_rules"
    )
    with warehouse.all_or_nothing():
        published_results, _ = run_concurrently(
            spark,
            lambda: warehouse.publish(RULE_RESULTS, results, [source, "cities"]),
            lambda: warehouse.publish(FAILING_LINES, failing, [source, "cities"]),
        )
    return published_results


def validate_split_counts(
    revisions: DataFrame, valid: DataFrame, rejected: DataFrame
) -> None:
    """Raise unless the valid and rejected row counts add up to the number of distinct input lines."""
    output = valid.select("line_id").union(rejected.select("line_id"))
    require_matching_totals(
        revisions.agg(count_distinct("line_id")),
        output.agg(count("*")),
        "The split of lines",
    )


def quarantine_sales_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected lines to separate tables, and return the rejected lines with all rejection reasons.

    Only the latest revision of each line is validated, with no fallback to an older valid revision.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    products = (
        read_input(spark, data_dir, "product_snapshots")
        .selectExpr("product_id", "true AS listed")
        .distinct()
    )
    lines = lookup_join(
        current_lines(spark, data_dir), products, ["product_id"], ["line_id"], "left"
    )
    lines = materialize(lines.select(*SALES_FLAT.names, "listed"))
    passed, failed = quarantine(lines, REJECTION_RULES | {"unknown_product": "listed"})
    inputs = ["sales_flat", "product_snapshots"]
    with warehouse.all_or_nothing():
        valid, rejected = run_concurrently(
            spark,
            lambda: warehouse.publish(VALID_LINES, passed.drop("listed"), inputs),
            lambda: warehouse.publish(INVALID_LINES, failed.drop("listed"), inputs),
        )
        validate_split_counts(
            read_input(spark, data_dir, "sales_flat"), valid, rejected
        )
    return rejected.select(
        "line_id",
        "revision",
        "order_id",
        "ordered_at",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "reasons",
    )
