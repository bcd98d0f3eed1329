"""Reconciliation between warehouse layers, and between billed order totals and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloft.functions.dates import timestamp_literal
from starloft.functions.money import MONEY_TYPE
from starloft.operators.metrics import compute_metrics
from starloft.operators.quality import reconcile
from starloft.plans.sales import current_lines, get_latest_revisions, metrics
from starloft.sources.inputs import read_input


def reconcile_fact(source_lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare source and fact line counts and net totals by order month, counting missing, extra and differing rows."""
    return reconcile(
        source_lines, fact, key="line_id", by="order_month", measure="net"
    ).selectExpr(
        "order_month",
        "source_rows AS source_lines",
        "target_rows AS target_lines",
        f"CAST(source_total AS {MONEY_TYPE}) AS source_net",
        f"CAST(target_total AS {MONEY_TYPE}) AS target_net",
        "missing_rows AS missing_lines",
        "extra_rows AS extra_lines",
        "differing_rows AS differing_lines",
        "missing_rows + extra_rows + differing_rows = 0 AS is_balanced",
    )


def reconcile_layers(
    spark: SparkSession, data_dir: str, loaded_before: str = "2024-12-01"
) -> DataFrame:
    """Run `reconcile_fact` against a stale fact table built from revisions received before `loaded_before`."""
    revisions = read_input(spark, data_dir, "sales_flat")
    loaded = revisions.where(col("received_at") < timestamp_literal(loaded_before))
    return reconcile_fact(get_latest_revisions(revisions), get_latest_revisions(loaded))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose billed total is missing or doesn't exactly match the sum of their lines plus shipping."""
    order_metrics = metrics(
        "line_count",
        billed_total="max(order_total)",
        computed_total=f"CAST(sum(net) + zeroifnull(max(shipping_fee)) AS {MONEY_TYPE})",
        revised_lines="count_if(revision > 1)",
    )
    orders = compute_metrics(
        current_lines(spark, data_dir), order_metrics, ["order_id"]
    )
    return orders.where("NOT billed_total <=> computed_total").selectExpr(
        "order_id",
        "nvl2(billed_total, if(billed_total > computed_total, 'overbilled', 'underbilled'), 'no_total') AS finding",
        "billed_total",
        "computed_total",
        f"CAST(billed_total - computed_total AS {MONEY_TYPE}) AS difference",
        "line_count",
        "revised_lines",
    )
