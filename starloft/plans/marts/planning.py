"""Compare actual sales with the teams' monthly revenue targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year, zeroifnull

from starloft.functions.dates import month_start
from starloft.functions.money import to_money, money_sum, safe_divide
from starloft.operators.cleaning import deduplicate
from starloft.plans.marts.monthly import CATEGORY_MART, build_monthly_mart
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.warehouse import Warehouse

TARGETS = "nds.sales_targets"
PLAN_ATTAINMENT = "marts.plan_attainment"

PLAN_GRAIN = ("plan_month", "region", "category_id")


def get_effective_targets(versions: DataFrame) -> DataFrame:
    """Return the latest target per team, month, region and category, unless it is a withdrawal (null revenue)."""
    targets = versions.withColumn("plan_month", month_start("target_month")).drop(
        "target_month"
    )
    return deduplicate(
        targets, ["team_id", *PLAN_GRAIN], ["issued_at", "target_id"]
    ).where("target_revenue IS NOT NULL")


def sales_plan_attainment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish actual and target revenue per month, region and category, with year-to-date totals for both.

    Targets are summed across teams. Sales without a target and targets without sales are included. Attainment is
    null unless the target is positive.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    targets, actuals = run_concurrently(
        spark,
        lambda: warehouse.publish(
            TARGETS,
            get_effective_targets(read_input(spark, data_dir, "sales_targets")),
            ["sales_targets"],
        ),
        lambda: build_monthly_mart(warehouse, data_dir, CATEGORY_MART),
    )
    monthly_sales = actuals.withColumnRenamed("order_month", "plan_month").where(
        "plan_month IS NOT NULL"
    )
    grouped = monthly_sales.unionByName(targets, allowMissingColumns=True).groupBy(
        *PLAN_GRAIN
    )
    totals = grouped.agg(
        money_sum("revenue").alias("revenue"),
        to_money(F.sum("target_revenue")).alias("target_revenue"),
    )
    revenue = col("revenue")
    target = col("target_revenue")
    # Each window partition has at most twelve rows, one per month.
    ytd_window = Window.partitionBy(
        "region", "category_id", year("plan_month")
    ).orderBy("plan_month")
    plan_metrics = {
        "plan_gap": to_money(revenue - target),
        "attainment": when(target > 0, safe_divide(revenue, target)),
        "ytd_revenue": to_money(F.sum(revenue).over(ytd_window)),
        "ytd_target": to_money(zeroifnull(F.sum(target).over(ytd_window))),
    }
    return warehouse.publish(
        PLAN_ATTAINMENT, totals.withColumns(plan_metrics), [TARGETS, CATEGORY_MART]
    )
