"""Marts partitioned by order month, so that a load recomputes only the affected partitions."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from starloft.functions.money import money_sum
from starloft.operators.metrics import Metrics, compute_metrics
from starloft.operators.quality import require_matching_totals
from starloft.plans.sales import (
    compute_control_totals,
    metrics,
    read_source_lines,
    with_cities,
)
from starloft.plans.star.sales_star import FACT_SALES, StarSnapshot
from starloft.session import run_concurrently
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

SALES_MART = "marts.sales"
TIER_MART = "marts.sales_by_tier"
CATEGORY_MART = "marts.sales_by_category"


class AggregateSpec(NamedTuple):
    grain: Sequence[str]
    metrics: Metrics

    def names(self) -> set[str]:
        """Return all word tokens in the grain and metric expressions, a superset of the required columns."""
        return {*self.grain, *re.findall(r"\w+", " ".join(self.metrics.values()))}


MONTHLY_MARTS = {
    SALES_MART: AggregateSpec(
        ("order_month", "region", "segment"),
        metrics(
            "line_count",
            "units",
            "revenue",
            "order_count",
            "customer_count",
            "avg_order_value",
            "return_rate",
        ),
    ),
    TIER_MART: AggregateSpec(
        ("order_month", "region", "tier"),
        metrics("line_count", "revenue", "order_count", "customer_count"),
    ),
    CATEGORY_MART: AggregateSpec(
        ("order_month", "region", "category_id"), metrics("line_count", "revenue")
    ),
}


def compute_mart_totals(mart: DataFrame) -> DataFrame:
    """Return a mart's control totals, comparable to `compute_control_totals` of its source lines."""
    return mart.agg(
        zeroifnull(F.sum("line_count")).alias("line_count"),
        money_sum("revenue").alias("revenue"),
    )


def check_mart(mart: DataFrame, lines: DataFrame) -> None:
    """Raise unless the mart's `line_count` and `revenue` totals reconcile with the source lines."""
    require_matching_totals(
        compute_control_totals(lines), compute_mart_totals(mart), "The mart"
    )


def refresh_monthly_marts(warehouse: Warehouse, *marts_to_create: str) -> None:
    """Incrementally refresh existing monthly marts from the star schema, and build any missing `marts_to_create`.

    Each mart records the fact table version it was built from and recomputes only months whose files changed since.
    """
    star = StarSnapshot(warehouse)

    def refresh_mart(name: str) -> None:
        spec, months = MONTHLY_MARTS[name], None
        if prior_version := warehouse.table(FACT_SALES).as_noted(
            warehouse.table(name).note("built_from")
        ):
            months = (
                prior_version.without(star.version).partitions()
                | star.version.without(prior_version).partitions()
            )
        lines = star.with_attributes(
            star.fact(months), spec.names(), unlabelled=["region"]
        )
        warehouse.publish(
            name,
            compute_metrics(lines, spec.metrics, spec.grain),
            [FACT_SALES],
            partition_by="order_month",
            replacing=months,
            check=partial(check_mart, lines=star.fact()),
            built_from=star.version.as_note(),
        )

    names = [
        name for name in MONTHLY_MARTS if name in marts_to_create or warehouse.has(name)
    ]
    run_concurrently(warehouse.spark, *[partial(refresh_mart, name) for name in names])


def build_monthly_mart(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Publish a mart from the star schema, falling back to `read_source_lines` if the warehouse has none."""
    if warehouse.has(FACT_SALES):
        refresh_monthly_marts(warehouse, name)
        return warehouse.read(name)
    spec, (lines, source) = MONTHLY_MARTS[name], read_source_lines(warehouse, data_dir)
    lines = materialize(
        lines.select("line_id", "city_id", *sorted(spec.names() & set(lines.columns)))
    )
    mart = compute_metrics(with_cities(lines, data_dir), spec.metrics, spec.grain)
    check = partial(check_mart, lines=lines)
    return warehouse.publish(
        name, mart, [source, "cities"], partition_by="order_month", check=check
    )


def build_sales_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the main dashboard's metrics by month, region and segment, once they reconcile with the source lines."""
    return build_monthly_mart(Warehouse(spark, warehouse_dir), data_dir, SALES_MART)
