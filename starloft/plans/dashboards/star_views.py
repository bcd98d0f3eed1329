"""Data access for dashboards: reads the published star schema, falling back to the source tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, to_date

from starloft.functions.dates import month_start
from starloft.operators.metrics import compute_metrics
from starloft.plans.marts.monthly import AggregateSpec
from starloft.plans.sales import current_lines, metrics, with_cities
from starloft.plans.star.sales_star import FACT_SALES, StarSnapshot, build_star_schema
from starloft.sources.schemas import CITIES
from starloft.sources.warehouse import Warehouse


def get_dashboard_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    attributes: Sequence[str] = (),
    months: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return current lines with their IDs, dates, quantity, net amount and the requested city and status attributes.

    Reads the star schema if the warehouse has one, otherwise the sales export. `months` limits the read to an
    inclusive range, given as the start dates of the first and last month.
    """
    if (
        warehouse_dir
        and (star := StarSnapshot(Warehouse(spark, warehouse_dir))).version
    ):
        fact = (
            star.fact().where(col("order_month").between(*months))
            if months
            else star.fact()
        )
        return star.with_attributes(fact, attributes, attributes).withColumn(
            "order_date", to_date("ordered_at")
        )
    in_range = None
    if months:
        start, end = (
            day.cast("timestamp_ntz") for day in (months[0], add_months(months[1], 1))
        )
        in_range = (col("ordered_at") >= start) & (col("ordered_at") < end)
    lines = current_lines(spark, data_dir, in_range)
    return (
        with_cities(lines, data_dir) if set(attributes) & set(CITIES.names) else lines
    )


def query_star_schema(
    warehouse: Warehouse,
    by: Sequence[str],
    shown: Sequence[str],
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the `shown` sales metrics by any fact or dimension attributes, optionally for an inclusive month range.

    Joins only the required dimensions and prunes partitions outside `months`. IDs and `category_id` come from the line
    itself: `city_id` is the destination, whereas `home_city_id` is the customer's home city.
    """
    star = StarSnapshot(warehouse)
    spec = AggregateSpec(by, metrics(*shown))
    in_range = (
        col("order_month").between(*[month_start(lit(day)) for day in months])
        if months
        else lit(True)
    )
    lines = star.with_attributes(
        star.fact().where(in_range), spec.names(), keep_keys=False
    )
    return compute_metrics(lines, spec.metrics, spec.grain)


def slice_sales_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    by: Sequence[str] = ("year_no", "quarter_no", "region", "tier", "channel"),
    shown: Sequence[str] = (
        "revenue",
        "units",
        "order_count",
        "customer_count",
        "avg_order_value",
        "return_rate",
    ),
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Compute sales metrics by dimension attributes, building the star schema first if it doesn't exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(FACT_SALES):
        build_star_schema(spark, data_dir, warehouse.root)
    return query_star_schema(warehouse, by, shown, months)
