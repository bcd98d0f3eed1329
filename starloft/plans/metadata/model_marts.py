"""Table models and column lineage for the data marts."""

from collections.abc import Callable

from starloft.plans import end_to_end
from starloft.plans.analysis import estimates
from starloft.plans.marts import carriers, monthly, order_system, planning, sales
from starloft.plans.metadata.model_store import CATEGORIES, SUPPLIERS
from starloft.plans.metadata.model_terms import (
    BUCKET_LINEAGE,
    MONTH_DESCRIPTION,
    NET_SOURCE_COLUMNS,
    TableModel,
    build_derived_lineage,
    kept,
    build_lineage,
    build_metric_lineage,
)
from starloft.plans.nds.sales import CUSTOMERS
from starloft.plans.nds.tracking import PARCEL_EVENTS
from starloft.plans.nightly import refresh_marts_incrementally
from starloft.plans.sales import SALES_LINES
from starloft.plans.star.sales_star import FACT_SALES
from starloft.streaming.deliveries import (
    ORDER_DELIVERIES,
    ORDER_MILESTONES,
    start_order_deliveries,
)
from starloft.streaming.sales import LIVE_REVENUE, start_daily_revenue

_REGION_LINEAGE = build_lineage(
    "dds.dim_city", "region", "of the destination; null for the unknown member"
)
_DAY_AND_REGION_LINEAGE = build_derived_lineage(
    "sales_flat",
    order_date=("ordered_at", "the day"),
    region=("city_id cities.region", "lookup by id; else null"),
)


def _build_monthly_mart_model(
    name: str, job: Callable, dimension: str, source: str
) -> TableModel:
    mart = monthly.MONTHLY_MARTS[name]
    grain_lineage = (
        kept(FACT_SALES, ["order_month"])
        | {"region": _REGION_LINEAGE}
        | kept(source, mart.grain[2:])
    )
    return TableModel(
        job,
        f"one month, region and {dimension}",
        mart.grain,
        grain_lineage | build_metric_lineage(FACT_SALES, *mart.metrics),
    )


MART_MODELS = {
    monthly.SALES_MART: _build_monthly_mart_model(
        monthly.SALES_MART, monthly.build_sales_mart, "segment", FACT_SALES
    ),
    monthly.TIER_MART: _build_monthly_mart_model(
        monthly.TIER_MART, refresh_marts_incrementally, "tier", "dds.dim_customer"
    ),
    monthly.CATEGORY_MART: _build_monthly_mart_model(
        monthly.CATEGORY_MART, planning.sales_plan_attainment, "category", FACT_SALES
    ),
    planning.PLAN_ATTAINMENT: TableModel(
        planning.sales_plan_attainment,
        "one month, region and category with sales or a target",
        planning.PLAN_GRAIN,
        kept(
            planning.TARGETS,
            planning.PLAN_GRAIN,
            "of a target, or of the sales by category",
        )
        | build_derived_lineage(
            planning.TARGETS,
            revenue=(f"{monthly.CATEGORY_MART}.revenue", "0 without sales"),
            target_revenue=("target_revenue", "sum over the teams"),
            plan_gap=(
                f"{monthly.CATEGORY_MART}.revenue target_revenue",
                "revenue less target",
            ),
            attainment=(
                f"{monthly.CATEGORY_MART}.revenue target_revenue",
                "revenue over a positive target",
            ),
            ytd_revenue=(f"{monthly.CATEGORY_MART}.revenue", "sum from January on"),
            ytd_target=("target_revenue", "sum from January on"),
        ),
        {"category_id": CATEGORIES},
    ),
    sales.PRODUCT_MART: TableModel(
        sales.product_mart,
        "one product that was sold or listed",
        ("product_id",),
        build_metric_lineage(
            SALES_LINES, "line_count", "units", "revenue", "order_count", "return_rate"
        )
        | build_derived_lineage(
            SALES_LINES,
            product_id=(
                "product_id product_snapshots.product_id",
                "ids found in either",
            ),
            in_catalogue=(
                "product_snapshots.product_id",
                "true if any snapshot lists the product",
            ),
            product_name=(
                "product_snapshots.product_name",
                "from the product's latest snapshot",
            ),
            buyer_count=("customer_id", "count(DISTINCT customer_id)"),
            first_sold_on=("ordered_at", "earliest order day"),
            last_sold_on=("ordered_at", "latest order day"),
        ),
    ),
    sales.CUSTOMER_MART: TableModel(
        sales.customer_mart,
        "one customer who has bought",
        ("customer_id",),
        build_metric_lineage(
            SALES_LINES, "order_count", "revenue", "avg_order_value", "return_rate"
        )
        | build_derived_lineage(
            SALES_LINES,
            customer_id=("customer_id", "distinct non-null values"),
            first_order_date=("ordered_at", "earliest order day"),
            last_order_date=("ordered_at", "latest order day"),
            median_gap_days=("ordered_at", "median of the gaps between order days"),
            top_channel=("channel", "the channel with most lines"),
        ),
        {"customer_id": CUSTOMERS},
    ),
    sales.SUPPLIER_MART: TableModel(
        sales.supplier_mart,
        "one supplier and quarter",
        ("supplier_id", "order_quarter"),
        build_metric_lineage(SALES_LINES, "line_count", "revenue", "return_rate")
        | build_derived_lineage(
            SALES_LINES,
            supplier_id=("supplier_id", "as sold"),
            order_quarter=("ordered_at", "first day of the quarter"),
            supplier_name=("supplier_register.supplier_name", "lookup by id"),
            timed_lines=(
                "ordered_at ship_date",
                "lines shipped on or after their order day",
            ),
            avg_ship_days=(
                "ordered_at ship_date",
                "mean days until those were shipped",
            ),
            p90_ship_days=("ordered_at ship_date", "90th percentile of those days"),
            revenue_rank=(NET_SOURCE_COLUMNS, "rank by revenue within the quarter"),
        ),
        {"supplier_id": SUPPLIERS},
    ),
    sales.MARGIN_MART: TableModel(
        sales.gross_margin_mart,
        "one month and category",
        ("order_month", "category_id"),
        build_metric_lineage(SALES_LINES, "line_count", "revenue")
        | build_derived_lineage(
            SALES_LINES,
            order_month=("ordered_at", MONTH_DESCRIPTION),
            category_id=("category_id", "as sold"),
            uncosted_lines=(
                "product_snapshots.unit_cost",
                "lines without a cost listed by their order day",
            ),
            costed_revenue=(NET_SOURCE_COLUMNS, "summed net of the others"),
            goods_cost=(
                "quantity product_snapshots.unit_cost",
                "their units at that cost",
            ),
            margin_rate=(
                f"{NET_SOURCE_COLUMNS} product_snapshots.unit_cost",
                "share of costed_revenue beyond goods_cost",
            ),
        ),
        {"category_id": CATEGORIES},
    ),
    carriers.CARRIER_MART: TableModel(
        carriers.carrier_mart,
        "one carrier and month of acceptance",
        ("carrier", "accepted_month"),
        build_derived_lineage(
            PARCEL_EVENTS,
            carrier=("carrier", "of the parcel's first acceptance"),
            accepted_month=("event_at", "first day of that month"),
            parcel_count=("parcel", "parcels accepted"),
            delivered_parcels=("parcel status", "those with a delivered event"),
            failed_attempts=("status", "their failed events"),
            first_attempt_rate=(
                "status",
                "share of the delivered ones without a failure",
            ),
            median_transit_hours=(
                "event_at",
                "median time from acceptance to first delivery",
            ),
            p90_transit_hours=("event_at", "90th percentile of that time"),
        ),
    ),
    end_to_end.MART: TableModel(
        end_to_end.run_warehouse_end_to_end,
        "one month and region of the delivered files",
        ("order_month", "region"),
        kept(end_to_end.FACT, ["order_month"])
        | {"region": _REGION_LINEAGE}
        | build_metric_lineage(
            end_to_end.FACT,
            "line_count",
            "order_count",
            "units",
            "revenue",
            "avg_order_value",
        ),
    ),
    order_system.REGIONAL_REVENUE: TableModel(
        order_system.normalized_tables_to_mart,
        "one month and customer region of the order system",
        ("order_month", "region_name"),
        kept(order_system.FACT_ORDER_ITEMS, ["order_month"])
        | kept(order_system.DIM_ACCOUNT, ["region_name"])
        | build_derived_lineage(
            order_system.FACT_ORDER_ITEMS,
            line_count=("source_row", "number of items"),
            order_count=("order_id", "count(DISTINCT order_id)"),
            net_revenue=("net", "sum"),
        ),
    ),
    estimates.CUSTOMER_SKETCHES: TableModel(
        estimates.approx_distinct_customers,
        "one day and region",
        ("order_date", "region"),
        _DAY_AND_REGION_LINEAGE
        | build_metric_lineage("sales_flat", "line_count")
        | build_derived_lineage(
            "sales_flat", customers=("customer_id", "HyperLogLog sketch of the buyers")
        ),
    ),
    LIVE_REVENUE: TableModel(
        start_daily_revenue,
        "one day and region",
        ("order_date", "region"),
        _DAY_AND_REGION_LINEAGE
        | build_metric_lineage(
            "sales_flat", "line_count", "units", "revenue", "returned_lines"
        ),
    ),
    ORDER_DELIVERIES: TableModel(
        start_order_deliveries,
        "one parcel delivered within two weeks of its order",
        ("order_id", "parcel"),
        kept(ORDER_MILESTONES, ["order_id", "parcel"])
        | build_derived_lineage(
            ORDER_MILESTONES,
            ordered_at=("reached_at", "of the placing"),
            delivered_at=("reached_at", "of the parcel"),
            delivery_seconds=("reached_at", "from the one to the other"),
        )
        | BUCKET_LINEAGE,
    ),
}
