"""Table models and column lineage for the dimension and fact tables."""

from collections.abc import Mapping

from starloft.functions.money import NET_AMOUNT_SQL
from starloft.plans import end_to_end
from starloft.plans.dashboards import operations
from starloft.plans.marts import order_system
from starloft.plans.metadata.model_store import CITIES, SUPPLIERS
from starloft.plans.metadata.model_terms import (
    BUCKET_LINEAGE,
    COPIED_DESCRIPTION,
    LATEST_REVISION_DESCRIPTION,
    DATE_KEY_DESCRIPTION,
    MONTH_DESCRIPTION,
    NET_SOURCE_COLUMNS,
    Origin,
    TableModel,
    build_derived_lineage,
    kept,
    build_lineage,
)
from starloft.plans.nds.master_data import CATALOGUE, CUSTOMER_STATES
from starloft.plans.sales import SALES_LINES
from starloft.plans.star import catalogue, customer_links, facts, incremental_fact
from starloft.plans.star.dimensions import DIM_DATE, STATUS_FLAGS
from starloft.plans.star.sales_star import (
    DIMENSIONS,
    FACT_SALES,
    LINE_ATTRIBUTES,
    build_star_schema,
)
from starloft.sources.schemas import INPUT_SCHEMAS
from starloft.streaming.customers import TIER_CHANGES, TIER_HISTORY, start_tier_history
from starloft.streaming.sales import LIVE_REVENUE_LINES, start_daily_revenue

_SURROGATE_KEY_DESCRIPTION = (
    "SHA-256 of the natural key; all zeros for the unknown member"
)
_DATE_AND_CITY_REFERENCES = {key: DIMENSIONS[key] for key in ("date_key", "city_key")}

_CALENDAR_COLUMNS = {
    "calendar_date": "every day of the years that these dates span",
    "year_no": "year of the day",
    "quarter_no": "quarter of the day, 1 to 4",
    "month_no": "month of the day",
    "day_no": "day of the month",
    "weekday_no": "1 for Monday to 7 for Sunday",
    "iso_year": "year of the day's ISO 8601 week",
    "iso_week": "number of the day's ISO 8601 week",
    "is_weekend": "true on Saturday and Sunday",
    "is_month_end": "true on a month's last day",
}
_VALIDITY_COLUMNS = {
    "valid_from": ("changed_at", "time of the change that starts the version"),
    "valid_to": (
        "changed_at is_deleted",
        "time of the change or deletion that ends it; null while open",
    ),
}


def _build_dimension_model(
    key: str, grain: str, key_lineage: Origin, columns: Mapping[str, Origin]
) -> TableModel:
    return TableModel(
        build_star_schema,
        f"{grain}, and the unknown member",
        (key,),
        {key: key_lineage, **columns},
    )


def _build_lookup_lineage(
    table: str, dimension: str, description: str = "lookup by id"
) -> Origin:
    return build_lineage(
        table,
        f"{dimension}_id dds.dim_{dimension}.{dimension}_key",
        f"{description}; the unknown member without a match",
    )


STAR_MODELS = {
    DIM_DATE: _build_dimension_model(
        "date_key",
        "one calendar day",
        build_lineage(
            SALES_LINES,
            "ordered_at ship_date",
            "the day as yyyyMMdd; -1 for the unknown member",
        ),
        {
            name: build_lineage(SALES_LINES, "ordered_at ship_date", description)
            for name, description in _CALENDAR_COLUMNS.items()
        },
    ),
    DIMENSIONS["customer_key"]: _build_dimension_model(
        "customer_key",
        "one period in which a customer had the same city and tier",
        build_lineage(
            CUSTOMER_STATES, "customer_id changed_at", _SURROGATE_KEY_DESCRIPTION
        ),
        kept(
            CUSTOMER_STATES,
            ["customer_id", "tier"],
            "from the change that starts the version",
        )
        | build_derived_lineage(
            CUSTOMER_STATES,
            home_city_id=("city_id", "from the change that starts the version"),
            version_no=("changed_at", "position among the customer's versions, from 1"),
            is_current=("changed_at is_deleted", "true while the version is open"),
            **_VALIDITY_COLUMNS,
        ),
    ),
    DIMENSIONS["product_key"]: _build_dimension_model(
        "product_key",
        "one product of any snapshot",
        build_lineage(CATALOGUE, "product_id", _SURROGATE_KEY_DESCRIPTION),
        kept(CATALOGUE, ["product_id", "product_name", "brand", "list_price"])
        | build_derived_lineage(
            CATALOGUE, listed_category_id=("category_id", COPIED_DESCRIPTION)
        ),
    ),
    DIMENSIONS["supplier_key"]: _build_dimension_model(
        "supplier_key",
        "one supplier",
        build_lineage(SUPPLIERS, "supplier_id", _SURROGATE_KEY_DESCRIPTION),
        kept(SUPPLIERS, ["supplier_id", "supplier_name"]),
    ),
    DIMENSIONS["city_key"]: _build_dimension_model(
        "city_key",
        "one city",
        build_lineage(CITIES, "city_id", _SURROGATE_KEY_DESCRIPTION),
        kept(CITIES, INPUT_SCHEMAS["cities"].names),
    ),
    DIMENSIONS["status_key"]: _build_dimension_model(
        "status_key",
        "one combination of line flags",
        build_lineage(SALES_LINES, " ".join(STATUS_FLAGS), _SURROGATE_KEY_DESCRIPTION),
        kept(SALES_LINES, STATUS_FLAGS, "distinct combinations, as written"),
    ),
    FACT_SALES: TableModel(
        build_star_schema,
        "one order line",
        ("line_id",),
        kept(SALES_LINES, LINE_ATTRIBUTES)
        | build_derived_lineage(
            SALES_LINES,
            source_name=("file_name feed", "the delivered file, or else the feed"),
            order_month=("ordered_at", MONTH_DESCRIPTION),
            net=(NET_SOURCE_COLUMNS, NET_AMOUNT_SQL),
            date_key=("ordered_at", DATE_KEY_DESCRIPTION),
            ship_date_key=("ship_date", DATE_KEY_DESCRIPTION),
            status_key=(
                " ".join(STATUS_FLAGS),
                "SHA-256 of the flags, as in the dimension",
            ),
        )
        | {
            f"{name}_key": _build_lookup_lineage(SALES_LINES, name)
            for name in ("product", "supplier", "city")
        }
        | {
            "customer_key": _build_lookup_lineage(
                SALES_LINES, "customer", "lookup of the version valid at ordered_at"
            )
        },
        DIMENSIONS | {"ship_date_key": DIM_DATE},
    ),
    operations.FACT_DELIVERIES: TableModel(
        operations.drill_across_dashboard,
        "one delivered parcel of an order",
        ("order_id", "parcel"),
        build_derived_lineage(
            "api_payloads",
            order_id=("body", "items[].order_id"),
            parcel=("body", "items[].parcel"),
            delivered_at=("body", "time of the first delivered event, in UTC"),
            delivery_month=("body", "first day of that month"),
            date_key=("body", "that day as yyyyMMdd"),
            city_key=(
                f"{FACT_SALES}.city_key",
                "of the order's first line; the unknown member without one",
            ),
        ),
        _DATE_AND_CITY_REFERENCES,
    ),
    end_to_end.FACT: TableModel(
        end_to_end.run_warehouse_end_to_end,
        "one accepted order line of the delivered files",
        ("line_id",),
        {
            **kept(end_to_end.LINES, ["line_id", "order_id", "product_id", "quantity"]),
            **kept(end_to_end.ORDERS, ["customer_id"]),
            **build_derived_lineage(
                end_to_end.ORDERS,
                order_month=("ordered_at", MONTH_DESCRIPTION),
                date_key=("ordered_at", DATE_KEY_DESCRIPTION),
            ),
            "net": build_lineage(end_to_end.LINES, NET_SOURCE_COLUMNS, NET_AMOUNT_SQL),
            "city_key": _build_lookup_lineage(end_to_end.ORDERS, "city"),
        },
        _DATE_AND_CITY_REFERENCES,
    ),
    incremental_fact.FACT_LINES: TableModel(
        incremental_fact.refresh_fact_incrementally,
        "one order line",
        ("line_id",),
        {
            **kept(
                "sales_flat",
                ["line_id", "revision", "order_id", "product_id", "quantity"],
                LATEST_REVISION_DESCRIPTION,
            ),
            **build_derived_lineage(
                "sales_flat",
                net=(NET_SOURCE_COLUMNS, NET_AMOUNT_SQL),
                order_month=("ordered_at", MONTH_DESCRIPTION),
            ),
            "load_no": build_lineage(
                "sales_flat", "received_at", "the load that brought that revision"
            ),
        },
    ),
    customer_links.CUSTOMER_LINKS: TableModel(
        customer_links.repair_late_customer_changes,
        "one order line with a customer and a time",
        ("line_id",),
        {
            **kept(
                "sales_flat",
                ["line_id", "customer_id", "ordered_at"],
                LATEST_REVISION_DESCRIPTION,
            ),
            "order_month": build_lineage("sales_flat", "ordered_at", MONTH_DESCRIPTION),
            **kept(
                "customer_changes",
                ["change_id", "tier"],
                "of the change in force at ordered_at",
            ),
        },
    ),
    facts.FACT_FULFILMENT: TableModel(
        facts.order_fulfilment_fact,
        "one order",
        ("order_id",),
        build_derived_lineage(
            "sales_flat",
            order_id=("order_id", "distinct values of current lines"),
            ordered_at=("ordered_at", "earliest of the order's lines"),
            shipped_on=("ship_date", "latest of the order's lines, once all have one"),
        )
        | build_derived_lineage(
            "api_payloads",
            parcel_count=("body", "the order's distinct parcels"),
            delivered_parcels=("body", "those with a delivered event"),
            accepted_at=("body", "first acceptance of any parcel"),
            delivered_at=(
                "body",
                "the last parcel's first delivery, once all have one",
            ),
            delivery_seconds=(
                "sales_flat.ordered_at body",
                "from ordered_at to delivered_at",
            ),
        ),
    ),
    facts.FACT_BACKLOG: TableModel(
        facts.daily_backlog_snapshot,
        "one country at the end of a day with open lines",
        ("snapshot_date", "country"),
        build_derived_lineage(
            "sales_flat",
            snapshot_date=(
                "ordered_at ship_date",
                "every day from an order until its shipping",
            ),
            country=("city_id cities.country", "lookup by id; null without a match"),
            open_lines=(
                "ordered_at ship_date",
                "lines ordered by then and not yet shipped",
            ),
            open_net=(NET_SOURCE_COLUMNS, "their summed net"),
            oldest_order_date=("ordered_at", "their earliest order day"),
        ),
    ),
    catalogue.TAG_BRIDGE: TableModel(
        catalogue.product_tag_bridge,
        "one tag of a product",
        ("product_id", "tag"),
        build_derived_lineage(
            "product_snapshots",
            product_id=("product_id", "every product of any snapshot"),
            tag=(
                "tags",
                "of the latest snapshot, trimmed and in lower case; null for a product without any",
            ),
            weight=("tags", "one over the product's number of tags"),
        ),
    ),
    order_system.DIM_ACCOUNT: TableModel(
        order_system.normalized_tables_to_mart,
        "one customer of the order system, and the unknown member",
        ("account_key",),
        build_derived_lineage(
            "customer",
            account_key=("c_custkey", _SURROGATE_KEY_DESCRIPTION),
            account_id=("c_custkey", COPIED_DESCRIPTION),
            account_name=("c_name", COPIED_DESCRIPTION),
            segment=("c_mktsegment", COPIED_DESCRIPTION),
            nation_name=("c_nationkey nation.n_name", "lookup by id"),
            region_name=(
                "nation.n_regionkey region.r_name",
                "lookup by id; 'Unknown' without a match",
            ),
        ),
    ),
    order_system.FACT_ORDER_ITEMS: TableModel(
        order_system.normalized_tables_to_mart,
        "one line item of the order system",
        ("source_row",),
        build_derived_lineage(
            "lineitem",
            source_row=(
                "",
                "hash of the file and position that the item was read from",
            ),
            order_id=("l_orderkey", COPIED_DESCRIPTION),
            net=("l_extendedprice l_discount", "the discounted price in cents"),
            date_key=("orders.o_orderdate", DATE_KEY_DESCRIPTION),
            order_month=("orders.o_orderdate", MONTH_DESCRIPTION),
            account_key=(
                "orders.o_custkey",
                "lookup by id; the unknown member without a match",
            ),
        ),
        {"account_key": order_system.DIM_ACCOUNT, "date_key": DIM_DATE},
    ),
    TIER_HISTORY: TableModel(
        start_tier_history,
        "one period in which a customer had the same tier",
        ("customer_id", "valid_from"),
        kept(
            TIER_CHANGES,
            ["customer_id", "tier", "change_id"],
            "from the change that starts the version",
        )
        | build_derived_lineage(TIER_CHANGES, **_VALIDITY_COLUMNS)
        | BUCKET_LINEAGE,
    ),
    LIVE_REVENUE_LINES: TableModel(
        start_daily_revenue,
        "one order line as the live revenue mart has booked it",
        ("line_id",),
        kept(
            "sales_flat",
            ["line_id", "revision", "quantity", "returned"],
            LATEST_REVISION_DESCRIPTION,
        )
        | build_derived_lineage(
            "sales_flat",
            order_date=("ordered_at", "the day"),
            region=("city_id cities.region", "lookup by id; null without a match"),
            net=(NET_SOURCE_COLUMNS, NET_AMOUNT_SQL),
        )
        | BUCKET_LINEAGE,
    ),
}
