"""Table models for the staging layer and the normalized data store (NDS)."""

from collections.abc import Callable, Mapping

from starloft.plans import end_to_end
from starloft.plans.marts import planning
from starloft.plans.metadata.model_terms import (
    BUCKET_LINEAGE,
    LATEST_REVISION_DESCRIPTION,
    MONTH_DESCRIPTION,
    Origin,
    TableModel,
    build_derived_lineage,
    kept,
    build_lineage,
)
from starloft.plans.nds import customers, exchange_rates, master_data, sales, tracking
from starloft.plans.quality import releases
from starloft.plans.sales import SALES_LINES
from starloft.plans.staging.deliveries import load_csv_to_staging
from starloft.plans.staging.ledger import STAGED_RECORDS
from starloft.plans.star.sales_star import build_star_schema
from starloft.sources.schemas import INPUT_SCHEMAS, SALES_RECORD
from starloft.streaming import customers as tier_stream
from starloft.streaming import deliveries as delivery_stream

CITIES, CATEGORIES, SUPPLIERS = (
    sales.REFERENCE_TABLES[name]
    for name in ("cities", "categories", "supplier_register")
)

_LATEST_CHANGE_DESCRIPTION = "from the customer's last change"
_ACCEPTED_RECORD_DESCRIPTION = (
    "from the line's winning record, if that passes the rules"
)


def _build_survivorship_lineage(
    source: str, key: str, attributes: tuple[str, ...], survivorship_rule: str
) -> dict[str, Origin]:
    return {
        key: build_lineage(source, key, "distinct non-null values"),
        **kept(source, attributes, f"from the {survivorship_rule} that has a value"),
        "disputed": build_lineage(
            source,
            " ".join(attributes),
            "names of the attributes that the lines disagree about",
        ),
    }


def _build_entity_model(
    table_name: str, grain: str, references: Mapping[str, str]
) -> TableModel:
    key, attributes = sales.ENTITIES[table_name]
    columns = _build_survivorship_lineage(
        "sales_flat", key, attributes, "current line received last"
    )
    return TableModel(sales.normalize_sales_to_nds, grain, (key,), columns, references)


def _build_delivered_table_model(
    grain: str, columns: Mapping[str, Origin], references: Mapping[str, str]
) -> TableModel:
    key = tuple(columns)[:1]
    return TableModel(
        end_to_end.run_warehouse_end_to_end,
        f"{grain} of the delivered files",
        key,
        columns,
        references,
    )


def _build_reference_table_model(
    job: Callable, source: str, grain: str, references: Mapping[str, str]
) -> TableModel:
    column_names = INPUT_SCHEMAS[source].names
    return TableModel(
        job, grain, (column_names[0],), kept(source, column_names), references
    )


STAGING_MODELS = {
    STAGED_RECORDS: TableModel(
        load_csv_to_staging,
        "one well-formed CSV record",
        ("file_name", "source", "line_no"),
        {
            "load_no": Origin((), "number of the load in the ledger of deliveries"),
            "load_id": Origin((), "id of the run that staged the record"),
            **kept("sales_csv", ["file_name", "line_no"]),
            "source": build_lineage(
                "sales_csv", "file_name", "path that the record was read from"
            ),
            **{
                field.name: build_lineage(
                    "sales_csv",
                    "raw_line",
                    f"field {position}, unquoted, stripped and strictly parsed",
                )
                for position, field in enumerate(SALES_RECORD, 1)
            },
        },
    ),
}

NDS_MODELS = {
    CITIES: _build_reference_table_model(build_star_schema, "cities", "one city", {}),
    CATEGORIES: _build_reference_table_model(
        sales.load_categories,
        "categories",
        "one product category",
        {"parent_id": CATEGORIES},
    ),
    SUPPLIERS: _build_reference_table_model(
        build_star_schema,
        "supplier_register",
        "one supplier",
        {"parent_id": SUPPLIERS, "city_id": CITIES},
    ),
    master_data.CATALOGUE: TableModel(
        build_star_schema,
        "one product of any snapshot",
        ("product_id",),
        kept(
            "product_snapshots",
            INPUT_SCHEMAS["product_snapshots"].names,
            "from the product's latest snapshot",
        )
        | BUCKET_LINEAGE,
        {"category_id": CATEGORIES, "supplier_id": SUPPLIERS},
    ),
    master_data.CUSTOMER_STATES: TableModel(
        build_star_schema,
        "one change of a customer",
        ("change_id",),
        kept("customer_changes", master_data.STATE_COLUMNS) | BUCKET_LINEAGE,
        {"city_id": CITIES},
    ),
    SALES_LINES: TableModel(
        build_star_schema,
        "one order line of the export, the stream or a delivered file",
        ("line_id",),
        {
            **kept(
                "sales_flat",
                INPUT_SCHEMAS["sales_flat"].names,
                f"{LATEST_REVISION_DESCRIPTION}; null if that is a CSV record",
            ),
            **{
                name: build_lineage(
                    "sales_flat",
                    f"{name} {STAGED_RECORDS}.{name}",
                    f"{LATEST_REVISION_DESCRIPTION}; ties to the last CSV record",
                )
                for name in SALES_RECORD.names
            },
            **kept(
                STAGED_RECORDS,
                ["file_name", "source", "line_no"],
                "of the winning record; null if exported",
            ),
            "feed": Origin(
                (), "the feed that brought the winning row: export, stream or csv"
            ),
            "first_received_at": build_lineage(
                "sales_flat", "received_at", "earliest of all the line's exported rows"
            ),
            "overridden": build_lineage(
                "sales_flat",
                "line_id revision",
                "the best exported row, where a CSV record beats it",
            ),
            **BUCKET_LINEAGE,
        },
        {
            "product_id": master_data.CATALOGUE,
            "supplier_id": SUPPLIERS,
            "city_id": CITIES,
            "category_id": CATEGORIES,
        },
    ),
    sales.CUSTOMERS: _build_entity_model(
        sales.CUSTOMERS, "one customer who has bought", {}
    ),
    sales.PRODUCTS: _build_entity_model(
        sales.PRODUCTS, "one product that has sold", {"category_id": CATEGORIES}
    ),
    sales.ORDERS: _build_entity_model(
        sales.ORDERS, "one order", {"customer_id": sales.CUSTOMERS, "city_id": CITIES}
    ),
    sales.ORDER_LINES: TableModel(
        sales.normalize_sales_to_nds,
        "one order line of the sales export",
        ("line_id",),
        kept("sales_flat", sales.LINE_COLUMNS, LATEST_REVISION_DESCRIPTION),
        {"order_id": sales.ORDERS, "product_id": sales.PRODUCTS},
    ),
    customers.CUSTOMER_MASTER: TableModel(
        customers.load_customers_to_nds,
        "one customer of the customer system, present or deleted",
        ("customer_id",),
        {
            **kept(
                "customer_changes",
                customers.MASTER_COLUMNS + customers.RECORD_COLUMNS,
                _LATEST_CHANGE_DESCRIPTION,
            ),
            "first_changed_at": build_lineage(
                "customer_changes",
                "changed_at",
                "earliest of all the customer's changes",
            ),
            **BUCKET_LINEAGE,
        },
        {"city_id": CITIES},
    ),
    tracking.PARCEL_EVENTS: TableModel(
        tracking.load_tracking_api_to_nds,
        "one event of a parcel",
        ("parcel", "status", "event_at"),
        build_derived_lineage(
            "api_payloads",
            parcel=("body", "items[].parcel"),
            status=("body", "items[].events[].status"),
            event_at=("body", "items[].events[].at, in UTC"),
            order_id=("body", "items[].order_id of the last item that shows the event"),
            item_no=("body", "position of that item in its response, from 0"),
            carrier=("body", "carrier of the last response that shows the event"),
            first_fetched_at=(
                "fetched_at",
                "of the first response that shows the event",
            ),
        )
        | kept(
            "api_payloads",
            ["request_id", "fetched_at"],
            "of the last response that shows the event",
        )
        | BUCKET_LINEAGE,
    ),
    exchange_rates.EXCHANGE_RATES: TableModel(
        exchange_rates.load_exchange_rates,
        "one currency and day",
        ("currency", "rate_date"),
        build_derived_lineage(
            "fx_payloads",
            currency=("body", "a key of rates"),
            rate_date=(
                "body",
                "every day from the currency's first quote to the last of any",
            ),
            rate=("body fetched_at", "the last positive rate fetched for quoted_on"),
            quoted_on=("body", "date of the latest quote up to the day"),
        ),
    ),
    planning.TARGETS: TableModel(
        planning.sales_plan_attainment,
        "one team's target in force for a month, region and category",
        ("target_id",),
        {
            **kept(
                "sales_targets",
                {*INPUT_SCHEMAS["sales_targets"].names} - {"target_month"},
                "of the version issued last",
            ),
            "plan_month": build_lineage(
                "sales_targets", "target_month", MONTH_DESCRIPTION
            ),
        },
        {"category_id": CATEGORIES},
    ),
    releases.CLEARED_LINES: TableModel(
        releases.release_quarantined_lines,
        "one order line that isn't held in quarantine",
        ("line_id",),
        {
            **kept(
                "sales_flat", releases.VALIDATED_COLUMNS, LATEST_REVISION_DESCRIPTION
            ),
            "hold": Origin(
                (), "when and why the line was held and released; null if it never was"
            ),
            "held_revision": Origin(
                (), "the revision that is being held, so always null here"
            ),
            **BUCKET_LINEAGE,
        },
    ),
    end_to_end.CUSTOMERS: _build_delivered_table_model(
        "one customer",
        _build_survivorship_lineage(
            STAGED_RECORDS, "customer_id", ("segment",), "last accepted record"
        ),
        {},
    ),
    end_to_end.PRODUCTS: _build_delivered_table_model(
        "one product",
        _build_survivorship_lineage(
            STAGED_RECORDS, "product_id", ("product_name",), "last accepted record"
        ),
        {},
    ),
    end_to_end.ORDERS: _build_delivered_table_model(
        "one order",
        kept(
            STAGED_RECORDS,
            ["order_id", "ordered_at", "city_id", "customer_id"],
            "from its first accepted line",
        ),
        {"customer_id": end_to_end.CUSTOMERS, "city_id": CITIES},
    ),
    end_to_end.LINES: _build_delivered_table_model(
        "one accepted order line",
        kept(STAGED_RECORDS, sales.LINE_COLUMNS, _ACCEPTED_RECORD_DESCRIPTION),
        {"order_id": end_to_end.ORDERS, "product_id": end_to_end.PRODUCTS},
    ),
    tier_stream.TIER_CHANGES: TableModel(
        tier_stream.start_tier_history,
        "the last streamed change of a customer at one time",
        ("customer_id", "changed_at"),
        kept(
            "customer_changes",
            ["customer_id", "changed_at", "change_id", "is_deleted", "tier"],
        )
        | BUCKET_LINEAGE,
    ),
    delivery_stream.ORDER_MILESTONES: TableModel(
        delivery_stream.start_order_deliveries,
        "the placing of an order, or the delivery of one of its parcels",
        ("order_id", "parcel"),
        build_derived_lineage(
            "api_payloads",
            order_id=("sales_flat.order_id body", "from either stream"),
            parcel=("body", "items[].parcel; null for the placing"),
            reached_at=("sales_flat.ordered_at body", "the earliest time seen"),
        )
        | BUCKET_LINEAGE,
    ),
}
