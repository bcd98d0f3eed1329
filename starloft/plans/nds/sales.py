"""Normalize the sales export into normalized data store (NDS) tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from starloft.operators.normalization import Entity, extract_entity
from starloft.operators.quality import require_key_integrity, require_unique
from starloft.operators.skew import lookup_join
from starloft.plans.sales import current_lines
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

ORDERS = "nds.orders"
CUSTOMERS = "nds.customers"
PRODUCTS = "nds.products"
ORDER_LINES = "nds.order_lines"
RESOLVED_CONFLICTS = "quality.settled_conflicts"

ENTITIES = {
    ORDERS: Entity("order_id", ("ordered_at", "customer_id", "city_id", "channel")),
    CUSTOMERS: Entity("customer_id", ("segment",)),
    PRODUCTS: Entity("product_id", ("product_name", "brand", "category_id")),
}
LINE_COLUMNS = (
    "line_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
)

# Reference sources that are already normalized, mapped to their NDS tables.
REFERENCE_TABLES = {
    "cities": "nds.cities",
    "categories": "nds.categories",
    "supplier_register": "nds.suppliers",
}


def normalize_sales_to_nds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write normalized order, customer, product and order line tables, and return them joined back together.

    Conflicting attribute values are resolved using the most recently received line and recorded in a quality table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    attributes = [name for entity in ENTITIES.values() for name in entity.attributes]
    flat = materialize(
        current_lines(spark, data_dir).select(*LINE_COLUMNS, *attributes, "received_at")
    )

    def publish_table(name: str) -> DataFrame:
        if name == ORDER_LINES:
            return warehouse.publish(name, flat.select(*LINE_COLUMNS), ["sales_flat"])
        return warehouse.publish(
            name,
            extract_entity(flat, ENTITIES[name], ["received_at", "line_id"]),
            ["sales_flat"],
        )

    with warehouse.all_or_nothing():
        *entities, lines = run_concurrently(
            spark, *[partial(publish_table, name) for name in (*ENTITIES, ORDER_LINES)]
        )
        orders, customers, products = (entity.drop("disputed") for entity in entities)
        keys = {
            "order_id": (orders, [lines]),
            "product_id": (products, [lines]),
            "customer_id": (customers, [orders]),
        }
        conflicts = _get_resolved_conflicts(dict(zip(ENTITIES, entities, strict=True)))
        run_concurrently(
            spark,
            lambda: require_key_integrity(keys | {"line_id": (lines, [])}),
            lambda: warehouse.publish(RESOLVED_CONFLICTS, conflicts, list(ENTITIES)),
        )
    enriched_orders = lookup_join(
        orders, customers, ["customer_id"], ["order_id"], "left"
    )
    enriched_lines = lookup_join(lines, enriched_orders, ["order_id"], ["line_id"])
    return lookup_join(
        enriched_lines, products, ["product_id"], ["line_id"], "left"
    ).select(
        *(
            "line_id",
            "order_id",
            "ordered_at",
            "customer_id",
            "segment",
            "city_id",
            "channel",
        ),
        *(
            "product_id",
            "product_name",
            "brand",
            "category_id",
            "quantity",
            "unit_price",
            "discount",
        ),
    )


def _get_resolved_conflicts(entity_tables: dict[str, DataFrame]) -> DataFrame:
    def get_table_conflicts(name: str) -> DataFrame:
        entity = ENTITIES[name]
        values = ", ".join(
            f"'{attribute}', string({attribute})" for attribute in entity.attributes
        )
        conflicts = entity_tables[name].withColumn("attribute", explode("disputed"))
        return conflicts.selectExpr(
            f"'{name}' AS table_name",
            f"{entity.key} AS key_value",
            "attribute",
            f"map({values})[attribute] AS chosen",
        )

    return reduce(DataFrame.union, map(get_table_conflicts, entity_tables))


def load_reference_table(warehouse: Warehouse, data_dir: str, source: str) -> None:
    """Load one of the `REFERENCE_TABLES` into the NDS after validating that its key is unique."""
    df = read_input(warehouse.spark, data_dir, source)
    warehouse.publish(
        REFERENCE_TABLES[source],
        df,
        [source],
        check=partial(require_unique, key=df.columns[0]),
    )


def load_categories(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Load the category hierarchy into the NDS."""
    load_reference_table(Warehouse(spark, warehouse_dir), data_dir, "categories")
