"""Schemas of the source tables. Each field's comment is its data dictionary entry."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
DOUBLE = DoubleType()
AMOUNT = DecimalType(18, 2)
PRICE = DecimalType(12, 2)
FRACTION = DecimalType(6, 4)
RATE = DecimalType(18, 6)
TEXT_ARRAY = ArrayType(TEXT)


def _schema(*fields: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in fields
        ]
    )


SALES_FLAT = _schema(
    ("line_id", ID, "The order line"),
    ("revision", INT, "Version of the line; higher is newer"),
    ("received_at", TIMESTAMP_NTZ, "When this revision first landed"),
    ("order_id", ID, "The order that the line belongs to"),
    ("ordered_at", TIMESTAMP_NTZ, "When the order was placed"),
    ("customer_id", ID, "The buyer; null for guests"),
    ("segment", TEXT, "The buyer's market segment"),
    ("city_id", ID, "Where the order goes"),
    ("channel", TEXT, "How the order was placed: web, app, shop, phone or dealer"),
    ("payment", TEXT, "How the order was paid"),
    ("shipping_fee", AMOUNT, "Fee for the whole order, repeated on its lines"),
    ("order_total", AMOUNT, "Amount first billed for the whole order, fee included"),
    ("product_id", ID, "The product sold"),
    ("product_name", TEXT, "The product's name at the time of sale"),
    ("brand", TEXT, "The product's brand at the time of sale"),
    ("category_id", ID, "The product's category at the time of sale"),
    ("supplier_id", ID, "The product's supplier at the time of sale"),
    ("quantity", INT, "Units sold"),
    ("unit_price", PRICE, "Price of one unit before the discount"),
    ("discount", FRACTION, "Share of the price taken off"),
    ("status", TEXT, "Progress of the line: open, shipped or closed"),
    ("ship_date", DATE, "When the line was shipped"),
    ("returned", FLAG, "Whether the goods came back"),
    ("note", TEXT, "Free text"),
)

SALES_CSV = _schema(
    ("file_name", TEXT, "The delivered file; names sort by delivery day"),
    ("line_no", COUNT, "Position in the file, from 1"),
    ("raw_line", TEXT, "The line as delivered"),
)

CUSTOMER_CHANGES = _schema(
    ("change_id", ID, "The source system's sequence number"),
    ("customer_id", ID, "The customer that changed"),
    ("changed_at", TIMESTAMP_NTZ, "When the change took effect"),
    ("received_at", TIMESTAMP_NTZ, "When the change first landed"),
    ("is_deleted", FLAG, "Whether the change deletes the customer"),
    ("full_name", TEXT, "Name, as typed"),
    ("email", TEXT, "Email address, as typed"),
    ("phone", TEXT, "Phone number, as typed"),
    ("birth_date", TEXT, "Date of birth, as typed"),
    ("city_id", ID, "Home city"),
    ("tier", TEXT, "Loyalty tier: basic, silver, gold or platinum"),
)

PRODUCT_SNAPSHOTS = _schema(
    ("product_id", ID, "The product"),
    ("snapshot_date", DATE, "When the catalogue was dumped"),
    ("product_name", TEXT, "Name in the catalogue"),
    ("brand", TEXT, "Brand in the catalogue"),
    ("category_id", ID, "Category, at any level of the tree"),
    ("supplier_id", ID, "Who supplies the product"),
    ("list_price", PRICE, "Advertised price of one unit"),
    ("unit_cost", PRICE, "What one unit costs to buy"),
    ("tags", TEXT_ARRAY, "Free-form labels"),
)

SUPPLIER_REGISTER = _schema(
    ("supplier_id", ID, "The supplier"),
    ("supplier_name", TEXT, "Registered name"),
    ("parent_id", ID, "The supplier that owns this one"),
    ("city_id", ID, "Where the supplier is based"),
)

PAYLOADS = _schema(
    ("request_id", ID, "The API call"),
    ("fetched_at", TIMESTAMP_NTZ, "When the response was fetched"),
    ("http_status", INT, "Status code; null after a timeout"),
    ("body", TEXT, "The response as received"),
)

LOAD_LOG = _schema(
    ("entry_id", ID, "Rises in order of logging"),
    ("load_id", TEXT, "One run over many tables"),
    ("table_name", TEXT, "The table being loaded"),
    ("status", TEXT, "started, succeeded or failed"),
    ("logged_at", TIMESTAMP_NTZ, "When the entry was made"),
    ("row_count", COUNT, "Rows written"),
    ("error", TEXT, "Why the load failed"),
    ("inputs", TEXT_ARRAY, "The tables read"),
)

ERASURE_REQUESTS = _schema(
    ("erasure_id", ID, "The request to have personal data erased"),
    ("customer_id", ID, "Who sent it; null if the sender wasn't identified"),
    ("requested_at", TIMESTAMP_NTZ, "When it was sent"),
)

SALES_TARGETS = _schema(
    ("target_id", ID, "One version of a target; rises in order of entry"),
    ("team_id", ID, "The planning team"),
    ("issued_at", TIMESTAMP_NTZ, "When this version was decided"),
    ("target_month", DATE, "A day of the planned month"),
    ("region", TEXT, "The sales region planned for"),
    ("category_id", ID, "The category planned for, without those below it"),
    (
        "target_revenue",
        DecimalType(14, 2),
        "The team's share of the revenue; null if the target is withdrawn",
    ),
)

CITIES = _schema(
    ("city_id", ID, "The city"),
    ("city_name", TEXT, "Name; not unique"),
    ("country", TEXT, "Country of the city"),
    ("region", TEXT, "Sales region of the country"),
    ("currency", TEXT, "Code of the local currency"),
)

CATEGORIES = _schema(
    ("category_id", ID, "The category"),
    ("parent_id", ID, "The category above; null at a root"),
    ("category_name", TEXT, "Name; not unique"),
)

# The order system source is already normalized. Only the columns in use are declared.
ORDER_SYSTEM = {
    "lineitem": _schema(
        ("l_orderkey", ID, "The order"),
        ("l_extendedprice", DOUBLE, "Price of the whole line"),
        ("l_discount", DOUBLE, "Share of the price taken off"),
    ),
    "orders": _schema(
        ("o_orderkey", ID, "The order"),
        ("o_custkey", ID, "The buyer"),
        ("o_orderdate", TIMESTAMP_NTZ, "When the order was placed"),
    ),
    "customer": _schema(
        ("c_custkey", ID, "The customer"),
        ("c_name", TEXT, "Name"),
        ("c_nationkey", INT, "Home nation"),
        ("c_mktsegment", TEXT, "Market segment"),
    ),
    "nation": _schema(
        ("n_nationkey", INT, "The nation"),
        ("n_name", TEXT, "Name"),
        ("n_regionkey", INT, "Region"),
    ),
    "region": _schema(("r_regionkey", INT, "The region"), ("r_name", TEXT, "Name")),
}

INPUT_SCHEMAS = {
    "sales_flat": SALES_FLAT,
    "sales_csv": SALES_CSV,
    "customer_changes": CUSTOMER_CHANGES,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "supplier_register": SUPPLIER_REGISTER,
    "api_payloads": PAYLOADS,
    "fx_payloads": PAYLOADS,
    "load_log": LOAD_LOG,
    "cities": CITIES,
    "categories": CATEGORIES,
    **ORDER_SYSTEM,
    "sales_targets": SALES_TARGETS,
    "erasure_requests": ERASURE_REQUESTS,
}

# Fields of a source CSV record, in file order. Non-nullable fields are required.
SALES_RECORD = (
    StructType()
    .add("line_id", ID, nullable=False)
    .add("revision", INT, nullable=False)
    .add("order_id", ID, nullable=False)
    .add("ordered_at", TIMESTAMP_NTZ)
    .add("customer_id", ID)
    .add("segment", TEXT)
    .add("city_id", ID)
    .add("product_id", ID)
    .add("product_name", TEXT)
    .add("quantity", INT)
    .add("unit_price", PRICE)
    .add("discount", FRACTION)
)

_TRACKING_EVENT = StructType().add("status", TEXT).add("at", TEXT)
_TRACKING_ITEM = (
    StructType()
    .add("parcel", TEXT)
    .add("order_id", ID)
    .add("events", ArrayType(_TRACKING_EVENT))
)
TRACKING_BODY = (
    StructType().add("carrier", TEXT).add("items", ArrayType(_TRACKING_ITEM))
)

# Parse rates as variants so their sign can be validated before they are reduced to six decimal places.
EXCHANGE_RATE_BODY = (
    StructType().add("date", TEXT).add("rates", MapType(TEXT, VariantType()))
)
