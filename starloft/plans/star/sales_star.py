"""The sales star schema: six dimensions and a fact table at order-line grain, built from the normalized store."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, lower, unhex, when

from starloft.functions.dates import date_key, in_months
from starloft.functions.keys import UNKNOWN_KEY, row_checksum
from starloft.operators.dimensions import DimensionLookup, build_dimension, build_fact
from starloft.operators.quality import require_matching_totals, require_key_integrity
from starloft.operators.skew import fits_broadcast, lookup_join_all, lookup_join
from starloft.plans.nds.lines import merge_export
from starloft.plans.nds.master_data import CATALOGUE, CUSTOMER_STATES, load_master_data
from starloft.plans.nds.sales import REFERENCE_TABLES
from starloft.plans.sales import (
    SALES_EXPORT,
    SALES_LINES,
    compute_control_totals,
    read_stored_lines,
    with_derived_columns,
)
from starloft.plans.star.dimensions import (
    CUSTOMER_VERSION_KEY,
    DIM_DATE,
    STATUS_FLAGS,
    STATUS_KEY_DIGITS,
    build_customer_versions,
    extend_calendar,
    compute_status_key,
)
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize
from starloft.sources.tables import NULL_PARTITION, Version
from starloft.sources.warehouse import Warehouse

FACT_SALES = "dds.fact_sales"

# Maps each foreign key of the fact table to its dimension. `ship_date_key` also references the date dimension.
DIMENSIONS = {
    "date_key": DIM_DATE,
    "customer_key": "dds.dim_customer",
    "product_key": "dds.dim_product",
    "supplier_key": "dds.dim_supplier",
    "city_key": "dds.dim_city",
    "status_key": "dds.dim_status",
}

# Order line columns copied to the fact table. The natural keys allow counting customers missing from the dimension.
LINE_ATTRIBUTES = (
    *(
        "line_id",
        "revision",
        "order_id",
        "customer_id",
        "product_id",
        "category_id",
        "supplier_id",
        "city_id",
    ),
    *("segment", "ordered_at", "quantity"),
)
_LOOKUP_DIMENSIONS = ("customer", "product", "supplier", "city")
_VALIDITY_COLUMNS = ("valid_from", "valid_to", "version_no", "is_current")


class StarSnapshot:
    """A consistent snapshot of the star schema: the fact table and the exact table versions it was built from."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.version = warehouse.table(FACT_SALES).current()

    def built_from(self, table_name: str) -> Version | None:
        """Return the table version the fact was built from, or None if there is no fact or that version was removed."""
        source_versions = (
            self.version.notes.get("built_from", {}) if self.version else {}
        )
        return self._warehouse.table(table_name).as_noted(
            source_versions.get(table_name)
        )

    def fact(self, months: Collection[str] | None = None) -> DataFrame:
        return self._warehouse.table(FACT_SALES).read(self.version, months)

    def dimension(self, key: str) -> DataFrame:
        return self._warehouse.table(DIMENSIONS[key]).read(
            self.built_from(DIMENSIONS[key])
        )

    def with_attributes(
        self,
        fact: DataFrame,
        columns: Iterable[str],
        unlabelled: Collection[str] = (),
        keep_keys: bool = True,
    ) -> DataFrame:
        """Add the dimension attributes listed in `columns` to the fact rows, joining only the dimensions needed.

        Attributes in `unlabelled` are null for the unknown member, instead of 'Unknown'. If `keep_keys` is false, keys
        not in `columns` are dropped, and those of small dimensions are replaced by their attributes before any shuffle.
        """
        columns = set(columns)
        missing_columns = columns - set(fact.columns)
        lookups = {}
        for key in DIMENSIONS:
            dimension = self.dimension(key)
            if attributes := [
                name for name in dimension.columns if name in missing_columns
            ]:
                null_if_unknown = {
                    name: when(col(key) != UNKNOWN_KEY, col(name))
                    for name in {*attributes} & {*unlabelled}
                }
                lookups[key] = dimension.select(key, *attributes).withColumns(
                    null_if_unknown
                )
        small_dims = {
            key: table for key, table in lookups.items() if fits_broadcast(table)
        }
        large_dims = {
            key: table for key, table in lookups.items() if key not in small_dims
        }
        if keep_keys:
            return lookup_join_all(
                _join_with_binary_keys(fact, large_dims),
                small_dims,
                ["line_id"],
                "left",
            )
        return _join_with_binary_keys(
            lookup_join_all(fact, small_dims, ["line_id"], "left"), large_dims
        ).drop(*DIMENSIONS.keys() - columns)


def _join_with_binary_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join dimensions that need a shuffle. Hashed keys don't compress, so they are shuffled as binary, not as hex."""
    if not dimensions:
        return fact
    hashed_keys = [key for key in DIMENSIONS if (key, "string") in fact.dtypes]

    def unhex_keys(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {key: unhex(key) for key in hashed_keys if key in df.columns}
        )

    joined_df = lookup_join_all(
        unhex_keys(fact),
        {key: unhex_keys(table) for key, table in dimensions.items()},
        ["line_id"],
        "left",
    )
    return joined_df.withColumns({key: lower(F.hex(key)) for key in hashed_keys})


def check_fact(
    fact: DataFrame, source: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise unless every foreign key of the fact resolves and its line count and net total match the source.

    A column that ends in a dimension's key, such as `ship_date_key`, is checked as a role-playing reference to it.
    """
    role_keys = {
        key: [name for name in fact.columns if name.endswith(f"_{key}")]
        for key in dimensions
    }
    references = {
        key: [fact, *[fact.selectExpr(f"{role} AS {key}") for role in role_keys[key]]]
        for key in dimensions
    }
    run_concurrently(
        fact.sparkSession,
        lambda: require_key_integrity(
            {key: (dimension, references[key]) for key, dimension in dimensions.items()}
        ),
        lambda: require_matching_totals(
            compute_control_totals(source), compute_control_totals(fact), "The fact"
        ),
    )


def refresh_star(warehouse: Warehouse) -> None:
    """Refresh the dimensions and the fact table in one transaction, with the normalized store as the only source.

    Each line references the customer version valid at order time. Null and unmatched ids map to the unknown member.
    The fact is partitioned by order month, and only months with a changed line or dimension member are rewritten.
    """
    sources = [SALES_LINES, *DIMENSIONS.values()]
    before = dict(
        zip(sources, map(StarSnapshot(warehouse).built_from, sources), strict=True)
    )
    lines_table = warehouse.table(SALES_LINES)
    incremental = all(before.values())
    lines = read_stored_lines(warehouse)
    with warehouse.all_or_nothing():
        new_lines = (
            lines_table.read(lines_table.current().without(before[SALES_LINES]))
            if incremental
            else lines
        )
        dimensions = _publish_dimensions(warehouse, new_lines)
        months = _find_stale_months(warehouse, before) if incremental else None
        as_of_columns = {"customer": "ordered_at"}
        lookups = [
            DimensionLookup(
                dimensions[f"{name}_key"],
                f"{name}_key",
                f"{name}_id",
                as_of_columns.get(name),
                name,
            )
            for name in _LOOKUP_DIMENSIONS
        ]
        derived_columns = (
            coalesce("file_name", "feed").alias("source_name"),
            "order_month",
            "net",
        )
        computed_keys = (
            date_key("ordered_at").alias("date_key"),
            date_key("ship_date").alias("ship_date_key"),
            compute_status_key(),
        )
        lines_to_load = (
            lines.where(in_months("ordered_at", months)) if incremental else lines
        )
        warehouse.publish(
            FACT_SALES,
            build_fact(
                lines_to_load,
                "line_id",
                lookups,
                [*LINE_ATTRIBUTES, *derived_columns, *computed_keys],
                "order_month",
            ),
            sources,
            partition_by="order_month",
            clustered=False,
            replacing=(
                [month or NULL_PARTITION for month in months] if incremental else None
            ),
            check=partial(check_fact, source=lines, dimensions=dimensions),
            built_from={
                name: warehouse.table(name).current().as_note() for name in sources
            },
        )


def _publish_dimensions(
    warehouse: Warehouse, new_lines: DataFrame
) -> dict[str, DataFrame]:
    def publish(
        name: str,
        source: str,
        members: DataFrame,
        natural_key: Sequence[str],
        **options: int,
    ) -> DataFrame:
        dimension = build_dimension(members, name, natural_key, **options)
        return warehouse.publish(DIMENSIONS[f"{name}_key"], dimension, [source])

    def build_customers() -> DataFrame:
        return build_customer_versions(
            warehouse.read(CUSTOMER_STATES)
        ).withColumnRenamed("city_id", "home_city_id")

    product_columns = (
        "product_id",
        "product_name",
        "brand",
        "category_id AS listed_category_id",
        "list_price",
    )
    suppliers = REFERENCE_TABLES["supplier_register"]
    cities = REFERENCE_TABLES["cities"]
    supplier_names = warehouse.read(suppliers).select("supplier_id", "supplier_name")
    flags = new_lines.select(*STATUS_FLAGS)
    if warehouse.has(DIMENSIONS["status_key"]):
        existing_statuses = warehouse.read(DIMENSIONS["status_key"]).where(
            col("status_key") != UNKNOWN_KEY
        )
        flags = flags.union(existing_statuses.select(*STATUS_FLAGS))
    published_dims = run_concurrently(
        warehouse.spark,
        lambda: extend_calendar(
            warehouse, new_lines, ["ordered_at", "ship_date"], [SALES_LINES]
        ),
        lambda: publish(
            "customer", CUSTOMER_STATES, build_customers(), CUSTOMER_VERSION_KEY
        ),
        lambda: publish(
            "product",
            CATALOGUE,
            warehouse.read(CATALOGUE).selectExpr(*product_columns),
            ["product_id"],
        ),
        lambda: publish("supplier", suppliers, supplier_names, ["supplier_id"]),
        lambda: publish("city", cities, warehouse.read(cities), ["city_id"]),
        lambda: publish(
            "status",
            SALES_LINES,
            flags.distinct(),
            STATUS_FLAGS,
            key_digits=STATUS_KEY_DIGITS,
        ),
    )
    return dict(zip(DIMENSIONS, published_dims, strict=True))


def _find_stale_months(
    warehouse: Warehouse, before: Mapping[str, Version]
) -> list[str | None]:
    """Return the order months whose lines or referenced dimension members changed since the given versions.

    Row checksums are summed per month, negative for old rows and positive for new ones, so unchanged rows cancel out.
    """

    def read_signed_diff(name: str) -> DataFrame:
        table = warehouse.table(name)
        previous = before[name]
        current = table.current()
        deltas = (previous.without(current), -1), (current.without(previous), 1)
        return reduce(
            DataFrame.union,
            [table.read(delta).withColumn("sign", lit(sign)) for delta, sign in deltas],
        )

    def compute_signed_checksums(df: DataFrame, columns: Iterable[str]) -> DataFrame:
        return df.select(
            "order_month",
            (col("sign") * row_checksum("line_id", *columns)).alias("amount"),
        )

    def compute_dimension_checksums(name: str) -> DataFrame:
        members = read_signed_diff(DIMENSIONS[f"{name}_key"])
        columns = members.drop("sign").columns
        changed_df = materialize(
            members.groupBy(columns)
            .agg(F.sum("sign").cast("int").alias("sign"))
            .where("sign != 0")
        )
        valid_at_order_time = expr(
            "valid_from <= ordered_at AND (valid_to IS NULL OR ordered_at < valid_to)"
        )
        lines = read_stored_lines(warehouse).select(
            "line_id", "ordered_at", "order_month", f"{name}_id"
        )
        affected_lines = lookup_join(
            lines,
            changed_df,
            [f"{name}_id"],
            ["line_id"],
            where=valid_at_order_time if name == "customer" else None,
        )
        return compute_signed_checksums(
            affected_lines,
            [column for column in columns if column not in _VALIDITY_COLUMNS],
        )

    tracked_columns = (
        *LINE_ATTRIBUTES,
        *STATUS_FLAGS,
        "net",
        "ship_date",
        "file_name",
        "feed",
    )
    dim_checksums = run_concurrently(
        warehouse.spark,
        *[partial(compute_dimension_checksums, name) for name in _LOOKUP_DIMENSIONS],
    )
    all_checksums = reduce(
        DataFrame.union,
        dim_checksums,
        compute_signed_checksums(
            with_derived_columns(read_signed_diff(SALES_LINES)), tracked_columns
        ),
    )
    monthly_sums = all_checksums.groupBy(col("order_month").cast("string")).agg(
        F.sum("amount").alias("balance")
    )
    return [month for month, _ in monthly_sums.where("balance != 0").collect()]


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the export and master data, run `refresh_star`, and return the fact with selected dimension attributes.

    Lines already loaded into the warehouse's line table by streaming or file ingestion are included too.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda: merge_export(warehouse, read_input(spark, data_dir, SALES_EXPORT)),
        lambda: load_master_data(warehouse, data_dir),
    )
    refresh_star(warehouse)
    star = StarSnapshot(warehouse)
    attributes = ["tier", "product_name", "supplier_name", "region", "status"]
    return star.with_attributes(star.fact(), attributes).select(
        "line_id", *DIMENSIONS, *attributes, "quantity", "net"
    )
