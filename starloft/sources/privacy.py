"""Identify PII fields and nullify them for customers who requested erasure."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr
from pyspark.sql.types import StructType

from starloft.operators.skew import lookup_join

ERASED_CUSTOMERS = "privacy.erased_customers"
PII_FIELDS = ("full_name", "email", "phone", "birth_date", "note")


def _get_pii_fields_by_prefix(schema: StructType) -> dict[str, list[str]]:
    """Return the PII fields of each customer record, keyed by prefix: '' at top level, 'column.' for a struct."""
    nested = {
        f"{field.name}.": field.dataType
        for field in schema
        if isinstance(field.dataType, StructType)
    }
    structs = {"": schema} | nested
    customer_fields = {
        prefix: struct.names
        for prefix, struct in structs.items()
        if "customer_id" in struct.names
    }
    pii_fields = {
        prefix: [name for name in names if name in PII_FIELDS]
        for prefix, names in customer_fields.items()
    }
    return {prefix: names for prefix, names in pii_fields.items() if names}


def has_pii_fields(schema: StructType) -> bool:
    """Return whether the schema has PII fields associated with a `customer_id`."""
    return bool(_get_pii_fields_by_prefix(schema))


def count_pii_values(schema: StructType) -> Column:
    """Count non-null PII values per record, as an array of (`customer_id`, `personal_values`), top level first."""

    def build_count_struct(prefix: str, names: list[str]) -> Column:
        count_expr = " + ".join(f"bigint({prefix}{name} IS NOT NULL)" for name in names)
        return expr(
            f"struct({prefix}customer_id AS customer_id, {count_expr} AS personal_values)"
        )

    return array(
        *[
            build_count_struct(*item)
            for item in _get_pii_fields_by_prefix(schema).items()
        ]
    )


def get_non_pii_fields(schema: StructType) -> list[str]:
    """Return the paths of all non-PII fields, which an erasure must leave unchanged."""
    paths = []
    for field in schema:
        nested_names = (
            field.dataType.names if isinstance(field.dataType, StructType) else []
        )
        paths += [f"{field.name}.{name}" for name in nested_names] or [field.name]
    return [path for path in paths if path.rpartition(".")[2] not in PII_FIELDS]


def nullify_pii(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Set the given customers' PII fields to null, keeping all rows. A null `customer_id` never matches.

    `customers_df` must be unique on `customer_id`.
    """
    columns = df.columns
    erased_df = customers_df.selectExpr("customer_id AS _owner", "true AS _erased")
    for prefix, names in _get_pii_fields_by_prefix(df.schema).items():
        keyed_df = df.withColumn("_owner", col(f"{prefix}customer_id"))
        updates = {name: expr(f"if(_erased, NULL, {prefix}{name})") for name in names}
        if column := prefix.removesuffix("."):
            updates = {
                column: reduce(
                    lambda struct, field: struct.withField(*field),
                    updates.items(),
                    col(column),
                )
            }
        df = (
            lookup_join(keyed_df, erased_df, ["_owner"], columns, "left")
            .withColumns(updates)
            .select(columns)
        )
    return df
