"""Source key checks: duplicate keys, orphaned foreign keys and likely duplicate customers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, regexp_replace, trim

from starloft.operators.quality import (
    ForeignKeyTarget,
    check_foreign_keys,
    check_unique,
)
from starloft.operators.similarity import similar_pairs
from starloft.plans.sales import read_current_customers
from starloft.plans.staging.feeds import real_birth_date
from starloft.sources.inputs import read_input

# Per table: the business key's id and timestamp, and the version column that distinguishes rows with the same key.
# The feeds guarantee that rows with the same key and version are exact duplicates, so other columns needn't be read.
EXPECTED_KEYS = {
    "sales_flat": ("line_id", "NULL", "revision"),
    "customer_changes": ("customer_id", "changed_at", "change_id"),
    "product_snapshots": ("product_id", "snapshot_date", "snapshot_date"),
}

# The parent table for each referenced key.
PARENT_TABLES = {
    "customer_id": "customer_changes",
    "product_id": "product_snapshots",
    "supplier_id": "supplier_register",
    "category_id": "categories",
    "city_id": "cities",
}

# Per table: its foreign key columns, mapped to the parent keys they reference.
FOREIGN_KEYS = {
    "sales_flat": {name: name for name in PARENT_TABLES},
    "product_snapshots": {"supplier_id": "supplier_id", "category_id": "category_id"},
    "customer_changes": {"city_id": "city_id"},
    "supplier_register": {"city_id": "city_id", "parent_id": "supplier_id"},
    "categories": {"parent_id": "category_id"},
}


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys shared by multiple source rows, distinguishing exact duplicates from conflicting rows."""

    def find_duplicates(name: str) -> DataFrame:
        key_id, key_time, version_col = EXPECTED_KEYS[name]
        keys = [
            col(key_id).alias("key_id"),
            expr(key_time).cast("timestamp_ntz").alias("key_time"),
        ]
        duplicates = check_unique(
            read_input(spark, data_dir, name), keys, [version_col]
        )
        return duplicates.selectExpr(
            f"'{name}' AS table_name", "*", "distinct_rows > 1 AS is_conflict"
        )

    return reduce(DataFrame.union, map(find_duplicates, EXPECTED_KEYS))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphaned foreign key value in the sources with its row count."""
    parents = {
        key: ForeignKeyTarget(read_input(spark, data_dir, table), key)
        for key, table in PARENT_TABLES.items()
    }

    def find_orphans(name: str) -> DataFrame:
        targets = {column: parents[key] for column, key in FOREIGN_KEYS[name].items()}
        return check_foreign_keys(
            read_input(spark, data_dir, name), targets
        ).selectExpr(f"'{name}' AS table_name", "*")

    return reduce(DataFrame.union, map(find_orphans, FOREIGN_KEYS))


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of current customers with the same city and birth date and similar names.

    Names match within an edit distance of two, ignoring case and spaces.
    """
    customers = read_current_customers(spark, data_dir).select(
        "customer_id",
        "city_id",
        real_birth_date(trim("birth_date")).alias("birth_date"),
        regexp_replace(lower("full_name"), r"[ \t\xA0]+", "").alias("name"),
    )
    pairs = similar_pairs(
        customers.where("name != ''"), "customer_id", "name", ["city_id", "birth_date"]
    )
    return pairs.withColumnsRenamed(
        {"key_a": "customer_a", "key_b": "customer_b", "distance": "name_distance"}
    )
