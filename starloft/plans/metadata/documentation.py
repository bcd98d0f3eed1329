"""Generate documentation directly from the tables so that it stays in sync with them."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, explode, lit, when

from starloft.operators.profiling import profile_columns
from starloft.plans.marts.monthly import SALES_MART
from starloft.plans.marts.sales import (
    CUSTOMER_MART,
    MARGIN_MART,
    PRODUCT_MART,
    SUPPLIER_MART,
)
from starloft.plans.metadata.model import MODEL
from starloft.plans.metadata.model_store import CATEGORIES
from starloft.plans.metadata.model_terms import Origin
from starloft.plans.nds.customers import CUSTOMER_MASTER
from starloft.plans.nds.sales import ORDER_LINES
from starloft.plans.nds.tracking import PARCEL_EVENTS
from starloft.plans.staging.deliveries import read_delivered_lines
from starloft.plans.staging.ledger import STAGED_RECORDS
from starloft.plans.star.sales_star import FACT_SALES
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input_with_inferred_schema, read_input
from starloft.sources.literals import create_literal_df
from starloft.sources.schemas import INPUT_SCHEMAS
from starloft.sources.scratch import materialize, materialize_with_aggregate
from starloft.sources.warehouse import Warehouse

DATA_DICTIONARY = "metadata.data_dictionary"
WAREHOUSE_SCHEMA = "metadata.warehouse_schema"
ETL_MAPPINGS = "metadata.etl_mappings"

SOURCE_KEYS = {
    "sales_flat": ("line_id", "revision"),
    "customer_changes": ("change_id",),
    "product_snapshots": ("product_id", "snapshot_date"),
    "supplier_register": ("supplier_id",),
    "cities": ("city_id",),
    "categories": ("category_id",),
}

# Tables the documentation jobs build if missing. Tables fed by files and APIs are built only for the ETL mappings.
_CORE_TABLES = (FACT_SALES, CATEGORIES, ORDER_LINES, CUSTOMER_MASTER)
_CORE_MARTS = (SALES_MART, PRODUCT_MART, CUSTOMER_MART, SUPPLIER_MART, MARGIN_MART)
_DELIVERY_TABLES = (STAGED_RECORDS, PARCEL_EVENTS)
_UNDECLARED_LINEAGE = Origin((), "not declared in the model")


def build_data_dictionary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the data type, key role, description and exact statistics of every source table column."""

    def profile_table(name: str) -> DataFrame:
        comments = create_literal_df(
            spark,
            [(f.name, f.metadata["comment"]) for f in INPUT_SCHEMAS[name]],
            "column_name string, description string",
        )
        column = col("column_name")
        key_role = when(column.isin(*SOURCE_KEYS[name]), "key").when(
            column.endswith("_id"), "reference"
        )
        profile = profile_columns(
            read_input_with_inferred_schema(spark, data_dir, name)
        ).join(comments, "column_name", "left")
        return profile.select(
            lit(name).alias("table_name"),
            *("column_name", "column_no", "data_type"),
            key_role.otherwise("attribute").alias("key_role"),
            *("row_count", "null_count", "distinct_count", "description"),
        )

    dictionary = reduce(DataFrame.union, map(profile_table, SOURCE_KEYS))
    return Warehouse(spark, warehouse_dir).publish(
        DATA_DICTIONARY, dictionary, list(SOURCE_KEYS)
    )


def load_missing_tables(
    warehouse: Warehouse, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Build any of the given tables and core marts that are missing, then return all modelled tables that exist."""
    for batch in (table_names, _CORE_MARTS):
        jobs = [MODEL[name].job for name in batch if not warehouse.has(name)]
        run_concurrently(
            warehouse.spark,
            *[partial(job, warehouse.spark, data_dir, warehouse.root) for job in jobs],
        )
    return {name: warehouse.read(name) for name in MODEL if warehouse.has(name)}


def _count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's `row_count` and `null_count`, using one aggregation per table."""

    def count_table_nulls(name: str) -> DataFrame:
        map_entries = ", ".join(
            f"'{column}', count_if({column} IS NULL)" for column in tables[name].columns
        )
        counts = tables[name].selectExpr(
            "count(1) AS row_count", f"map({map_entries}) AS counts"
        )
        explode_expr = "explode(counts) AS (column_name, null_count)"
        return counts.selectExpr(f"'{name}' AS table_name", "row_count", explode_expr)

    return reduce(DataFrame.union, map(count_table_nulls, tables))


def _count_key_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per value of each primary and foreign key. Composite keys are named by their column list."""

    def get_key_exprs(name: str) -> dict[str, str]:
        key = MODEL[name].key
        primary_key_expr = (
            f"string({key[0]})"
            if len(key) == 1
            else f"to_json(struct({', '.join(key)}))"
        )
        return {column: f"string({column})" for column in MODEL[name].references} | {
            ", ".join(key): primary_key_expr
        }

    def unpivot_keys(name: str) -> DataFrame:
        stack_rows = [
            f"{key_columns.index((name, column))}, {expr}"
            for column, expr in get_key_exprs(name).items()
        ]
        return tables[name].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (key_no, value)"
        )

    # Table and column names are longer than most values, so encode them as an index to reduce shuffle size.
    key_columns = [(name, column) for name in tables for column in get_key_exprs(name)]
    counts = (
        reduce(DataFrame.union, map(unpivot_keys, tables))
        .groupBy("key_no", "value")
        .count()
    )
    table, column = (
        lit(list(names))[col("key_no")] for names in zip(*key_columns, strict=True)
    )
    return materialize(
        counts.select(
            table.alias("table_name"), column.alias("column_name"), "value", "count"
        )
    )


def _get_declared_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    rows = []
    for name, table in tables.items():
        model = MODEL[name]
        for column_no, (column, data_type) in enumerate(table.dtypes, 1):
            parent = model.references.get(column)
            role = (
                "primary key"
                if column in model.key
                else "foreign key" if parent else "attribute"
            )
            reference = (
                (parent, MODEL[parent].key[0]) if parent in tables else (None, None)
            )
            rows.append(
                (
                    name,
                    model.grain,
                    ", ".join(model.key),
                    column_no,
                    column,
                    data_type,
                    role,
                    *reference,
                )
            )
    return create_literal_df(
        spark,
        rows,
        "table_name string, grain string, primary_key string, column_no int, column_name string, data_type string, "
        "key_role string, parent_table string, parent_column string",
    )


def document_warehouse_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one row per column of the normalized store, star schema and marts, building any missing core tables.

    Columns and types come from the stored tables. Declared keys and relationships are checked against the data to
    compute `key_is_unique` and each relationship's `cardinality`, `max_rows_per_parent` and `orphan_rows`. Distinct
    values are counted only for primary and foreign keys.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = load_missing_tables(warehouse, data_dir, _CORE_TABLES)
    declared_columns = _get_declared_columns(spark, tables)
    counts = _count_key_values(tables)
    join_keys = ["table_name", "column_name"]
    key_stats = materialize(
        counts.groupBy(join_keys).agg(
            F.expr("sum(count) AS key_rows"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS most_rows"),
        )
    )
    is_unique = "distinct_count = key_rows AS key_is_unique"
    key_uniqueness = key_stats.selectExpr(
        "table_name", "column_name AS primary_key", is_unique
    )
    fk_targets = broadcast(declared_columns.select("parent_table", "parent_column"))
    parents = counts.toDF(*fk_targets.columns, "value", "parent_rows").join(
        fk_targets, fk_targets.columns, "left_semi"
    )
    fk_values = counts.dropna(subset="value").join(
        declared_columns.dropna(subset="parent_table"), join_keys
    )
    unmatched = fk_values.join(
        parents, ["parent_table", "parent_column", "value"], "left_anti"
    )
    orphan_counts = unmatched.groupBy(join_keys).agg(F.sum("count").alias("orphans"))
    schema_docs = (
        declared_columns.join(_count_nulls(tables), join_keys)
        .join(key_stats, join_keys, "left")
        .join(key_uniqueness, ["table_name", "primary_key"], "left")
        .join(orphan_counts, join_keys, "left")
        .fillna({"most_rows": 0, "orphans": 0, "key_is_unique": True})
        .selectExpr(
            "substring_index(table_name, '.', 1) AS layer",
            *("table_name", "grain", "primary_key", "key_is_unique"),
            *(
                "column_no",
                "column_name",
                "data_type",
                "key_role",
                "row_count",
                "null_count",
                "distinct_count",
            ),
            *("parent_table", "parent_column"),
            "nvl2(parent_table, if(most_rows > 1, 'many-to-one', 'one-to-one'), NULL) AS cardinality",
            "nvl2(parent_table, most_rows, NULL) AS max_rows_per_parent",
            "nvl2(parent_table, orphans, NULL) AS orphan_rows",
        )
    )
    return warehouse.publish(WAREHOUSE_SCHEMA, schema_docs, list(tables))


def _get_load_row_counts(
    warehouse: Warehouse, data_dir: str, table_names: list[str]
) -> DataFrame:
    def read_table(name: str) -> DataFrame:
        if name == "sales_csv":
            return read_delivered_lines(warehouse.spark, data_dir)
        return (
            read_input(warehouse.spark, data_dir, name)
            if name in INPUT_SCHEMAS
            else warehouse.read(name)
        )

    log = warehouse.log.read().where(col("table_name").isin(table_names))
    dependencies = log.select("table_name", explode("inputs").alias("name")).distinct()
    dependencies, input_names = materialize_with_aggregate(
        dependencies, collect_set("name")
    )
    tagged_dfs = [
        read_table(name).select(lit(name).alias("name"))
        for name in {*table_names, *input_names}
    ]
    row_counts = materialize(
        reduce(DataFrame.union, tagged_dfs).groupBy("name").count()
    )
    grouped = dependencies.join(row_counts, "name", "left").groupBy("table_name")
    inputs = grouped.agg(
        F.expr("sort_array(collect_list(name)) AS input_tables"),
        F.sum("count").alias("input_rows"),
    )
    outputs = log.groupBy("table_name").agg(F.sum("row_count").alias("rows_written"))
    return inputs.join(outputs, "table_name").join(
        row_counts.toDF("table_name", "rows_stored"), "table_name", "left"
    )


def document_etl_mappings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each warehouse column's sources, transformation and load order, running missing loads first.

    Row counts come from the load log and the tables: `input_rows` is the total row count of a load's
    `input_tables`, `rows_written` is the sum over all its runs, and `rows_stored` is the table's current row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = load_missing_tables(
        warehouse, data_dir, [*_CORE_TABLES, *_DELIVERY_TABLES]
    )
    mappings = create_literal_df(
        spark,
        [
            (
                order,
                MODEL[name].job.__name__,
                name,
                column,
                data_type,
                *MODEL[name].columns.get(column, _UNDECLARED_LINEAGE),
            )
            for order, (name, table) in enumerate(tables.items(), 1)
            for column, data_type in table.dtypes
        ],
        "load_order int, job string, table_name string, column_name string, data_type string, "
        "source_columns array<string>, transformation string",
    )
    counts = _get_load_row_counts(warehouse, data_dir, list(tables))
    mapping_docs = (
        mappings.join(counts, "table_name", "left")
        .fillna(0)
        .select(*mappings.columns, *counts.columns[1:])
    )
    return warehouse.publish(ETL_MAPPINGS, mapping_docs, list(tables))
