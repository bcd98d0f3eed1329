"""Test that the generated documentation, the declared model and the stored tables are consistent."""

import re
from pathlib import Path

import pytest

import starloft
from starloft.plans.dashboards.star_views import query_star_schema
from starloft.plans.metadata.documentation import (
    SOURCE_KEYS,
    build_data_dictionary,
    document_etl_mappings,
    document_warehouse_schema,
)
from starloft.plans.metadata.model import MODEL, MODELLED_LAYERS
from starloft.plans.metadata.monitoring import (
    compute_lineage_impact,
    summarize_load_status,
)
from starloft.sources.schemas import INPUT_SCHEMAS
from starloft.sources.warehouse import Warehouse
from tests.compare import (
    assert_schemas_match_model,
    assert_rows_equal,
    library_sql,
    get_physical_plan,
    run_sql,
)


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    """Return a warehouse with the core tables loaded, and the ETL mappings from that load."""
    warehouse = Warehouse(spark)
    return warehouse, document_etl_mappings(spark, odd_dir, warehouse.root)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_data_dictionary_has_exact_statistics_for_every_source_column(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    stats_queries = [
        f"SELECT '{table}', '{field.name}', {column_no}, '{field.dataType.simpleString()}', count(*), "
        f"count(*) - count({field.name}), count(DISTINCT {field.name}) FROM {table}"
        for table in SOURCE_KEYS
        for column_no, field in enumerate(INPUT_SCHEMAS[table], 1)
    ]
    dictionary_df = build_data_dictionary(spark, data_dir).dropna()
    expected = run_sql(data_dir, " UNION ALL ".join(stats_queries)).fetchall()
    assert_rows_equal(dictionary_df.drop("key_role", "description"), expected)
    key_roles_df = dictionary_df.where(
        "table_name = 'sales_flat' AND column_no <= 4"
    ).select("column_no", "key_role")
    assert_rows_equal(
        key_roles_df, [(1, "key"), (2, "key"), (3, "attribute"), (4, "reference")]
    )


def test_model_matches_written_schemas_and_references_existing_source_columns(loaded):
    warehouse, _ = loaded
    known_columns = {
        f"{table}.{column}"
        for table, schema in INPUT_SCHEMAS.items()
        for column in schema.names
    }
    assert_schemas_match_model(warehouse)
    for name, model in MODEL.items():
        assert {
            source for lineage in model.columns.values() for source in lineage.sources
        } <= known_columns, name
        known_columns |= {f"{name}.{column}" for column in model.columns}


def test_model_declares_every_referenced_table_in_modelled_layers():
    pattern = rf'"((?:{"|".join(MODELLED_LAYERS)})\.\w+)"'
    source_files = Path(starloft.__file__).parent.rglob("*.py")
    assert {
        name for path in source_files for name in re.findall(pattern, path.read_text())
    } - set(MODEL) == set()


def test_etl_mappings_report_row_counts_per_load(loaded, odd_dir):
    warehouse, mappings_df = loaded
    counts_df = mappings_df.where("table_name = 'nds.order_lines'").select(
        "input_rows", "rows_written", "rows_stored"
    )
    expected = run_sql(
        odd_dir,
        "SELECT count(*), count(DISTINCT line_id), count(DISTINCT line_id) FROM sales_flat",
    )
    assert_rows_equal(counts_df.distinct(), expected.fetchall())
    column_count = sum(
        len(model.columns) for name, model in MODEL.items() if warehouse.has(name)
    )
    assert mappings_df.count() == mappings_df.dropna().count() == column_count


def test_schema_documentation_reports_key_uniqueness_cardinality_and_orphans(
    spark, loaded, odd_dir
):
    warehouse, _ = loaded
    schema_df = document_warehouse_schema(spark, odd_dir, warehouse.root)
    unique_keys = [(name, True) for name in MODEL if warehouse.has(name)]
    assert_rows_equal(
        schema_df.select("table_name", "key_is_unique").distinct(), unique_keys
    )
    fact_fks_df = schema_df.where(
        "table_name = 'dds.fact_sales' AND key_role = 'foreign key'"
    )
    assert_rows_equal(
        fact_fks_df.select("cardinality", "orphan_rows"), [("many-to-one", 0)] * 7
    )
    parent_fk_df = schema_df.where(
        "table_name = 'nds.suppliers' AND column_name = 'parent_id'"
    )
    sql = """SELECT max(n), sum(if(parent_id IN (SELECT supplier_id FROM supplier_register), 0, n))
        FROM (SELECT parent_id, count(parent_id) AS n FROM supplier_register GROUP BY 1)"""
    assert_rows_equal(
        parent_fk_df.select("max_rows_per_parent", "orphan_rows"),
        run_sql(odd_dir, sql).fetchall(),
    )


def test_monitoring_views_report_status_and_lineage_from_load_log(loaded):
    log_df = loaded[0].log.read()
    assert_rows_equal(
        summarize_load_status(log_df).select("status").distinct(), [("succeeded",)]
    )
    downstream_df = compute_lineage_impact(log_df).where(
        "upstream_table = 'customer_changes'"
    )
    assert_rows_equal(
        downstream_df.where("downstream_table = 'dds.fact_sales'").select("hops"),
        [(3,)],
    )


def test_star_query_prunes_partitions_and_unused_dimensions(loaded, odd_dir):
    view_df = query_star_schema(
        loaded[0], ["channel"], ["line_count"], months=("2024-02-15", "2024-03-01")
    )
    lines_sql = f"({library_sql('current_lines')}) WHERE order_month IN ('2024-02-01', '2024-03-01')"
    assert_rows_equal(
        view_df,
        run_sql(
            odd_dir, f"SELECT channel, count(*) FROM {lines_sql} GROUP BY 1"
        ).fetchall(),
    )
    assert "PartitionFilters: [isnotnull(order_month" in get_physical_plan(view_df)
    assert {path.split("/dds/")[1].split("/")[0] for path in view_df.inputFiles()} == {
        "fact_sales",
        "dim_status",
    }
