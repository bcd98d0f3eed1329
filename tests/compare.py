"""Helpers for running DuckDB SQL over a data directory and comparing results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloft.crosscheck import load_sql, find_sql_path
from starloft.plans.metadata.model import MODEL, MODELLED_LAYERS
from starloft.sources.warehouse import Warehouse

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Register each Parquet table in the directory as a DuckDB view, then run the query."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def library_sql(name: str) -> str:
    return load_sql(find_sql_path(name))


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"\n   found {left}\nexpected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual, expected.fetchall())


def assert_schemas_match_model(warehouse: Warehouse) -> None:
    """Assert that each stored table in the normalized, star and mart layers has the columns declared in the model."""
    for layer in MODELLED_LAYERS:
        for name in [
            f"{layer}.{table_dir.name}"
            for table_dir in Path(warehouse.root, layer).glob("*")
        ]:
            assert set(warehouse.read(name).columns) == set(MODEL[name].columns), name


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Once the DataFrame is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))
