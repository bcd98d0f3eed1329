"""Types and helpers for declaring warehouse table models and column lineage."""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from starloft.plans.sales import SALES_METRICS

NET_SOURCE_COLUMNS = "quantity unit_price discount"
LATEST_REVISION_DESCRIPTION = "from the line's highest revision"
COPIED_DESCRIPTION = "copied"
MONTH_DESCRIPTION = "first day of the month"
DATE_KEY_DESCRIPTION = "the day as yyyyMMdd; -1 if null"


class Origin(NamedTuple):
    """The source columns (as `table.column`) and transformation that produce a warehouse column."""

    sources: tuple[str, ...]
    transformation: str


class TableModel(NamedTuple):
    job: Callable
    grain: str
    key: tuple[str, ...]
    columns: Mapping[str, Origin]
    # Maps each foreign key column to the table it references.
    references: Mapping[str, str] = {}


BUCKET_LINEAGE = {
    "bucket": Origin((), "start of the range of keys that the row is stored in")
}


def build_lineage(source_table: str, columns: str, transformation: str) -> Origin:
    """Build lineage from space-separated source columns. Unqualified names resolve to `source_table`."""
    return Origin(
        tuple(
            name if "." in name else f"{source_table}.{name}"
            for name in columns.split()
        ),
        transformation,
    )


def kept(
    source_table: str, columns: Iterable[str], transformation: str = COPIED_DESCRIPTION
) -> dict[str, Origin]:
    """Build pass-through lineage, mapping each column to the source column of the same name."""
    return {
        column: build_lineage(source_table, column, transformation)
        for column in columns
    }


def build_derived_lineage(
    source_table: str, **columns: tuple[str, str]
) -> dict[str, Origin]:
    """Build lineage for derived columns from (sources, transformation) pairs, as accepted by `build_lineage`."""
    return {name: build_lineage(source_table, *spec) for name, spec in columns.items()}


def build_metric_lineage(source_table: str, *metric_names: str) -> dict[str, Origin]:
    """Build lineage for sales metrics over an order line table, or a fact table where `net` is precomputed."""
    net_columns, returned_column = (
        ("net", "dds.dim_status.returned")
        if source_table.startswith("dds.")
        else (NET_SOURCE_COLUMNS, "returned")
    )
    sources_by_metric = {
        "line_count": "line_id",
        "units": "quantity",
        "revenue": net_columns,
        "order_count": "order_id",
        "customer_count": "customer_id",
        "avg_order_value": f"{net_columns} order_id",
        "returned_lines": returned_column,
        "return_rate": returned_column,
    }
    return {
        name: build_lineage(source_table, sources_by_metric[name], SALES_METRICS[name])
        for name in metric_names
    }
