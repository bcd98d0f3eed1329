"""Helpers to avoid re-evaluating expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Spark pushes a filter below a projection by inlining the projected expressions, which would re-parse a record
    for every field in the predicate. A generator acts as an optimizer barrier that prevents this.
    """
    return rows.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )
