"""Cleaning and deduplication for staging."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from starloft.functions import ColumnOrName, as_column


class Cleaning(NamedTuple):
    """Cleaning rule for one column: transforms applied in order, a default for nulls, and the source if renamed."""

    steps: Sequence[Callable[[Column], Column]] = ()
    default: object = None
    source: str | None = None


def clean_columns(df: DataFrame, rules: Mapping[str, Cleaning]) -> DataFrame:
    """Apply the cleaning rules and return only the columns in `rules`. No rows are dropped."""

    def apply_rule(name: str, rule: Cleaning) -> Column:
        value = reduce(
            lambda column, step: step(column), rule.steps, col(rule.source or name)
        )
        return value if rule.default is None else coalesce(value, lit(rule.default))

    return df.select(
        *[apply_rule(name, rule).alias(name) for name, rule in rules.items()]
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the row with the highest `order_by` values for each key.

    Spark also applies the window group limit before the shuffle, so each task emits at most one row per key,
    regardless of skew. Columns that aren't used downstream are pruned from the read.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[as_column(column).desc() for column in order_by]
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )
