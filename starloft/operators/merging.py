"""Upserts and change detection between versions of a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, max_by, struct, when

from starloft.functions.text import true_condition_names
from starloft.operators.cleaning import deduplicate


def make_upsert_merge(
    keys: Sequence[str], order_by: Sequence[str], earliest: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert merge function that keeps each key's latest row by `order_by`, including its nulls.

    Columns in `earliest` instead take their minimum over all rows for the key. Both rules are independent of
    batching and duplicates, so loads are idempotent and can run in any order.
    """

    def merge(df: DataFrame) -> DataFrame:
        if not earliest:
            return deduplicate(df, keys, order_by)
        value_cols = [name for name in df.columns if name not in (*keys, *earliest)]
        latest_record = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
        merged_df = df.groupBy(*keys).agg(
            latest_record, *[F.min(name).alias(name) for name in earliest]
        )
        return merged_df.selectExpr(
            *[f"_winner.{name}" if name in value_cols else name for name in df.columns]
        )

    return merge


def detect_changes(
    current_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Set `change_type` to 'new', 'absent', 'changed' or 'unchanged' for each key in either table.

    For changed keys, `changed_columns` is a comma-separated list of the columns that differ. Values are compared
    with null-safe equality. Keys must be unique in each table.
    """
    value_cols = [name for name in incoming_df.columns if name not in keys]
    before_df = current_df.select(*keys, struct(*value_cols).alias("before"))
    after_df = incoming_df.select(*keys, struct(*value_cols).alias("after"))
    changed_cols = true_condition_names(
        {name: expr(f"NOT before.{name} <=> after.{name}") for name in value_cols}
    )
    change_type = expr(
        "CASE WHEN before IS NULL THEN 'new' WHEN after IS NULL THEN 'absent' "
        "WHEN before = after THEN 'unchanged' ELSE 'changed' END"
    )
    return before_df.join(after_df, list(keys), "full").select(
        *keys,
        change_type.alias("change_type"),
        when(change_type == "changed", array_join(changed_cols, ",")).alias(
            "changed_columns"
        ),
    )
