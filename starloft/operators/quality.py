"""Data-quality rules, key checks and reconciliation.

A rule is a Spark SQL predicate that valid rows satisfy. A null result counts as a failure.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import StringType

from starloft.functions import ColumnOrName
from starloft.functions.text import true_condition_names

Rules = Mapping[str, str]

_MAX_ERROR_EXAMPLES = 5


class QualityError(Exception):
    """Raised when a table fails a check required for publishing."""


def require_none(violations_df: DataFrame, message: str) -> None:
    """Raise `QualityError` with a few example rows if there are any violations."""
    # Sorting makes Spark scan all partitions in one job instead of a few at a time.
    examples = violations_df.orderBy(violations_df.columns[0]).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise QualityError(f"{message}: {[example.asDict() for example in examples]}")


def require_matching_totals(source: DataFrame, target: DataFrame, label: str) -> None:
    """Raise `QualityError` unless two single-row DataFrames of control totals match in every column."""
    expected, actual = source.union(target).collect()
    if expected != actual:
        raise QualityError(
            f"{label} doesn't add up: expected {expected.asDict()}, found {actual.asDict()}"
        )


def _failure_predicate(rule: str) -> str:
    return f"({rule}) IS NOT TRUE"


def failed_rules(rules: Rules) -> Column:
    """Return an array of the row's failed rule names, in alphabetical order."""
    return true_condition_names(
        {name: expr(_failure_predicate(rules[name])) for name in sorted(rules)}
    )


def check_rules(rows: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Count `checked_rows` and `failed_rows` per group and `rule_name` in a single pass."""
    count_exprs = ", ".join(
        f"'{name}', count_if({_failure_predicate(rule)})"
        for name, rule in rules.items()
    )
    counts_df = rows.groupBy(*by).agg(
        count("*").alias("checked_rows"), expr(f"map({count_exprs}) AS failures")
    )
    return counts_df.selectExpr(
        *by, "checked_rows", "explode(failures) AS (rule_name, failed_rows)"
    )


def quarantine(rows: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid and rejected rows. Rejected rows list their failed rules in `reasons`."""
    is_rejected = expr(" OR ".join(_failure_predicate(rule) for rule in rules.values()))
    return rows.where(~is_rejected), rows.where(is_rejected).withColumn(
        "reasons", failed_rules(rules)
    )


def check_unique(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of `distinct_rows`.

    Rows are compared on all columns, or only on `compare_cols` when matching on those implies an exact duplicate.
    """
    variants_df = rows.groupBy(
        *keys, struct(*(compare_cols or rows.columns)).alias("_variant")
    ).count()
    by_key = variants_df.groupBy(variants_df.columns[: len(keys)])
    return by_key.agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    ).where("row_count > 1")


class ForeignKeyTarget(NamedTuple):
    """The table and column that a foreign key references."""

    table: DataFrame
    key: str


def check_foreign_keys(
    child_df: DataFrame, parents: Mapping[str, ForeignKeyTarget]
) -> DataFrame:
    """Return each orphaned non-null foreign key as `missing_id`, with its `column_name` and child `row_count`.

    The child is scanned once for all its foreign keys, which must share a type. Child and parent ids are unioned
    and aggregated rather than joined, so a hot key is reduced to one row per task before the shuffle.
    """
    child_ids_df = (
        child_df.unpivot([], list(parents), "column_name", "missing_id")
        .dropna()
        .withColumn("is_parent", lit(False))
    )
    parent_id_dfs = [
        table.selectExpr(f"'{column}'", key, "true")
        for column, (table, key) in parents.items()
    ]
    by_id = reduce(DataFrame.union, parent_id_dfs, child_ids_df).groupBy(
        "column_name", "missing_id"
    )
    counts_df = by_id.agg(
        count("*").alias("row_count"), bool_or("is_parent").alias("has_parent")
    )
    return counts_df.where("NOT has_parent").drop("has_parent")


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise `QualityError` if the key column contains duplicates."""
    require_none(rows.groupBy(key).count().where("count > 1"), f"{key} isn't unique")


def require_key_integrity(
    relations: Mapping[str, tuple[DataFrame, Sequence[DataFrame]]],
) -> None:
    """Raise `QualityError` if any primary key is duplicated or any foreign key is missing from its parent table.

    `relations` maps a key column to its parent table and child tables. All keys of the same type are checked in
    one pass that scans each table once.
    """

    def unpivot_keys(table: DataFrame, key_structs: list[str]) -> DataFrame:
        return table.selectExpr(f"inline(array({', '.join(key_structs)}))").where(
            "is_owner OR value IS NOT NULL"
        )

    structs_by_type = defaultdict(lambda: defaultdict(list))
    for index, (key, (parent, children)) in enumerate(relations.items()):
        for table, is_parent in [
            (parent, True),
            *[(child, False) for child in children],
        ]:
            structs_by_type[parent.schema[key].dataType][table].append(
                f"({index} AS key, {key} AS value, {is_parent} AS is_owner)"
            )
    key_dfs = [
        reduce(DataFrame.union, starmap(unpivot_keys, tables.items()))
        for tables in structs_by_type.values()
    ]
    violations_df = reduce(DataFrame.union, map(_find_key_violations, key_dfs))
    labeled_df = violations_df.withColumn("key", lit(list(relations))[col("key")])
    require_none(labeled_df, "Keys don't resolve to exactly one row")


def _find_key_violations(ids: DataFrame) -> DataFrame:
    """Return each `key` and `value` (as a string) whose parent row count, `owners`, is not exactly one.

    Hashed keys don't compress, so hex strings are packed as binary to reduce shuffle size.
    """
    if ids.schema["value"].dataType == StringType():
        # A prefix byte distinguishes packed hex from other strings.
        encode_expr = "if(lower(hex(unhex(value))) = value, concat(X'01', unhex(value)), concat(X'00', binary(value)))"
        decode_expr = "if(substr(value, 1, 1) = X'01', lower(hex(substr(value, 2))), string(substr(value, 2)))"
    else:
        encode_expr = "value"
        decode_expr = "string(value)"
    counts_df = ids.groupBy("key", expr(encode_expr).alias("value")).agg(
        count_if("is_owner").alias("owners")
    )
    return counts_df.where("owners != 1").withColumn("value", expr(decode_expr))


def reconcile(
    source: DataFrame, target: DataFrame, key: str, by: str, measure: str
) -> DataFrame:
    """Reconcile two tables that are unique on `key`, grouped by `by`.

    Returns each side's row count and measure total, plus the number of keys in each group that are only in the source
    (`missing_rows`), only in the target (`extra_rows`), or in both with different measures (`differing_rows`).
    """
    side_dfs = [
        table.selectExpr(key, f"struct({by} AS place, {measure} AS amount) AS {side}")
        for side, table in (("source", source), ("target", target))
    ]
    # A key whose group differs between sides counts as missing in its source group and extra in its target group.
    split_expr = """inline(if(
        source IS NULL OR target IS NULL OR source.place <=> target.place,
        array((source AS source, target AS target)),
        array((source AS source, NULL AS target), (NULL AS source, target AS target))))"""
    joined_df = side_dfs[0].join(side_dfs[1], key, "full").selectExpr(split_expr)
    return joined_df.groupBy(coalesce("source.place", "target.place").alias(by)).agg(
        count("source").alias("source_rows"),
        count("target").alias("target_rows"),
        expr("zeroifnull(sum(source.amount)) AS source_total"),
        expr("zeroifnull(sum(target.amount)) AS target_total"),
        expr("count_if(target IS NULL) AS missing_rows"),
        expr("count_if(source IS NULL) AS extra_rows"),
        expr("count_if(source != target) AS differing_rows"),
    )
