"""Functional dependency analysis supporting the normalized schema design."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starloft.operators.normalization import profile_dependencies
from starloft.plans.sales import current_lines
from starloft.sources.literals import create_literal_df

CANDIDATE_KEYS = ("order_id", "customer_id", "product_id", "category_id", "supplier_id")
CANDIDATE_ATTRIBUTES = (*CANDIDATE_KEYS, "segment", "city_id", "channel", "brand")

# Functional dependencies assumed by the normalized schema.
ASSUMED_DEPENDENCIES = (
    ("order_id", "ordered_at"),
    ("order_id", "city_id"),
    ("customer_id", "segment"),
    ("product_id", "product_name"),
)


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each candidate key functionally determines each other candidate attribute.

    `exception_lines` is the minimum number of lines to remove for the dependency to hold. A small number
    suggests a real dependency with dirty data, which an exact test would miss.
    """
    pairs = [
        (key, attribute)
        for key in CANDIDATE_KEYS
        for attribute in CANDIDATE_ATTRIBUTES
        if key != attribute
    ]
    key_stats_df = profile_dependencies(
        current_lines(spark, data_dir), pairs, count_null=False
    )
    pair_stats_df = key_stats_df.groupBy("determinant", "dependent").agg(
        expr("sum(row_count) AS line_count"),
        expr("count(1) AS key_count"),
        expr("count_if(variant_count > 1) AS violating_keys"),
        expr("sum(row_count - majority_rows) AS exception_lines"),
    )
    all_pairs_df = create_literal_df(
        spark, pairs, "determinant string, dependent string"
    )
    summary_df = all_pairs_df.join(pair_stats_df, all_pairs_df.columns, "left").fillna(
        0
    )
    return summary_df.withColumn("holds", col("exception_lines") == 0)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders, customers and products with conflicting attribute values; null counts as a value."""
    key_stats_df = profile_dependencies(
        current_lines(spark, data_dir), ASSUMED_DEPENDENCIES, count_null=True
    )
    column_renames = {"row_count": "line_count", "majority_rows": "majority_lines"}
    return key_stats_df.where("variant_count > 1").withColumnsRenamed(column_renames)
