"""Ragged hierarchies flattened for the dimensions: the category tree and supplier ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starloft.functions.money import money_sum
from starloft.operators.graphs import find_roots, shortest_paths
from starloft.operators.metrics import compute_metrics
from starloft.operators.skew import lookup_join
from starloft.plans.sales import current_lines, metrics
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth, own revenue and subtree revenue.

    Sales are pre-aggregated by category, so only category totals are rolled up the hierarchy.
    """
    categories = read_input(spark, data_dir, "categories")
    roots, ancestor_paths, sales = run_concurrently(
        spark,
        lambda: find_roots(categories, "category_id", "parent_id"),
        lambda: shortest_paths(
            categories.selectExpr("category_id AS source", "parent_id AS target")
        ),
        lambda: materialize(
            compute_metrics(
                current_lines(spark, data_dir), metrics("revenue"), by=["category_id"]
            )
        ),
    )
    closure_table = ancestor_paths.union(
        categories.selectExpr("category_id", "category_id", "0")
    )
    member_sales = closure_table.join(
        sales.withColumnRenamed("category_id", "source"), "source", "left"
    )
    subtrees = member_sales.groupBy(col("target").alias("category_id")).agg(
        count("*").alias("subtree_size"),
        money_sum(expr("if(hops = 0, revenue, NULL)")).alias("own_revenue"),
        money_sum("revenue").alias("subtree_revenue"),
    )
    return roots.selectExpr("category_id", "root AS root_id", "depth").join(
        subtrees, "category_id"
    )


def supplier_ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's ultimate owner and ownership group size, flagging cycles and missing owners."""
    chains = find_roots(
        read_input(spark, data_dir, "supplier_register"), "supplier_id", "parent_id"
    )
    group_sizes = chains.groupBy("root").agg(count("*").alias("group_size"))
    return lookup_join(
        chains, group_sizes, ["root"], ["supplier_id"], "left"
    ).selectExpr(
        "supplier_id",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN dangling THEN 'missing_owner' ELSE 'complete' END AS chain_status",
        "root AS owner_id",
        "depth",
        "group_size",
    )
