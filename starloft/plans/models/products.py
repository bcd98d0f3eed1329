"""Models for order line return prediction and product category classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    trim,
    upper,
)

from starloft.operators.learning import classify_by_tokens, predict_probability
from starloft.operators.merging import make_upsert_merge
from starloft.plans.sales import current_lines
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize

# Features available at order time. Numeric features are bounded so that invalid export values don't skew the fit.
_RETURN_FEATURES = {
    "channel": "lower(trim(channel))",
    "payment": "lower(trim(payment))",
    "segment": "lower(trim(segment))",
    "category": "string(category_id)",
    "discount_tenths": "if(discount BETWEEN 0 AND 1, double(discount) * 10, 0)",
    "log_price": "ln(1 + greatest(unit_price, 0))",
    "log_quantity": "ln(greatest(quantity, 1))",
}

# A token is an alphanumeric sequence or a single ideograph, since ideographs aren't separated by spaces.
_TOKEN_PATTERN = r"\p{IsIdeographic}|[\p{L}\p{M}\p{N}&&[^\p{IsIdeographic}]]+"


def predict_line_returns(
    spark: SparkSession, data_dir: str, as_of: str = "2024-10-01"
) -> DataFrame:
    """Predict the return probability of each line ordered on or after `as_of`, training on earlier lines."""
    features = [
        expr(expression).alias(name) for name, expression in _RETURN_FEATURES.items()
    ]
    is_recent = (col("order_date") >= lit(as_of).cast("date")).alias("is_recent")
    lines = materialize(
        current_lines(spark, data_dir).select(
            "line_id", "returned", is_recent, *features
        )
    )
    training_lines = lines.where("NOT is_recent")
    scoring_lines = lines.where("is_recent")
    predictions = predict_probability(
        training_lines, scoring_lines, "returned", list(_RETURN_FEATURES)
    )
    return predictions.selectExpr(
        "line_id", "returned", "probability AS return_probability"
    )


def suggest_product_categories(
    spark: SparkSession, data_dir: str, new_from: str = "2024-07-01"
) -> DataFrame:
    """Suggest a category for products that are uncategorized or were first listed on or after `new_from`.

    The classifier uses name and brand tokens and is trained on the remaining products.
    """
    snapshots = read_input(spark, data_dir, "product_snapshots").selectExpr(
        "product_id",
        "snapshot_date",
        "snapshot_date AS first_listed",
        "product_name",
        "brand",
        "category_id",
    )
    latest_snapshots = make_upsert_merge(
        ["product_id"], ["snapshot_date"], earliest=["first_listed"]
    )(snapshots)
    name, brand = (
        lower(upper(trim(coalesce(column, lit("")))))
        for column in ("product_name", "brand")
    )
    name_tokens = array_distinct(regexp_extract_all(name, lit(_TOKEN_PATTERN), 0))
    tokens = array_append(name_tokens, concat(lit("brand "), brand)).alias("tokens")
    is_training = isnotnull("category_id") & (
        col("first_listed") < lit(new_from).cast("date")
    )
    products = materialize(
        latest_snapshots.select(
            "product_id", "category_id", is_training.alias("is_example"), tokens
        )
    )
    scoring_products = products.where("NOT is_example")
    suggestions = classify_by_tokens(
        products.where("is_example"), scoring_products, "product_id", "category_id"
    )
    return scoring_products.join(suggestions, "product_id", "left").selectExpr(
        "product_id", "category_id", "suggestion AS suggested_category_id", "confidence"
    )
