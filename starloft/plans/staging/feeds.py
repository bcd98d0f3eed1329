"""Cleaning and deduplication of the customer feed and the sales export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, max_by, nullif, struct

from starloft.functions.dates import parse_date
from starloft.functions.text import email_address, phone_digits, squeeze_spaces
from starloft.operators.cleaning import Cleaning, clean_columns, deduplicate
from starloft.sources.inputs import read_input

# Sentinel value that clerks enter when the customer gives no date of birth.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def real_birth_date(text: Column) -> Column:
    """Parse a birth date, returning null for the placeholder date."""
    return nullif(parse_date(text), lit(PLACEHOLDER_BIRTH_DATE).cast("date"))


CUSTOMER_CLEANING_RULES = {
    "change_id": Cleaning(),
    "customer_id": Cleaning(),
    "full_name": Cleaning([squeeze_spaces]),
    "email": Cleaning([squeeze_spaces, email_address]),
    "phone": Cleaning([phone_digits]),
    "birth_date": Cleaning([squeeze_spaces, real_birth_date]),
    "tier": Cleaning([squeeze_spaces, lower], default="unknown"),
}


def clean_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-delete customer changes and standardize manually entered fields. Invalid values become null."""
    changes = read_input(spark, data_dir, "customer_changes").where("NOT is_deleted")
    return clean_columns(
        deduplicate(changes, ["change_id"], ["received_at"]), CUSTOMER_CLEANING_RULES
    )


def deduplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's highest revision, with row and revision counts and an out-of-order arrival flag."""
    revision_columns = (
        "revision",
        "received_at",
        "order_id",
        "quantity",
        "unit_price",
        "discount",
        "status",
        "note",
    )
    sales = read_input(spark, data_dir, "sales_flat")
    revisions = sales.groupBy("line_id", *revision_columns).count()
    lines = revisions.groupBy("line_id").agg(
        max_by(struct(*revision_columns), "revision").alias("kept"),
        F.sum("count").alias("rows_seen"),
        count("*").alias("revisions_seen"),
        F.max("received_at").alias("last_received_at"),
    )
    out_of_order = "last_received_at > kept.received_at AS out_of_order"
    return lines.selectExpr(
        "line_id", "kept.*", "rows_seen", "revisions_seen", out_of_order
    )
