"""Anomaly detection for well-formed data: price outliers, unusual daily volumes and API schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    expr,
    size,
    weekday,
    when,
)
from pyspark.sql.types import VariantType

from starloft.operators.calendar import fill_gaps
from starloft.operators.json_paths import count_paths
from starloft.operators.metrics import compute_metrics
from starloft.operators.skew import lookup_join
from starloft.operators.statistics import quantile, rank_values
from starloft.plans.sales import current_lines, metrics
from starloft.sources.inputs import read_input_repartitioned
from starloft.sources.payloads import ingest_api_payloads
from starloft.sources.scratch import materialize

PRICE_OUTLIER_FACTOR = 3
MIN_LINES_FOR_PRICE_CHECK = 5
VOLUME_ANOMALY_FACTOR = 2
BASELINE_WEEKS = 5


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines priced over three times or under a third of the product median, e.g. due to a lost decimal point."""
    lines = materialize(
        current_lines(spark, data_dir)
        .select("line_id", "product_id", "unit_price")
        .dropna()
    )
    prices = rank_values(lines.withColumnRenamed("unit_price", "value"), ["product_id"])
    price_stats = prices.groupBy("product_id").agg(
        quantile(0.5).alias("median"), F.max("total").alias("priced_lines")
    )
    baselines = materialize(
        price_stats.where(f"priced_lines >= {MIN_LINES_FOR_PRICE_CHECK} AND median > 0")
    )
    price = col("unit_price")
    median = col("median")
    direction = when(price > median * PRICE_OUTLIER_FACTOR, "high").when(
        price * PRICE_OUTLIER_FACTOR < median, "low"
    )
    classified = lookup_join(lines, baselines, ["product_id"], ["line_id"]).withColumn(
        "direction", direction
    )
    outliers = classified.dropna(subset="direction")
    return outliers.selectExpr(
        *lines.columns, "double(median) AS median_price", "priced_lines", "direction"
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's daily line count with the median for the same weekday over the previous five weeks.

    A count below half the baseline suggests a missing delivery; above twice the baseline, a duplicate delivery.
    """
    lines = current_lines(spark, data_dir).dropna(subset="ordered_at")
    counts = compute_metrics(lines, metrics("line_count"), ["channel", "order_date"])
    weekday_window = Window.partitionBy("channel", weekday("order_date")).orderBy(
        "order_date"
    )
    recent_counts = array_sort(
        collect_list("line_count").over(weekday_window.rowsBetween(-BASELINE_WEEKS, -1))
    )
    status_expr = f"""CASE WHEN baseline IS NULL OR baseline = 0 THEN 'unjudged'
        WHEN line_count > baseline * {VOLUME_ANOMALY_FACTOR} THEN 'high'
        WHEN line_count * {VOLUME_ANOMALY_FACTOR} < baseline THEN 'low' ELSE 'normal' END"""
    return (
        fill_gaps(counts, ["channel"], "order_date")
        .withColumn(
            "baseline",
            when(
                size(recent_counts) == BASELINE_WEEKS,
                recent_counts[BASELINE_WEEKS // 2],
            ),
        )
        .withColumn("verdict", expr(status_expr))
    )


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each JSON path and type was seen in carrier responses, to reveal new fields and type changes."""
    ingested = ingest_api_payloads(
        read_input_repartitioned(spark, data_dir, "api_payloads"), VariantType()
    )
    path_counts = count_paths(
        ingested.where("reason IS NULL").select("request_id", "fetched_at", "payload"),
        "payload",
    )
    return path_counts.groupBy("json_path", "json_type").agg(
        F.sum("value_count").alias("value_count"),
        count("*").alias("response_count"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
    )
