"""Delivery quality checks: duplicate files and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, xxhash64

from starloft.functions.dates import days_between, month_start
from starloft.operators.skew import lookup_join
from starloft.plans.staging.deliveries import read_delivered_lines
from starloft.sources.csv_files import IS_RECORD
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that duplicate an earlier file, ignoring record order, along with the original file's name.

    Files are fingerprinted by record count and two sums of record hashes, which allows partial aggregation.
    """
    records = read_delivered_lines(spark, data_dir).where(IS_RECORD)
    hash_sums = [
        F.sum(xxhash64(lit(seed), "raw_line").cast("decimal(19,0)")) for seed in (1, 2)
    ]
    fingerprint = count("*").alias("record_count"), array(*hash_sums).alias("sums")
    files = materialize(records.groupBy("file_name").agg(*fingerprint))
    join_keys = ["record_count", "sums"]
    originals = files.groupBy(join_keys).agg(F.min("file_name").alias("original_file"))
    duplicates = lookup_join(files, originals, join_keys, ["file_name"]).where(
        "file_name != original_file"
    )
    return duplicates.select("file_name", "original_file", "record_count")


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from order to arrival per order month, separately for first revisions and corrections.

    This shows how long a month's figures keep changing, which determines the lookback window a refresh needs.
    """
    revisions = read_input(spark, data_dir, "sales_flat").dropna(subset="ordered_at")
    arrivals = revisions.select(
        "line_id",
        "revision",
        month_start("ordered_at").alias("order_month"),
        days_between("ordered_at", "received_at").alias("delay"),
    ).distinct()
    # The percentiles keep one counter per distinct delay in days, so their memory use doesn't grow with row count.
    return arrivals.groupBy("order_month", expr("revision > 1 AS is_correction")).agg(
        expr("count(1) AS row_count"),
        expr("count_if(delay <= 1) / count(1) AS next_day_share"),
        expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)) AS median_days"),
        expr("int(percentile_disc(0.99) WITHIN GROUP (ORDER BY delay)) AS p99_days"),
        expr("max(delay) AS max_days"),
    )
