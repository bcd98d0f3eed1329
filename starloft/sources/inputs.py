"""Readers for input tables, each a Parquet file or folder named `<table>.parquet` in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from starloft.session import estimate_size_bytes
from starloft.sources.schemas import INPUT_SCHEMAS

# An input below Spark's default split size may be one row group, which only one task can scan.
_SPLIT_SIZE_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024


def get_input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream. The braces make the path a glob, so it can also match a single file."""
    return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, f"{{{name}}}")
    )


def read_input_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Like `read_input`, for downstream work that costs far more than the scan, such as parsing.

    An input too small to be split is repartitioned across the cores. A larger one is returned without a shuffle.
    """
    df = read_input(spark, data_dir, name)
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions)
        if size_bytes < _SPLIT_SIZE_BYTES and num_partitions > 1
        else df
    )


def hash_source_position() -> Column:
    """Hash a row's source file path and row index, which distinguishes even exact duplicates."""
    return xxhash64("_metadata.file_path", "_metadata.row_index").alias("source_row")


def read_input_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that document it."""
    return spark.read.parquet(get_input_path(data_dir, name))
