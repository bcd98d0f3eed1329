"""Spark session setup and concurrent execution of independent loads."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; results don't depend on any of these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed input bytes per shuffle task. Rows are several times larger in memory.
_INPUT_BYTES_PER_TASK = 256 * 1024 * 1024
# This many rows, even wide ones, can be sorted or grouped in a few hundred MB.
_ROWS_IN_MEMORY = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; without `master`, spark-submit decides where it runs."""
    builder = SparkSession.builder.appName("starloft").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the input size, unless it is already set. AQE coalesces small partitions."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = max(
            input_bytes // _INPUT_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many tasks are needed to use the available cores and fit each task's rows in memory."""
    return max(
        -(-row_count // _ROWS_IN_MEMORY),
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the underlying files. This doesn't trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
