"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloft.sources.files import TemporaryFolder, choose_parquet_codec

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloft-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/starloft-{purpose}-{uuid.uuid4().hex}"


@functools.lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so long-running applications don't accumulate them."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when the active `work_scope` ends, or otherwise on application exit."""
    folder = _scoped_folder.get() or _get_session_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder.path}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it as Parquet to a `new_scratch_path` and reading it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it allows column pruning downstream and
    gives Spark accurate size statistics for choosing broadcast joins.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=choose_parquet_codec(df))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Materialize the DataFrame and return it with an aggregate value computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]
