"""Shared DataFrame helpers for the document operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    isnull,
    make_valid_utf8,
    struct,
    xxhash64,
)

from starloft.llm.words import iter_text_batches
from starloft.sources.scratch import materialize, new_scratch_path, work_scope

_PASSTHROUGH_PREFIX = "given "
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `batch_fn` to each row's full `text` as an Arrow UDF, in bounded batches with nulls as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, iter_text_batches(batch))

    return arrow_udf(process_batches, return_type)(make_valid_utf8("text"))


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into one column per field, evaluating it once per row regardless of downstream filters."""
    return inline(array(struct_col))


def document_key(docs: DataFrame) -> Column:
    """Build the `doc` key, which identifies documents even with null or duplicate ids. It sorts by id, nulls last.

    Rows with the same `doc_id` and `text` share a key and are treated as duplicates of one document.
    """
    # Match the materialized type exactly so that joins on this key need no cast and can reuse a shuffle.
    stored_type = f"struct<unnamed: boolean, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, digest: long>"
    return (
        struct(isnull("doc_id"), "doc_id", xxhash64("text"))
        .cast(stored_type)
        .alias("doc")
    )


def stash_columns(docs: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and add the working columns."""
    return docs.select(
        *[_quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in docs.columns],
        *working_cols,
    )


def passthrough_columns(df: DataFrame) -> dict[str, Column]:
    """Return the stashed columns, keyed by their original names."""
    return {
        name.removeprefix(_PASSTHROUGH_PREFIX): _quoted_col(name)
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    }


def passthrough_hash(df: DataFrame) -> Column:
    """Hash the stashed columns, casting them to strings to support any data type."""
    return xxhash64(
        *[column.cast("string") for column in passthrough_columns(df).values()]
    )


def restore_columns(df: DataFrame, *added: str, **computed: Column) -> DataFrame:
    """Undo `stash_columns` and add result columns, replacing any input columns of the same names."""
    columns = [
        *passthrough_columns(df).items(),
        *[(name, col(name)) for name in added],
        *computed.items(),
    ]
    return df.select(
        *{name.lower(): column.alias(name) for name, column in columns}.values()
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the struct's fields as columns, replacing existing columns of the same names."""
    stashed = stash_columns(docs, expand_struct(struct_col))
    return restore_columns(stashed, *stashed.columns[len(docs.columns) :])


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a deterministic sample of at most `max_examples` distinct texts: `example` (a hash), `text`, `label`.

    `labels` must have `doc_id` and `label`. Null ids, null texts and labels other than 0 and 1 are ignored.
    A text with both labels is labelled 1.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").selectExpr(
        "doc_id", "int(label) AS label"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    labelled_texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    examples = (
        labelled_texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("example", xxhash64("text"))
    )
    return materialize(
        examples.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "example"
        )
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate data.

    Shuffle files are removed as soon as each step finishes, instead of waiting for Spark's background cleanup.
    """
    path = new_scratch_path(spark)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with work_scope(spark):
            result = build_df()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(result.schema).parquet(path)
