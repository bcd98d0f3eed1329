"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starloft.llm.corpus import read_corpus
from starloft.llm.decontamination import drop_contaminated, find_contamination
from starloft.llm.jaccard_join import drop_near_duplicates
from starloft.llm.queries import (
    TOXICITY_THRESHOLD,
    train_corpus_toxicity_model,
    compute_chunk_digests,
)
from starloft.llm.repeated_spans import remove_repeated_spans
from starloft.llm.toxicity import drop_toxic
from starloft.sources.scratch import new_scratch_path, work_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels. Null and empty texts are kept."""
    return drop_toxic(
        docs.select(DOCUMENT_COLUMNS),
        train_corpus_toxicity_model(spark, sf_dir),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate group and one copy of any duplicate rows.

    Texts with no words never match as near duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans after their first occurrence and recompute `n_chars` for modified texts.

    A document is dropped only if all of its text is removed. Null and empty texts pass through unchanged.
    """
    cleaned = remove_repeated_spans(docs.select(DOCUMENT_COLUMNS)).where(
        "size(removed) = 0 OR text != ''"
    )
    return cleaned.withColumn(
        "n_chars", expr("if(size(removed) = 0, n_chars, length(text))")
    ).drop("removed")


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing half of a benchmark item or eight consecutive tokens from one.

    Null and empty texts are kept.
    """
    contamination = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), contamination)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences. A null or empty text yields only its end token."""
    return compute_chunk_digests(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus and return the final output, which is empty for an empty corpus.

    Each stage's output is written to shared scratch storage and read back, so losing an executor never recomputes an
    earlier stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with work_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
