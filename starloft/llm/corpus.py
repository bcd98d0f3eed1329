"""Corpus tables, each stored in the corpus directory as a Parquet file or directory named `<table>.parquet`."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starloft.sources.inputs import get_input_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


class Holdout(NamedTuple):
    """A fold excluded from training. Documents are assigned to folds by the CRC-32 of `doc_id` cast to string."""

    folds: int
    fold: int

    def holds(self) -> Column:
        """Return a `held_out` column that is true for documents in the holdout fold and false for null ids."""
        return (
            (crc32(col("doc_id").cast("string")) % self.folds)
            .eqNullSafe(self.fold)
            .alias("held_out")
        )

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Select `doc_id` and `label_col` (aliased to `label`) for documents outside the holdout fold."""
        return labels.where(~self.holds()).select(
            "doc_id", col(label_col).alias("label")
        )
