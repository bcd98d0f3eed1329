"""Flat extracts for a dashboard tool."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloft.sources.files import Folder
from starloft.sources.tables import write_and_count

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable, so limit their size.
_ROWS_PER_CSV_FILE = 1_000_000
_SCHEMA_FILE = "schema.json"


class Extract:
    """An extract stored in `<path>/csv` and `<path>/parquet`, which both always hold the rows of the latest export.

    Each export is written to a staging folder and renamed into place only once it is complete. The previous export
    is archived under `<path>.history`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.history = f"{path}.history"

    def export(self, df: DataFrame) -> int:
        """Write the DataFrame in both formats, publish the export, and return its row count."""
        history_prefix = (
            f"{self.history}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        staging = Folder(self.spark, f"{history_prefix}-draft")
        current = Folder(self.spark, self.path)
        row_count = write_and_count(df, f"{staging.path}/parquet")
        staged_df = self.spark.read.schema(df.schema).parquet(f"{staging.path}/parquet")
        staged_df.write.options(
            **_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_CSV_FILE
        ).csv(f"{staging.path}/csv")
        staging.create_text(_SCHEMA_FILE, staged_df.schema.json())
        if current.exists():
            current.move_to(f"{history_prefix}-replaced")
        staging.move_to(self.path)
        return row_count

    def _schema(self) -> StructType:
        folder = Folder(self.spark, self.path)
        if not folder.has(_SCHEMA_FILE):
            raise FileNotFoundError(f"Nothing has been exported to {self.path} yet")
        return StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))

    def read_parquet(self) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(f"{self.path}/parquet")

    def read_csv(self) -> DataFrame:
        # Spark reads even a quoted value as null if it equals `nullValue`, so use a sentinel that matches no value.
        reader = self.spark.read.options(
            **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(self._schema()).csv(f"{self.path}/csv")
