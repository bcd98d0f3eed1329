"""The metadata layer's append-only load log."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import MapType, StructField, StructType

from starloft.sources.files import Folder
from starloft.sources.literals import create_literal_df
from starloft.sources.schemas import LOAD_LOG, TEXT
from starloft.sources.units import active_transaction

LOG_ENTRY_SCHEMA = StructType([*LOAD_LOG, StructField("details", MapType(TEXT, TEXT))])
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


@dataclass
class LoadOutcome:
    """The row count and details reported by a successful load."""

    row_count: int | None = None
    details: dict[str, object] = field(default_factory=dict)


class LoadLog:
    """A load log with the schema of the scheduler's log plus `details`, so the same dashboards can read both.

    Entries are written as JSON lines without a Spark job, so a failure is recorded even when no job can run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return create_literal_df(self.spark, [], LOG_ENTRY_SCHEMA)
        return (
            self.spark.read.schema(LOG_ENTRY_SCHEMA)
            .option("timestampNTZFormat", _TIME_FORMAT)
            .json(self._folder.path)
        )

    def succeeded_loads(self, table_name: str, load_ids: Sequence[str]) -> set[str]:
        """Return the subset of `load_ids` that succeeded for the given table."""
        successes = self.read().where(
            (col("table_name") == table_name) & (col("status") == "succeeded")
        )
        return set(
            successes.where(col("load_id").isin(list(load_ids)))
            .agg(collect_set("load_id"))
            .first()[0]
        )

    @contextmanager
    def record(
        self, load_id: str, table_name: str, inputs: Sequence[str] = ()
    ) -> Iterator[LoadOutcome]:
        """Log the start of the enclosed load, then its success or failure. A killed load has only a start entry.

        A load inside a transaction succeeds or fails with that transaction.
        """
        outcome = LoadOutcome()

        def log_end(error: Exception | None) -> None:
            if error is None:
                details = {name: str(value) for name, value in outcome.details.items()}
                self._add(
                    load_id,
                    table_name,
                    "succeeded",
                    row_count=outcome.row_count,
                    details=details,
                )
            else:
                self._add(
                    load_id,
                    table_name,
                    "failed",
                    error=f"{type(error).__name__}: {error}",
                )

        self._add(load_id, table_name, "started", inputs=list(inputs))
        try:
            yield outcome
        except Exception as error:
            log_end(error)
            raise
        if transaction := active_transaction.get():
            transaction.listeners.append(log_end)
        else:
            log_end(None)

    def add_all(self, entries: DataFrame) -> None:
        """Append entries in bulk, one per load, with the current timestamp."""
        audit_columns = {
            "entry_id": lit(time.time_ns()),
            "logged_at": lit(_utc_now_iso()),
        }
        entries.withColumns(audit_columns).write.json(self._folder.path, mode="append")

    def _add(
        self, load_id: str, table_name: str, status: str, **extra_fields: object
    ) -> None:
        entry_id = time.time_ns()
        entry = dict(
            entry_id=entry_id,
            load_id=load_id,
            table_name=table_name,
            status=status,
            logged_at=_utc_now_iso(),
        )
        self._folder.create_text(
            f"{entry_id}-{uuid.uuid4().hex}.json",
            json.dumps(entry | extra_fields) + "\n",
        )
