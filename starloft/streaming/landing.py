"""Read a landing folder as a stream and run a load for each micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloft.sources.csv_files import stream_lines
from starloft.sources.files import Folder
from starloft.sources.schemas import INPUT_SCHEMAS
from starloft.sources.scratch import work_scope
from starloft.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """A landing folder with one subfolder per feed, and the trigger settings for ingesting its files."""

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def _options(self) -> dict[str, object]:
        # By default Spark ignores files modified more than a week before the newest file it has seen.
        return {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}

    def feed_folder(self, spark: SparkSession, feed: str) -> str:
        """Return the feed's folder, creating it so a stream can start before any file lands (Spark requires it)."""
        folder = Folder(spark, f"{self.folder}/{feed}")
        folder.ensure()
        return folder.path

    def rows(self, spark: SparkSession, feed: str) -> DataFrame:
        """Read a feed's Parquet files as a stream, using its declared schema."""
        reader = spark.readStream.schema(INPUT_SCHEMAS[feed]).options(
            recursiveFileLookup=True, **self._options()
        )
        return reader.parquet(self.feed_folder(spark, feed))

    def lines(self, spark: SparkSession, feed: str) -> DataFrame:
        """Read a feed's text files as a stream."""
        return stream_lines(spark, self.feed_folder(spark, feed), **self._options())

    def start(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        table_name: str,
        feeds: Sequence[str],
        load: Callable[[Warehouse, DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that checkpoints to the warehouse and processes each micro-batch with `batch_loader`."""
        writer = stream.writeStream.foreachBatch(
            batch_loader(warehouse, table_name, feeds, load)
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{warehouse.root}/checkpoints/{table_name}"
        )


def batch_loader(
    warehouse: Warehouse,
    table_name: str,
    feeds: Sequence[str],
    load: Callable[[Warehouse, DataFrame], None],
    stream_id: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` handler that runs `load` as one logged transaction. Replays reuse the load ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_warehouse = Warehouse(
            batch_df.sparkSession,
            warehouse.root,
            f"{stream_id or table_name}-batch-{batch_id}",
        )
        log_context = batch_warehouse.log.record(
            batch_warehouse.load_id, table_name, feeds
        )
        with work_scope(
            batch_warehouse.spark
        ), batch_warehouse.all_or_nothing(), log_context as outcome:
            load(batch_warehouse, batch_df)
            outcome.row_count = batch_warehouse.table(table_name).current().rows_written

    return process_batch
