"""Streaming sales loads: CSV ingestion, line table upserts and a live revenue mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from starloft.functions.money import money_sum, net_amount
from starloft.operators.merging import make_upsert_merge
from starloft.operators.metrics import compute_metrics
from starloft.plans.nds.lines import conform_to_line_schema, get_line_table, merge_lines
from starloft.plans.sales import SALES_LINES, metrics, with_derived_columns
from starloft.plans.staging.ledger import (
    DELIVERIES,
    MALFORMED_RECORDS,
    STAGED_RECORDS,
    stage_files,
)
from starloft.session import run_concurrently
from starloft.sources.csv_files import number_lines
from starloft.sources.keyed_tables import BatchUpsert
from starloft.sources.scratch import new_scratch_path
from starloft.sources.warehouse import Warehouse
from starloft.streaming.landing import Landing, batch_loader

LIVE_REVENUE = "marts.live_daily_revenue"
LIVE_REVENUE_LINES = "dds.fact_live_revenue"

_LINE_COLUMNS = (
    *("line_id", "revision", "order_id", "ordered_at", "customer_id", "product_id"),
    *("quantity", "unit_price", "discount", "status", "returned"),
)
_REVENUE_GRAIN = ("order_date", "region")
_REVENUE_METRICS = metrics("line_count", "units", "revenue", "returned_lines")


def start_csv_ingest(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Start a query that stages or quarantines each CSV record in `sales_csv` exactly once.

    Files that a batch job has already staged, rejected or withdrawn are skipped.
    """
    folder = landing.feed_folder(warehouse.spark, "sales_csv")

    def stage_batch(batch_warehouse: Warehouse, text_df: DataFrame) -> None:
        if (
            batch_warehouse.table(DELIVERIES).note("last_batch")
            != batch_warehouse.load_id
        ):
            stage_files(
                batch_warehouse,
                number_lines(text_df, folder),
                whole_files=False,
                last_batch=batch_warehouse.load_id,
            )

    lines_df = landing.lines(warehouse.spark, "sales_csv")
    return landing.start(
        lines_df, warehouse, STAGED_RECORDS, ["sales_csv"], stage_batch
    )


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Summarize the staged and quarantined records for each source file."""
    staged_df = warehouse.read(STAGED_RECORDS).select(
        "file_name", "line_id", net_amount().alias("net")
    )
    records_df = staged_df.unionByName(
        warehouse.read(MALFORMED_RECORDS).select("file_name"), allowMissingColumns=True
    )
    return records_df.groupBy("file_name").agg(
        count("line_id").alias("staged_records"),
        count_if(isnull("line_id")).alias("quarantined_records"),
        count_distinct("line_id").alias("distinct_lines"),
        money_sum("net").alias("staged_net"),
    )


def upsert_line_batch(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Upsert revisions into the line table, keeping each line's highest revision and earliest arrival time."""
    get_line_table(warehouse).upsert(
        conform_to_line_schema(revisions, "stream"), merge_lines, warehouse.load_id
    )


def merge_available_revisions(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Idempotently upsert all currently available revisions, reading the stream from the beginning."""
    loader = batch_loader(
        warehouse, SALES_LINES, ["sales_flat"], upsert_line_batch, warehouse.load_id
    )
    writer = revisions.writeStream.foreachBatch(loader).trigger(availableNow=True)
    writer.start(
        checkpointLocation=new_scratch_path(warehouse.spark)
    ).awaitTermination()


def start_sales_upsert(warehouse: Warehouse, landing: Landing) -> StreamingQuery:
    """Stream `sales_flat` into the line table, handling out-of-order and duplicate revisions."""
    revisions_df = landing.rows(warehouse.spark, "sales_flat")
    return landing.start(
        revisions_df, warehouse, SALES_LINES, ["sales_flat"], upsert_line_batch
    )


def live_lines(warehouse: Warehouse) -> DataFrame:
    """Return the line table as of the last micro-batch."""
    return warehouse.read(SALES_LINES).select(*_LINE_COLUMNS, "first_received_at")


def book_revenue_batch(warehouse: Warehouse, lines: DataFrame) -> None:
    """Update the mart incrementally by adding the new values of the batch's lines and subtracting their old values.

    The mart is committed before its source lines. On replay, either nothing has been committed, or the mart
    is already tagged with this load ID and only the lines remain to be written.
    """
    fact_table = warehouse.keyed_table(LIVE_REVENUE_LINES, ["line_id"])
    upsert = BatchUpsert(
        fact_table, lines, make_upsert_merge(["line_id"], ["revision"])
    )
    staged_version, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert.stage(upsert.merged()),
        lambda: _apply_mart_delta(
            warehouse, withdrawn=upsert.stored(), added=upsert.merged()
        ),
    )
    fact_table.storage.commit(staged_version, warehouse.load_id)


def _apply_mart_delta(
    warehouse: Warehouse, withdrawn: DataFrame, added: DataFrame
) -> None:
    """Apply the delta by rewriting the mart. At one row per day and region, it stays small at any line volume."""
    mart = warehouse.table(LIVE_REVENUE)
    if mart.note("last_batch") == warehouse.load_id:
        return
    new_df, old_df = (
        compute_metrics(lines_df, _REVENUE_METRICS, _REVENUE_GRAIN)
        for lines_df in (added, withdrawn)
    )
    combined_df = new_df.union(
        old_df.select(*_REVENUE_GRAIN, *[-col(name) for name in _REVENUE_METRICS])
    )
    if mart.current():
        combined_df = combined_df.union(mart.read())
    sum_exprs = [
        F.sum(name).cast(new_df.schema[name].dataType).alias(name)
        for name in _REVENUE_METRICS
    ]
    totals_df = (
        combined_df.groupBy(*_REVENUE_GRAIN).agg(*sum_exprs).where("line_count > 0")
    )
    mart.commit(mart.stage(totals_df), warehouse.load_id, last_batch=warehouse.load_id)


def start_daily_revenue(
    warehouse: Warehouse, landing: Landing, cities: DataFrame
) -> StreamingQuery:
    """Stream `sales_flat` into daily revenue by region, handling corrections that change a line's date or region."""
    revisions_df = with_derived_columns(
        landing.rows(warehouse.spark, "sales_flat")
    ).join(cities, "city_id", "left")
    lines_df = revisions_df.select(
        "line_id", "revision", *_REVENUE_GRAIN, "quantity", "net", "returned"
    )
    return landing.start(
        lines_df, warehouse, LIVE_REVENUE, ["sales_flat", "cities"], book_revenue_batch
    )


def live_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the revenue mart as of the last micro-batch."""
    return warehouse.read(LIVE_REVENUE)
