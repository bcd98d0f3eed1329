"""Quarantine reprocessing: release lines once a correction or their missing customer record arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from starloft.functions.dates import half_year_start, within_months
from starloft.operators.merging import make_upsert_merge
from starloft.operators.quality import failed_rules, require_key_integrity
from starloft.operators.skew import lookup_join
from starloft.plans.nds.sales import LINE_COLUMNS
from starloft.plans.quality.rules import REJECTION_RULES
from starloft.plans.sales import SALES_EXPORT
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.keyed_tables import BatchUpsert
from starloft.sources.scratch import materialize
from starloft.sources.warehouse import Warehouse

CLEARED_LINES = "nds.cleared_lines"
QUARANTINED_LINES = "quarantine.held_lines"
KNOWN_CUSTOMERS = "staging.known_customers"

VALIDATED_COLUMNS = (*LINE_COLUMNS, "revision", "ordered_at", "customer_id")
QUARANTINE_RULES = {
    name: REJECTION_RULES[name]
    for name in ("bad_discount", "bad_price", "bad_quantity")
} | {"unknown_customer": "customer_id IS NULL OR is_known"}

# Once quarantined, a line retains its `hold` struct in either table and across later revisions.
_QUARANTINE_STATE_SCHEMA = (
    "struct<first_held_load: date, first_reasons: array<string>, loads_held: int, last_held_load: date, "
    "released_load: date, release_cause: string>"
)
_merge = make_upsert_merge(
    ["line_id"], ["revision"], earliest=["hold", "held_revision"]
)


def validate_load(
    warehouse: Warehouse, load_date: str, revisions: DataFrame, changes: DataFrame
) -> None:
    """Validate the latest revision of each incoming or quarantined line, and store it as cleared or quarantined.

    Loads are identified by `load_date`. A replayed load counts as part of the latest one, so replays are idempotent.
    """
    cleared = warehouse.keyed_table(CLEARED_LINES, ["line_id"])
    load_date = max(
        load_date, warehouse.table(QUARANTINED_LINES).note("last_load") or load_date
    )
    batch = revisions.selectExpr(
        *VALIDATED_COLUMNS,
        f"CAST(NULL AS {_QUARANTINE_STATE_SCHEMA}) AS hold",
        "int(NULL) AS held_revision",
    )
    if warehouse.has(QUARANTINED_LINES):
        batch = batch.unionByName(warehouse.read(QUARANTINED_LINES).drop("reasons"))

    def upsert_customers() -> None:
        ids = changes.selectExpr("customer_id", "true AS is_known")
        warehouse.upsert(
            KNOWN_CUSTOMERS,
            ["customer_id"],
            ids,
            DataFrame.distinct,
            ["customer_changes"],
        )

    inputs = [SALES_EXPORT, KNOWN_CUSTOMERS]
    with warehouse.all_or_nothing(), warehouse.log.record(
        warehouse.load_id, CLEARED_LINES, inputs
    ) as outcome:
        upsert, _ = run_concurrently(
            warehouse.spark,
            lambda: BatchUpsert(cleared, batch, _merge),
            upsert_customers,
        )
        known_customers = warehouse.read(KNOWN_CUSTOMERS).select(
            "customer_id", "is_known"
        )
        lines = lookup_join(
            upsert.merged(), known_customers, ["customer_id"], ["line_id"], "left"
        )
        reasons = failed_rules(QUARANTINE_RULES).alias("reasons")
        checked = materialize(
            _with_quarantine_state(lines.select(*batch.columns, reasons), load_date)
        )
        version, quarantined = run_concurrently(
            warehouse.spark,
            lambda: upsert.commit(
                checked.where("held_revision IS NULL").drop("reasons"),
                warehouse.load_id,
            ),
            lambda: warehouse.publish(
                QUARANTINED_LINES,
                checked.where("held_revision IS NOT NULL"),
                inputs,
                last_load=load_date,
            ),
        )
        require_key_integrity(
            {
                "line_id": (
                    cleared.read()
                    .select("line_id")
                    .union(quarantined.select("line_id")),
                    [batch],
                )
            }
        )
        outcome.row_count = version.rows_written


def _with_quarantine_state(lines: DataFrame, load_date: str) -> DataFrame:
    load_date_col = lit(load_date).cast("date")
    state = col("hold")
    is_invalid = size("reasons") > 0
    quarantined = struct(
        coalesce(state["first_held_load"], load_date_col),
        coalesce(state["first_reasons"], "reasons"),
        zeroifnull(state["loads_held"])
        + (~state["last_held_load"].eqNullSafe(load_date_col)).cast("int"),
        *(load_date_col, lit(None), lit(None)),
    )
    cause = expr("if(revision > held_revision, 'corrected', 'customer_arrived')")
    released = state.withField("released_load", load_date_col).withField(
        "release_cause", cause
    )
    new_state = (
        when(is_invalid, quarantined.cast(_QUARANTINE_STATE_SCHEMA))
        .when(isnotnull("held_revision"), released)
        .otherwise(state)
    )
    return lines.withColumns(
        {"hold": new_state, "held_revision": when(is_invalid, col("revision"))}
    )


def release_quarantined_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sales and customers in half-year batches by arrival, and report each line's quarantine history, if any."""
    root = Warehouse(spark, warehouse_dir).root
    feeds = [
        read_input(spark, data_dir, name) for name in (SALES_EXPORT, "customer_changes")
    ]
    arrivals = feeds[0].select("received_at").union(feeds[1].select("received_at"))
    load_dates = sorted(
        arrivals.agg(
            collect_set(half_year_start("received_at").cast("string"))
        ).first()[0]
    )
    # Run one load even if the feeds are empty, so the tables are created.
    for load_date in load_dates or ["1970-01-01"]:
        validate_load(
            Warehouse(spark, root),
            load_date,
            *[feed.where(within_months("received_at", load_date, 6)) for feed in feeds],
        )
    cleared, quarantined = (
        Warehouse(spark, root).read(name) for name in (CLEARED_LINES, QUARANTINED_LINES)
    )
    quarantine_history = cleared.unionByName(
        quarantined, allowMissingColumns=True
    ).where("hold IS NOT NULL")
    return quarantine_history.select(
        *("line_id", "hold.first_held_load", "hold.first_reasons", "hold.loads_held"),
        *("revision", "hold.released_load", "hold.release_cause"),
    )
