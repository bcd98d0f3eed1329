"""Test load guarantees: idempotency, order independence, partition-level rewrites and failure recovery."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode

from starloft.jobs import JOBS
from starloft.operators.quality import QualityError
from starloft.plans import end_to_end, nightly
from starloft.plans.marts.monthly import check_mart
from starloft.plans.nds import backfill, customers, lines, sales, tracking
from starloft.plans.quality.rules import FAILING_LINES, run_data_quality_layer
from starloft.plans.sales import SALES_LINES, current_lines
from starloft.plans.star import customer_links, incremental_fact, sales_star
from starloft.sources.inputs import read_input
from starloft.sources.tables import Table
from starloft.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal, library_sql
from tests.tables import (
    CSV_HEADER,
    at,
    make_customer_change,
    make_csv_archive_rows,
    generate_edge_case_tables,
    record,
    make_sale,
    write_inputs,
)


def collect_stored_tables(warehouse):
    table_names = {entry.table_name for entry in warehouse.log.read().collect()}
    return {
        name: warehouse.read(name).collect()
        for name in table_names
        if warehouse.has(name)
    }


RERUN_JOBS = [
    *(
        "integrate_sources_into_star",
        "build_star_schema",
        "archive_and_compact_staging",
        "upsert_csv_into_nds",
    ),
    *(
        "load_csv_to_staging",
        "normalize_sales_to_nds",
        "load_customers_to_nds",
        "load_tracking_api_to_nds",
    ),
    *("refresh_fact_incrementally", "build_sales_mart", "run_data_quality_layer"),
]


@pytest.fixture(scope="module")
def reruns(spark, odd_dir):
    """Snapshot each job's tables after a run and a rerun. Jobs run concurrently because one leaves most cores idle."""

    def run_twice(job):
        warehouse, snapshots = Warehouse(spark), []
        for _ in range(2):
            JOBS[job](spark, odd_dir, warehouse.root)
            snapshots.append(collect_stored_tables(warehouse))
        return snapshots

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(run_twice, job) for job in RERUN_JOBS}


@pytest.mark.parametrize("job", RERUN_JOBS)
def test_job_is_idempotent(reruns, job):
    before, after = reruns[job].result()
    assert before and before.keys() == after.keys()
    for name, rows in before.items():
        assert_rows_equal(after[name], rows)


@pytest.mark.parametrize(
    ("order", "counts"), [("ab", [(1, 1), (0, 1)]), ("ba", [(1, 0), (0, 1)])]
)
def test_csv_upsert_result_is_independent_of_file_order(
    spark, tmp_path, warehouse, order, counts
):
    files = {
        "a": make_csv_archive_rows(
            "a.csv", record(1, quantity=2), record(2, revision=1), record(3, quantity=3)
        ),
        "b": make_csv_archive_rows(
            "b.csv", record(3, quantity=4), record(3, quantity="")
        ),
    }
    for name in order:
        data_dir = write_inputs(
            tmp_path / name,
            sales_flat=[make_sale(1), make_sale(2, revision=2)],
            sales_csv=files[name],
        )
        merged_df = lines.upsert_csv_into_nds(spark, data_dir, warehouse.root)
    expected = [(1, 2, "a.csv"), (2, 1, "sales_flat"), (3, None, "b.csv")]
    assert_rows_equal(merged_df.select("line_id", "quantity", "source_name"), expected)
    log_df = (
        warehouse.log.read()
        .orderBy("entry_id")
        .selectExpr("int(details.inserted)", "int(details.updated)")
    )
    assert [
        tuple(entry) for entry in log_df.collect() if entry[0] is not None
    ] == counts


def test_resolved_conflicts_are_reported(spark, tmp_path, warehouse):
    rows = [
        make_sale(1, order_id=7, channel="web", city_id=1),
        make_sale(2, order_id=7, channel="app", received="2024-01-03"),
        make_sale(3, order_id=7, received="2024-01-04"),
    ]
    sales.normalize_sales_to_nds(
        spark, write_inputs(tmp_path, sales_flat=rows), warehouse.root
    )
    assert_rows_equal(
        warehouse.read(sales.RESOLVED_CONFLICTS), [(sales.ORDERS, 7, "channel", "app")]
    )


def test_deleted_customer_is_restored_only_by_newer_change(spark, tmp_path, warehouse):
    change_rows = [
        make_customer_change(1, 5, "2024-03-01", is_deleted=True),
        make_customer_change(2, 5, "2024-02-01"),
        make_customer_change(3, 5, "2024-04-01"),
    ]
    changes_df = read_input(
        spark, write_inputs(tmp_path, customer_changes=change_rows), "customer_changes"
    )
    for change_id, expected in [(1, []), (2, []), (3, [(3, at("2024-02-01"))])]:
        customers.apply_customer_changes(
            warehouse, changes_df.where(col("change_id") == change_id)
        )
        assert_rows_equal(
            customers.get_active_customers(warehouse).select(
                "change_id", "first_changed_at"
            ),
            expected,
        )


def test_malformed_responses_and_incomplete_events_are_quarantined(
    spark, tmp_path, warehouse
):
    # The response bodies are synthetic.
    bodies = [
        '{"items": [{"events": [{"status": "accepted", "at": "soon"}]}, {"parcel": "P"}]}',
        '{"items": [',
    ]
    payloads = [
        {
            "request_id": request_id,
            "fetched_at": at("2024-01-01"),
            "http_status": 200,
            "body": body,
        }
        for request_id, body in enumerate(bodies)
    ]
    data_dir = write_inputs(tmp_path, api_payloads=payloads)
    assert tracking.load_tracking_api_to_nds(spark, data_dir, warehouse.root).isEmpty()
    assert_rows_equal(
        warehouse.read(tracking.QUARANTINED_RESPONSES).select("body", "reason"),
        [(bodies[1], "invalid_json")],
    )
    dropped_df = warehouse.read(tracking.DROPPED_EVENTS).select("at", "reasons")
    assert_rows_equal(dropped_df, [("soon", ["no_parcel", "unreadable_time"])])


def test_stored_failing_lines_match_rule_failure_counts(spark, odd_dir, warehouse):
    results_df = run_data_quality_layer(spark, odd_dir, warehouse.root).where(
        "failed_lines > 0"
    )
    failures_df = warehouse.read(FAILING_LINES).select(
        "received_month", explode("failed_rules").alias("rule_name")
    )
    assert_rows_equal(
        failures_df.groupBy(failures_df.columns).count(),
        results_df.select(*failures_df.columns, "failed_lines"),
    )


def test_fact_and_mart_checks_fail_on_orphan_keys_or_mismatched_totals(spark, tmp_path):
    source_df = current_lines(
        spark,
        write_inputs(
            tmp_path, sales_flat=[make_sale(1, city_id=1), make_sale(2, city_id=2)]
        ),
    )
    sales_star.check_fact(source_df, source_df, {"city_id": source_df})
    with pytest.raises(QualityError, match="don't resolve"):
        sales_star.check_fact(
            source_df, source_df, {"city_id": source_df.where("city_id = 1")}
        )
    with pytest.raises(QualityError, match="doesn't add up"):
        sales_star.check_fact(
            source_df.where("line_id = 1"), source_df, {"city_id": source_df}
        )
    with pytest.raises(QualityError, match="doesn't add up"):
        check_mart(spark.sql("SELECT 2 AS line_count, 20.01 AS revenue"), source_df)


def test_incremental_refresh_rewrites_only_affected_month_partitions(
    spark, tmp_path, warehouse
):
    rows = [
        make_sale(1, ordered_at=at("2024-01-10")),
        make_sale(2, revision=2, ordered_at=at("2024-02-10")),
        make_sale(1, revision=2, received="2024-05-01", ordered_at=at("2024-03-10")),
        make_sale(2, revision=1, received="2024-05-01", ordered_at=at("2024-04-10")),
    ]
    revisions_df = read_input(
        spark, write_inputs(tmp_path, sales_flat=rows), "sales_flat"
    )
    initial_df = incremental_fact.apply_to_fact(
        warehouse, revisions_df.where("month(received_at) = 1"), 1
    )
    refreshed_df = incremental_fact.apply_to_fact(
        warehouse, revisions_df.where("month(received_at) = 5"), 2
    )
    expected = [(1, date(2024, 3, 1), 2), (2, date(2024, 2, 1), 1)]
    assert_rows_equal(
        refreshed_df.select("line_id", "order_month", "load_no"), expected
    )
    (unchanged_file,) = set(initial_df.inputFiles()) & set(refreshed_df.inputFiles())
    assert "order_month=2024-02-01" in unchanged_file


def test_late_change_repair_updates_only_stale_links_and_is_idempotent(
    spark, tmp_path, warehouse
):
    change_rows = [
        make_customer_change(1, 5, "2023-12-01", tier="basic"),
        make_customer_change(2, 5, "2024-02-01", "2024-06-01", tier="gold"),
    ]
    sales_rows = [
        make_sale(1, customer_id=5),
        make_sale(2, customer_id=5, ordered_at=at("2024-03-01"), received="2024-03-02"),
    ]
    data_dir = write_inputs(
        tmp_path, sales_flat=sales_rows, customer_changes=change_rows
    )
    repairs_df = customer_links.repair_late_customer_changes(
        spark, data_dir, warehouse.root
    )
    assert_rows_equal(repairs_df, [(2, 5, at("2024-03-01"), 1, 2, "basic", "gold")])
    assert warehouse.table(customer_links.CUSTOMER_LINKS).current().rows_written == 1
    assert customer_links.repair_late_customer_changes(
        spark, data_dir, warehouse.root
    ).isEmpty()
    assert_rows_equal(
        warehouse.read(customer_links.CUSTOMER_LINKS).select("line_id", "tier"),
        [(1, "basic"), (2, "gold")],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_backfill_recovers_from_crash_before_or_after_commit(
    spark, tmp_path, warehouse, monkeypatch, committed
):
    rows = [
        make_sale(1),
        make_sale(1, revision=2, received="2024-08-01", quantity=3),
        make_sale(2, received="2024-08-01"),
    ]
    revisions_df = read_input(
        spark, write_inputs(tmp_path, sales_flat=rows), "sales_flat"
    )
    original_commit = Table.commit

    def crash_on_second_batch(table, staged, *args, **kwargs):
        if staged.number == 1 or committed:
            original_commit(table, staged, *args, **kwargs)
        if staged.number == 2:
            raise backfill.SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(backfill.SimulatedCrash):
        patch.setattr(Table, "commit", crash_on_second_batch)
        backfill.backfill_lines(warehouse, revisions_df)
    committed_df = warehouse.read(SALES_LINES).select("line_id", "revision")
    assert_rows_equal(committed_df, [(1, 2), (2, 1)] if committed else [(1, 1)])

    backfill.backfill_lines(warehouse, revisions_df)
    expected = [
        (date(2024, 1, 1), 1, 1, 1, 0, 1, Decimal(10)),
        (date(2024, 7, 1), 2, 2, 1, 1, 2, Decimal(40)),
    ]
    assert_rows_equal(backfill.build_backfill_report(warehouse), expected)


def test_pipeline_resumes_at_failed_stage_and_ingests_new_files_on_next_run(
    spark, tmp_path, warehouse
):
    landing_dir = tmp_path / "sales_csv"
    landing_dir.mkdir()
    records = [
        record(1, city_id=1),
        record(2),
        record(3),
        record(3, revision=2, quantity=0),
        "bad",
    ]
    (landing_dir / "a.csv").write_text("\n".join([CSV_HEADER, *records]))
    with pytest.raises(Exception, match="cities.parquet"):
        end_to_end.run_warehouse_end_to_end(spark, str(tmp_path), warehouse.root)

    write_inputs(tmp_path, cities=[{"city_id": 1, "region": "North"}])
    mart_df = end_to_end.run_warehouse_end_to_end(spark, str(tmp_path), warehouse.root)
    assert_rows_equal(mart_df.select("region", "line_count"), [("North", 1), (None, 1)])
    assert_rows_equal(
        warehouse.read(end_to_end.REJECTED_LINES).select("line_id", "reasons"),
        [(3, ["bad_quantity"])],
    )
    stage_log_df = (
        warehouse.log.read()
        .where("table_name LIKE 'stage.%' AND status != 'started'")
        .orderBy("entry_id")
    )
    assert [
        (entry.table_name, entry.status, entry.row_count)
        for entry in stage_log_df.collect()
    ] == [
        ("stage.staging", "succeeded", 4),
        ("stage.quality", "succeeded", 2),
        ("stage.nds", "failed", None),
        *[
            (f"stage.{name}", "succeeded", 2)
            for name in ("nds", "star", "mart", "export")
        ],
    ]

    (landing_dir / "b.csv").write_text(f"{CSV_HEADER}\n{record(4, city_id=1)}")
    mart_df = end_to_end.run_warehouse_end_to_end(spark, str(tmp_path), warehouse.root)
    assert_rows_equal(mart_df.select("region", "line_count"), [("North", 2), (None, 1)])
    assert_rows_equal(warehouse.extract(end_to_end.EXTRACT).read_csv(), mart_df)


def test_nightly_refresh_matches_full_build_with_late_arriving_rows(
    spark, odd_dir, tmp_path, warehouse
):
    tables = generate_edge_case_tables(seed=1)
    for run_no, rows in enumerate(
        [tables["sales_flat"][::2], tables["sales_flat"][1::2]]
    ):
        data_dir = write_inputs(tmp_path / str(run_no), **tables | {"sales_flat": rows})
        totals_df = nightly.refresh_warehouse(spark, data_dir, warehouse.root)
    assert_matches_sql(totals_df, odd_dir, library_sql("refresh_warehouse"))
    job_by_table = {
        "marts.sales": "build_sales_mart",
        "marts.products": "product_mart",
        "marts.customers": "customer_mart",
        "marts.suppliers": "supplier_mart",
        "marts.gross_margin": "gross_margin_mart",
        "quality.rule_results": "run_data_quality_layer",
    }
    for name, job in job_by_table.items():
        assert_matches_sql(warehouse.read(name), odd_dir, library_sql(job))
