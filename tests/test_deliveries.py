"""Tests for redelivered, corrected and rejected files. All malformed records are synthetic."""

import pytest

from starloft.plans.end_to_end import run_warehouse_end_to_end
from starloft.plans.nds.lines import upsert_csv_into_nds
from starloft.plans.staging.deliveries import load_csv_to_staging
from starloft.plans.staging.file_loads import record_file_loads
from starloft.plans.staging.ledger import MALFORMED_RECORDS, STAGED_RECORDS
from starloft.sources.tables import Table
from tests.compare import assert_matches_sql, assert_rows_equal, library_sql
from tests.tables import (
    CSV_HEADER,
    make_csv_archive_rows,
    record,
    make_sale,
    write_inputs,
)


def test_redelivered_file_with_same_row_count_replaces_previous_version(
    spark, tmp_path, warehouse
):
    versions = [
        [record(1, quantity=2), record(2), "bad"],
        [record(3), record(4), record(5)],
    ]
    for version, records in enumerate(versions):
        archive_rows = make_csv_archive_rows("a.csv", *records) + make_csv_archive_rows(
            "b.csv", record(9), "worse"
        )
        data_dir = write_inputs(
            tmp_path / str(version), sales_flat=[make_sale(1)], sales_csv=archive_rows
        )
        lines_df = upsert_csv_into_nds(spark, data_dir, warehouse.root)
    assert_rows_equal(
        warehouse.read(STAGED_RECORDS).select("line_id"), [(3,), (4,), (5,), (9,)]
    )
    assert_rows_equal(
        warehouse.read(MALFORMED_RECORDS).select("line_no", "raw_line"), [(3, "worse")]
    )
    assert_rows_equal(
        lines_df.select("line_id", "quantity"),
        [(line_id, 1) for line_id in (1, 3, 4, 5, 9)],
    )


def test_jobs_skip_rejected_file_and_load_corrected_version(spark, tmp_path, warehouse):
    malformed_dir = write_inputs(
        tmp_path / "1", sales_csv=make_csv_archive_rows("a.csv", record(1), "bad")
    )
    assert (
        record_file_loads(spark, malformed_dir, warehouse.root).first().status
        == "failed"
    )
    assert load_csv_to_staging(spark, malformed_dir, warehouse.root).isEmpty()
    quarantined_df = warehouse.read(MALFORMED_RECORDS).select("raw_line", "reason")
    assert_rows_equal(quarantined_df, [(record(1), "refused_file"), ("bad", "shape")])

    corrected_dir = write_inputs(
        tmp_path / "2", sales_csv=make_csv_archive_rows("a.csv", record(1), record(2))
    )
    assert (
        record_file_loads(spark, corrected_dir, warehouse.root).first().status
        == "succeeded"
    )
    assert warehouse.read(MALFORMED_RECORDS).isEmpty()
    assert (
        run_warehouse_end_to_end(spark, corrected_dir, warehouse.root)
        .first()
        .line_count
        == 2
    )


def test_same_file_name_in_different_directories_loads_separately(
    spark, tmp_path, warehouse
):
    for day in (1, 2):
        delivery_dir = tmp_path / f"sales_csv/2025-01-0{day}"
        delivery_dir.mkdir(parents=True)
        (delivery_dir / "sales.csv").write_text(f"{CSV_HEADER}\n{record(day)}")
        staged_df = load_csv_to_staging(spark, str(tmp_path), warehouse.root)
    assert_rows_equal(
        staged_df.select("file_name", "line_id"),
        [("2025-01-01/sales.csv", 1), ("2025-01-02/sales.csv", 2)],
    )


@pytest.mark.parametrize("lost", [STAGED_RECORDS, MALFORMED_RECORDS])
def test_staged_and_malformed_records_commit_atomically(
    spark, tmp_path, warehouse, monkeypatch, lost
):
    data_dir = write_inputs(
        tmp_path, sales_csv=make_csv_archive_rows("a.csv", record(1), "bad")
    )
    original_commit = Table.commit

    def failing_commit(table, *args):
        if table.path == warehouse.path(lost):
            raise OSError("storage is gone")
        return original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "commit", failing_commit)
        load_csv_to_staging(spark, data_dir, warehouse.root)
    assert not warehouse.has(STAGED_RECORDS) and not warehouse.has(MALFORMED_RECORDS)
    assert load_csv_to_staging(spark, data_dir, warehouse.root).count() == 1
    assert warehouse.read(MALFORMED_RECORDS).count() == 1


def test_file_loads_are_validated_logged_and_retried_only_on_failure(
    spark, odd_dir, warehouse
):
    first_run_df = record_file_loads(spark, odd_dir, warehouse.root)
    assert_matches_sql(
        first_run_df.select(first_run_df.columns[:5]),
        odd_dir,
        library_sql("file_load_outcomes"),
    )
    loads = first_run_df.collect()
    assert {load.status for load in loads} == {"succeeded", "failed"}
    assert len({load.load_id for load in loads}) == len(loads)
    assert all(
        load.started_at <= load.finished_at
        and bool(load.error) == (load.status == "failed")
        for load in loads
    )

    rerun_loads = record_file_loads(spark, odd_dir, warehouse.root).collect()
    assert set(rerun_loads) & set(loads) == {
        load for load in loads if load.status == "succeeded"
    }
    staged_counts_df = warehouse.read(STAGED_RECORDS).groupBy("file_name").count()
    assert_rows_equal(
        staged_counts_df,
        [(load.file_name, load.loaded_count) for load in loads if load.loaded_count],
    )
