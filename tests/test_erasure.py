"""Test PII erasure by inspecting the files on disk. All names, contact details and notes are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloft.plans.dashboards.extracts import SALES_EXTRACT, export_dashboard_extract
from starloft.plans.erasure import (
    FOLDERS_TO_PURGE,
    REQUEST_OUTCOMES,
    apply_erasure_requests,
    erase_from_all_tables,
)
from starloft.plans.quality.rules import quarantine_sales_lines
from starloft.plans.sales import SALES_LINES
from starloft.sources.inputs import read_input
from starloft.sources.privacy import nullify_pii
from starloft.sources.warehouse import Warehouse
from starloft.streaming.sales import upsert_line_batch
from tests.compare import assert_rows_equal, list_parquet_files
from tests.tables import at, make_customer_change, make_sale, write_inputs

SECRET = "secret"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("erasure"),
        sales_flat=[
            make_sale(1, customer_id=7, note="secret door code"),
            make_sale(2, customer_id=7, note="secret neighbour"),
            make_sale(2, 2, customer_id=8, note="ring twice"),
            make_sale(3, note="from a guest"),
        ],
        customer_changes=[
            make_customer_change(
                1, 7, "2024-01-01", full_name="secret name", birth_date="secret day"
            ),
            make_customer_change(2, 7, "2024-09-01", email="secret@mail.example"),
            make_customer_change(3, 8, "2024-01-01", full_name="Kept Name"),
        ],
        erasure_requests=[
            {
                "erasure_id": erasure_id,
                "customer_id": customer_id,
                "requested_at": at("2024-06-01"),
            }
            for erasure_id, customer_id in [(1, 7), (1, 7), (2, None), (3, 99)]
        ],
    )


def files_with_secrets(root):
    parquet_matches = {
        path
        for path in list_parquet_files(root)
        if SECRET in str(pq.ParquetFile(path).read().to_pylist())
    }
    text_files = [*Path(root).rglob("*.csv"), *Path(root).rglob("*.json")]
    return parquet_matches | {path for path in text_files if SECRET in path.read_text()}


def read_erasure_outcomes(warehouse):
    return dict(
        warehouse.read(REQUEST_OUTCOMES).select("erasure_id", "outcome").collect()
    )


def test_erased_pii_is_absent_from_all_files_even_after_later_loads(
    spark, data_dir, warehouse
):
    apply_erasure_requests(spark, data_dir, warehouse.root)
    assert not files_with_secrets(warehouse.root)
    assert read_erasure_outcomes(warehouse) == {
        1: "erased",
        2: "unidentified",
        3: "erased",
    }

    upsert_line_batch(warehouse, read_input(spark, data_dir, "sales_flat"))
    quarantine_sales_lines(spark, data_dir, warehouse.root)
    assert not files_with_secrets(warehouse.root)
    notes_df = warehouse.read(SALES_LINES).select("line_id", "note")
    assert_rows_equal(notes_df, [(1, None), (2, "ring twice"), (3, "from a guest")])


def test_stale_folders_are_listed_and_request_stays_open_until_purged(
    spark, data_dir, warehouse
):
    quarantine_sales_lines(spark, data_dir, warehouse.root)
    export_dashboard_extract(spark, data_dir, warehouse.root)
    apply_erasure_requests(spark, data_dir, warehouse.root)
    extract_df = warehouse.extract(SALES_EXTRACT).read_csv().select("line_id", "note")
    assert_rows_equal(extract_df, [(1, None), (2, "ring twice"), (3, "from a guest")])
    assert read_erasure_outcomes(warehouse) == {
        1: "awaiting_purge",
        2: "unidentified",
        3: "erased",
    }

    purge_paths = [row.path for row in warehouse.read(FOLDERS_TO_PURGE).collect()]
    assert len(purge_paths) == 2 and all(map(files_with_secrets, purge_paths))
    for folder in purge_paths:
        assert Path(folder).is_relative_to(warehouse.root)
        shutil.rmtree(folder)
    assert not files_with_secrets(warehouse.root)
    erase_from_all_tables(Warehouse(spark, warehouse.root), data_dir)
    assert (
        read_erasure_outcomes(warehouse)[1] == "erased"
        and warehouse.read(FOLDERS_TO_PURGE).isEmpty()
    )


def test_nested_struct_pii_is_nullified_by_its_own_customer_id(skewed_spark):
    schema = "customer_id long, note string, overridden struct<customer_id: long, note: string>"
    df = skewed_spark.createDataFrame(
        [(7, "", (8, "b")), (8, "c", (7, "d")), (None, "e", None)], schema
    )
    erased_df = nullify_pii(df, skewed_spark.range(7, 8).toDF("customer_id"))
    assert_rows_equal(
        erased_df, [(7, None, (8, "b")), (8, "c", (7, None)), (None, "e", None)]
    )
