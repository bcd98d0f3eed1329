"""Tests for reading CSV files and API responses. The malformed lines and response bodies are synthetic."""

import gzip

import pytest
from pyspark.sql.types import VariantType

from starloft.operators.json_paths import count_paths
from starloft.plans.staging.deliveries import analyse_csv_dataset, load_csv_to_staging
from starloft.sources.csv_files import read_csv, read_lines
from starloft.sources.literals import create_literal_df
from starloft.sources.payloads import ingest_api_payloads
from starloft.sources.schemas import SALES_RECORD, TRACKING_BODY
from tests.compare import assert_matches_sql, assert_rows_equal, library_sql
from tests.tables import CSV_HEADER, make_csv_archive_rows, record, write_inputs


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c%.csv": [f"line {n}" * (n % 4) for n in range(1, 900)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text(
            "\r\n".join(lines) + "\r\n", encoding="utf-8-sig", newline=""
        )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")

    files["packed.csv.gz"] = ["one", "two"]
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    assert_rows_equal(read_lines(session, str(tmp_path)).drop("source"), expected)


def test_multipart_csv_shares_file_name_and_skips_headers(spark, tmp_path):
    partition_dir = tmp_path / "file_name=week%3D1.csv"
    partition_dir.mkdir()
    for line_id in (1, 2):
        (partition_dir / f"part-{line_id}.csv").write_text(
            f"{CSV_HEADER}\n{record(line_id)}\n"
        )
    records_df = read_csv(spark, str(tmp_path), SALES_RECORD).select(
        "file_name", "line_id", "reason"
    )
    assert_rows_equal(records_df, [("week=1.csv", 1, None), ("week=1.csv", 2, None)])


def test_read_csv_validates_structure_then_all_field_values(spark, tmp_path):
    expected_by_line = {
        record(1, product_name='" 12"" pipe, bent "', unit_price='"1,5"'): (
            '12" pipe, bent',
            None,
            None,
        ),
        record(2, product_name='12" pipe'): (None, "shape", None),
        record(3) + ",": (None, "shape", None),
        record(4, order_id=" ", quantity=2**31, unit_price="1.999"): (
            None,
            "value",
            "order_id,quantity,unit_price",
        ),
    }
    (tmp_path / "a.csv").write_text("\n".join([CSV_HEADER, "  ", *expected_by_line]))
    records_df = read_csv(spark, str(tmp_path), SALES_RECORD).select(
        "raw_line", "product_name", "reason", "bad_fields"
    )
    assert_rows_equal(
        records_df, [(line, *expected) for line, expected in expected_by_line.items()]
    )


def test_staging_contains_exactly_the_valid_records(spark, odd_dir):
    sql = f"SELECT file_name, {CSV_HEADER} FROM ({library_sql('csv_records')}) WHERE reason IS NULL"
    assert_matches_sql(load_csv_to_staging(spark, odd_dir), odd_dir, sql)


def test_csv_profile_counts_values_as_strings_and_skips_malformed_records(
    spark, tmp_path
):
    prices = ["1.50", '"1,50"', " 1.50 ", "", "abc📦e"]
    lines = make_csv_archive_rows(
        "a.csv", *[record(1, unit_price=price) for price in prices], "too,short"
    )
    profile_df = analyse_csv_dataset(spark, write_inputs(tmp_path, sales_csv=lines))
    assert profile_df.count() == len(SALES_RECORD)
    expected = [("segment", 6, 5, 5, 0, 0, 0), ("unit_price", 11, 5, 1, 1, 3, 5)]
    assert_rows_equal(profile_df.where("field_no IN (6, 11)"), expected)


def ingest(spark, body, schema=TRACKING_BODY, http_status=200):
    return ingest_api_payloads(
        create_literal_df(spark, [(http_status, body)], "http_status int, body string"),
        schema,
    )


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "[]",
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": 1},5]',
        '{"a": NaN}',
        '{"a": [1',
    ],
)
def test_body_must_be_single_valid_json_object(spark, body):
    assert_rows_equal(
        ingest(spark, body).select("payload", "reason"), [(None, "invalid_json")]
    )


@pytest.mark.parametrize("http_status", [None, 500])
def test_valid_body_with_missing_or_error_status_is_rejected(spark, http_status):
    assert_rows_equal(
        ingest(spark, "{}", http_status=http_status).select("payload", "reason"),
        [(None, "http_status")],
    )


def test_type_mismatches_parse_as_null_without_affecting_other_fields(spark):
    body = '{"carrier": 7, "items": [3, {"parcel": "P", "order_id": "5", "events": {}}, {"parcel": 9, "order_id": 5}]}'
    assert ingest(spark, body).first().payload == (
        None,
        [None, ("P", None, None), (None, 5, None)],
    )


def test_duplicate_json_key_keeps_last_value(spark):
    payloads_df = ingest(
        spark, '{"a": {"gone": 1}, "a": [null, "x", "y"]}', VariantType()
    ).select("payload")
    assert_rows_equal(
        count_paths(payloads_df, "payload"),
        [("a", "array", 1), ("a[]", "null", 1), ("a[]", "string", 2)],
    )
