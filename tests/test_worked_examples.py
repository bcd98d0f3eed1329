"""Small test cases with hand-calculated expected results. All names and contact details are synthetic."""

import json
from datetime import date
from decimal import Decimal

from starloft.jobs import JOBS
from starloft.plans.quality import releases
from starloft.sources.inputs import read_input
from tests.compare import assert_rows_equal
from tests.tables import (
    at,
    make_customer_change,
    make_csv_archive_rows,
    record,
    make_sale,
    write_inputs,
)


def run(spark, data_dir, job_name, **tables):
    return JOBS[job_name](spark, write_inputs(data_dir, **tables))


def test_breakdown_accounts_for_total_revenue_change(spark, tmp_path):
    def make_line(line_id, year, product_id, quantity, price):
        ordered_at = at(f"{year}-02-01")
        return make_sale(
            line_id,
            ordered_at=ordered_at,
            product_id=product_id,
            quantity=quantity,
            unit_price=Decimal(price),
        )

    prior_sales = [
        make_line(1, 2023, 1, 2, 10),
        make_line(2, 2023, 2, 1, 7),
        make_line(3, 2023, 1, -1, 1),
    ]
    current_sales = [
        make_line(4, 2024, 1, 3, 12),
        make_line(5, 2024, 3, 1, 5),
        make_line(6, 2024, 4, -1, 4),
    ]
    breakdown_df = run(
        spark,
        tmp_path,
        "revenue_change_breakdown",
        sales_flat=prior_sales + current_sales,
    )
    assert_rows_equal(
        breakdown_df, [(None, date(2024, 1, 1), 26, 10, 6, 5, -7, -3, 37)]
    )
    yoy_df = JOBS["year_over_year_metrics"](spark, str(tmp_path)).where(
        "order_month = '2024-02-01'"
    )
    assert_rows_equal(
        yoy_df.select("prior_revenue", "revenue"),
        breakdown_df.select("prior_revenue", "revenue"),
    )


def test_golden_records_exclude_placeholder_contacts(spark, tmp_path):
    placeholders = {"email": "none@shop.test", "phone": "0000000000"}
    placeholder_changes = [
        make_customer_change(n, n, "2024-01-01", **placeholders) for n in range(10, 31)
    ]
    same_person_changes = [
        make_customer_change(
            1,
            1,
            "2024-01-01",
            full_name="An Example",
            email="an@example.test",
            phone="555 010 0001",
        ),
        make_customer_change(2, 2, "2024-02-01", email="AN@example.test"),
        make_customer_change(
            3, 2, "2024-03-01", full_name="An  Exampel", **placeholders
        ),
    ]
    golden_df = run(
        spark,
        tmp_path,
        "golden_customer_records",
        customer_changes=placeholder_changes + same_person_changes,
    )
    with_contacts_df = golden_df.where("email IS NOT NULL OR phone IS NOT NULL").drop(
        "birth_date", "city_id"
    )
    assert_rows_equal(
        with_contacts_df,
        [(1, "An Exampel", "an@example.test", "5550100001", ["full_name"])],
    )


def test_carrier_metrics_include_only_accepted_parcels(spark, tmp_path):
    events_by_parcel = {
        "quick": [("accepted", "01T00"), ("delivered", "01T10")],
        "retried": [("accepted", "01T00"), ("failed", "01T12"), ("delivered", "02T06")],
        "lost": [("accepted", "05T00")],
        "unseen": [("delivered", "05T00")],
    }
    items = [
        {
            "parcel": parcel,
            "events": [
                {"status": status, "at": f"2024-03-{time}:00:00Z"}
                for status, time in events
            ],
        }
        for parcel, events in events_by_parcel.items()
    ]
    body = json.dumps({"carrier": "Post", "items": items})
    response = {
        "request_id": 1,
        "fetched_at": at("2024-04-01"),
        "http_status": 200,
        "body": body,
    }
    metrics_df = run(spark, tmp_path, "carrier_mart", api_payloads=[response])
    assert_rows_equal(
        metrics_df, [("Post", date(2024, 3, 1), 3, 2, 1, 0.5, 20.0, 28.0)]
    )


def test_resent_file_must_match_all_records_of_original(spark, tmp_path):
    line_ids_by_file = {"a": [1, 2], "b": [2, 1], "c": [1], "d": [1, 3]}
    lines = [
        line
        for name, ids in line_ids_by_file.items()
        for line in make_csv_archive_rows(name, *map(record, ids))
    ]
    assert_rows_equal(
        run(spark, tmp_path, "resent_files", sales_csv=lines), [("b", "a", 2)]
    )


def test_arrival_delays_count_each_revision_once(spark, tmp_path):
    rows = [
        make_sale(1),
        make_sale(1),
        make_sale(2, received="2024-01-11"),
        make_sale(1, 2, received="2024-02-01"),
    ]
    delays_df = run(spark, tmp_path, "arrival_delays", sales_flat=rows)
    assert_rows_equal(
        delays_df.drop("order_month"),
        [(False, 2, 0.5, 1, 10, 10), (True, 1, 0.0, 31, 31, 31)],
    )


def test_critical_path_follows_last_completed_dependency(spark, tmp_path):
    loads = {
        "a": (0, 2, []),
        "b": (1, 5, []),
        "c": (6, 9, ["a", "b", "d"]),
        "d": (0, 7, []),
        "e": (11, 12, ["c", "a"]),
    }
    entries = [
        {
            "table_name": name,
            "status": status,
            "logged_at": at(f"2024-01-01 00:00:{second:02}"),
            "inputs": inputs,
        }
        for name, (start, end, inputs) in loads.items()
        for status, second in (("started", start), ("succeeded", end))
    ]
    log = [
        entry | {"entry_id": entry_id, "load_id": "run"}
        for entry_id, entry in enumerate(entries)
    ]
    path_df = run(spark, tmp_path, "load_critical_path", load_log=log).drop(
        "load_id", "started_at", "ended_at"
    )
    assert_rows_equal(
        path_df, [(1, "b", 4.0, 1.0), (2, "c", 3.0, 1.0), (3, "e", 1.0, 2.0)]
    )


def test_quarantine_releases_on_correction_or_late_customer_and_replay_is_idempotent(
    spark, tmp_path, warehouse
):
    rows = [
        make_sale(1, quantity=0),
        make_sale(1, 2, "2024-08-01"),
        make_sale(2, customer_id=5),
        make_sale(3, unit_price=None),
        make_sale(4),
    ]
    data_dir = write_inputs(
        tmp_path,
        sales_flat=rows,
        customer_changes=[make_customer_change(1, 5, "2024-09-01")],
    )
    report_df = releases.release_quarantined_lines(
        spark, data_dir, warehouse.root
    ).drop("first_held_load")
    july = date(2024, 7, 1)
    expected = [
        (1, ["bad_quantity"], 1, 2, july, "corrected"),
        (2, ["unknown_customer"], 1, 1, july, "customer_arrived"),
        (3, ["bad_price"], 2, 1, None, None),
    ]
    assert_rows_equal(report_df, expected)

    before_replay = {
        name: warehouse.read(name).collect()
        for name in (releases.CLEARED_LINES, releases.QUARANTINED_LINES)
    }
    feed_dfs = [
        read_input(spark, data_dir, name) for name in ("sales_flat", "customer_changes")
    ]
    releases.validate_load(
        warehouse,
        "2024-01-01",
        *[df.where("received_at < '2024-07-01'") for df in feed_dfs],
    )
    for name, expected_rows in before_replay.items():
        assert_rows_equal(warehouse.read(name), expected_rows)
