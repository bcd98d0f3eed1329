"""Tests that streams match batch results in any arrival order and recover from crashes during or after commits."""

import json
import threading
from collections.abc import Callable
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from starloft.sources.literals import create_literal_df
from starloft.sources.tables import Table
from starloft.streaming import customers, deliveries, load_monitor, sales
from starloft.streaming import landing as landing_module
from starloft.streaming.landing import Landing
from tests.compare import assert_schemas_match_model, assert_rows_equal
from tests.tables import (
    CSV_HEADER,
    at,
    make_customer_change,
    record,
    make_sale,
    write_table,
)


class Scenario(NamedTuple):
    start: Callable
    read: Callable
    shown: list[str]
    # For each micro-batch: the input rows by feed and the expected result after loading them.
    waves: list[tuple[dict[str, list], list[tuple]]]

    def result(self, warehouse):
        return self.read(warehouse).selectExpr(self.shown)


def make_load_log_feed(*entries):
    rows = [
        {
            "entry_id": entry_id,
            "load_id": load_id,
            "table_name": "t",
            "status": status,
            "logged_at": at(f"2024-01-01 {time}"),
        }
        for entry_id, load_id, status, time in entries
    ]
    return {"load_log": rows}


def make_api_response(order_id, day):
    item = {
        "parcel": "P",
        "order_id": order_id,
        "events": [{"status": "delivered", "at": f"{day}T00:00:00Z"}],
    }
    return {
        "request_id": order_id,
        "fetched_at": at(day),
        "http_status": 200,
        "body": json.dumps({"items": [item]}),
    }


def start_revenue(warehouse, landing):
    cities_df = create_literal_df(
        warehouse.spark, [(1, "North")], "city_id bigint, region string"
    )
    return sales.start_daily_revenue(warehouse, landing, cities_df)


NEW_YEAR = date(2024, 1, 1)

SCENARIOS = {
    "csv_ingest": Scenario(
        sales.start_csv_ingest,
        sales.ingested_files,
        ["*"],
        [
            (
                {"sales_csv": [record(1), record(1), "", "bad"]},
                [("0.csv", 2, 1, 1, Decimal(20))],
            ),
            (
                {"sales_csv": [record(1), "bad"]},
                [("0.csv", 2, 1, 1, Decimal(20)), ("1.csv", 1, 1, 1, Decimal(10))],
            ),
        ],
    ),
    "sales_upsert": Scenario(
        sales.start_sales_upsert,
        sales.live_lines,
        ["line_id", "revision", "status", "day(first_received_at)"],
        [
            (
                {
                    "sales_flat": [
                        make_sale(1, 2, "2024-01-09"),
                        make_sale(2, status="open"),
                    ]
                },
                [(1, 2, None, 9), (2, 1, "open", 2)],
            ),
            (
                {
                    "sales_flat": [
                        make_sale(1, status="open"),
                        make_sale(2, 2, "2024-01-09"),
                    ]
                },
                [(1, 2, None, 2), (2, 2, None, 2)],
            ),
        ],
    ),
    "daily_revenue": Scenario(
        start_revenue,
        sales.live_daily_revenue,
        ["*"],
        [
            (
                {
                    "sales_flat": [
                        make_sale(1, city_id=1),
                        make_sale(1, city_id=1),
                        make_sale(2, 2),
                    ]
                },
                [
                    (NEW_YEAR, "North", 1, 1, Decimal(10), 0),
                    (NEW_YEAR, None, 1, 1, Decimal(10), 0),
                ],
            ),
            (
                {
                    "sales_flat": [
                        make_sale(1, 2, ordered_at=None, returned=True),
                        make_sale(2, quantity=9),
                        make_sale(3, quantity=2),
                    ]
                },
                [
                    (None, None, 1, 1, Decimal(10), 1),
                    (NEW_YEAR, None, 2, 3, Decimal(30), 0),
                ],
            ),
        ],
    ),
    "tier_history": Scenario(
        customers.start_tier_history,
        customers.tier_history,
        ["change_id", "month(valid_from)", "month(valid_to)"],
        [
            (
                {
                    "customer_changes": [
                        *[
                            make_customer_change(1, 5, "2024-01-01", tier="gold"),
                            make_customer_change(2, 5, "2024-05-01", tier="gold"),
                        ],
                        *[
                            make_customer_change(3, 6, "2024-01-01", tier="gold"),
                            make_customer_change(4, 6, "2024-05-01", tier="basic"),
                        ],
                        *[
                            make_customer_change(5, 7, "2024-01-01"),
                            make_customer_change(6, 8, "2024-01-01"),
                        ],
                    ]
                },
                [(1, 1, None), (3, 1, 5), (4, 5, None), (5, 1, None), (6, 1, None)],
            ),
            (
                {
                    "customer_changes": [
                        make_customer_change(7, 5, "2024-03-01", tier="basic"),
                        make_customer_change(8, 6, "2024-05-01", tier="gold"),
                        make_customer_change(9, 7, "2024-01-01", is_deleted=True),
                    ]
                },
                [(1, 1, 3), (7, 3, 5), (2, 5, None), (3, 1, None), (6, 1, None)],
            ),
        ],
    ),
    "load_monitor": Scenario(
        load_monitor.start_load_monitor,
        load_monitor.load_alerts,
        ["load_id", "alert"],
        [
            (
                make_load_log_feed(
                    (1, "a", "started", "10:00"),
                    (2, "b", "failed", "10:30"),
                    (3, "c", "succeeded", "10:30"),
                ),
                [("b", "failed")],
            ),
            (
                make_load_log_feed(
                    (4, "b", "succeeded", "10:31"), (0, "c", "started", "09:59")
                ),
                [("a", "hanging"), ("c", "slow")],
            ),
            (
                make_load_log_feed((5, "d", "started", "09:00")),
                [("a", "hanging"), ("c", "slow"), ("d", "hanging")],
            ),
        ],
    ),
    "order_deliveries": Scenario(
        deliveries.start_order_deliveries,
        deliveries.order_deliveries,
        ["order_id", "delivery_seconds DIV 86400"],
        [
            (
                {
                    "sales_flat": [make_sale(1), make_sale(3)],
                    "api_payloads": [
                        make_api_response(1, "2024-01-15"),
                        make_api_response(2, "2024-01-03"),
                    ],
                },
                [(1, 14)],
            ),
            (
                {
                    "sales_flat": [
                        make_sale(1, 2, ordered_at=at("2023-12-31")),
                        make_sale(2),
                    ],
                    "api_payloads": [make_api_response(3, "2024-01-01")],
                },
                [(2, 2), (3, 0)],
            ),
        ],
    ),
}


def write_landing_files(landing, batch_index, feeds):
    for feed, rows in feeds.items():
        feed_dir = Path(landing.folder, feed)
        feed_dir.mkdir(parents=True, exist_ok=True)
        if feed == "sales_csv":
            (feed_dir / f"{batch_index}.csv").write_text("\n".join([CSV_HEADER, *rows]))
        else:
            write_table(feed_dir / f"{batch_index}.parquet", feed, rows)


@pytest.mark.parametrize("name", SCENARIOS)
def test_files_in_reverse_order_give_the_same_result(tmp_path, warehouse, name):
    scenario = SCENARIOS[name]
    landing = Landing(str(tmp_path / "landing"), files_per_batch=1)
    for batch_index, (feeds, _) in reversed(list(enumerate(scenario.waves))):
        write_landing_files(landing, batch_index, feeds)
    query = scenario.start(warehouse, landing)
    query.awaitTermination()
    assert len(query.recentProgress) == len(scenario.waves)
    assert_rows_equal(scenario.result(warehouse), scenario.waves[-1][1])
    assert_schemas_match_model(warehouse)


@pytest.mark.parametrize("commits_before_crash", [1, 3])
@pytest.mark.parametrize("name", SCENARIOS)
def test_batch_replay_after_crash_is_idempotent(
    tmp_path, warehouse, monkeypatch, name, commits_before_crash
):
    scenario = SCENARIOS[name]
    landing = Landing(str(tmp_path / "landing"))
    original_commit = Table.commit
    commit_permits = threading.Semaphore(commits_before_crash)

    def failing_commit(table, *args, **kwargs):
        if not commit_permits.acquire(blocking=False):
            raise OSError("storage is gone")
        return original_commit(table, *args, **kwargs)

    def failing_loader(*args, original_loader=landing_module.batch_loader):
        def load_and_crash(batch_df, batch_id):
            original_loader(*args)(batch_df, batch_id)
            raise OSError("storage is gone")

        return load_and_crash

    for batch_index, (feeds, expected) in enumerate(scenario.waves):
        write_landing_files(landing, batch_index, feeds)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="storage is gone"
            ):
                patch.setattr(Table, "commit", failing_commit)
                patch.setattr(landing_module, "batch_loader", failing_loader)
                scenario.start(warehouse, landing).awaitTermination()
        scenario.start(warehouse, landing).awaitTermination()
        assert_rows_equal(scenario.result(warehouse), expected)


def test_running_stream_picks_up_initially_empty_feeds(tmp_path, warehouse):
    landing = Landing(str(tmp_path / "landing"), interval="1 second")
    query = deliveries.start_order_deliveries(warehouse, landing)
    try:
        for feed, row, expected_count in [
            ("api_payloads", make_api_response(1, "2024-01-02"), 0),
            ("sales_flat", make_sale(1), 1),
        ]:
            write_table(tmp_path / f"{feed}.parquet", feed, [row])
            # Hard-link the file so it appears atomically, as the streaming file source requires.
            Path(landing.folder, feed, "first.parquet").hardlink_to(
                tmp_path / f"{feed}.parquet"
            )
            query.processAllAvailable()
            assert deliveries.order_deliveries(warehouse).count() == expected_count
    finally:
        query.stop()
