"""End-to-end tests from source feeds to dashboards: star schema loads, partition rewrites and read consistency."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from starloft.jobs import JOBS
from starloft.operators import dimensions, skew
from starloft.operators.quality import QualityError
from starloft.plans import nightly
from starloft.plans.dashboards.star_views import query_star_schema
from starloft.plans.marts.monthly import SALES_MART
from starloft.plans.sales import SALES_LINES
from starloft.plans.star import sales_star
from starloft.plans.star.sales_star import DIMENSIONS, FACT_SALES
from starloft.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import (
    at,
    make_customer_change,
    make_csv_archive_rows,
    record,
    make_sale,
    write_inputs,
)

# One sales line per month from January to April. Customer 6 is missing from the customer feed.
TABLES = {
    "sales_flat": [
        make_sale(
            month,
            ordered_at=at(f"2024-0{month}-10"),
            customer_id=5 + month // 4,
            city_id=1 + month // 4,
        )
        for month in (1, 2, 3, 4)
    ],
    "customer_changes": [
        make_customer_change(1, 5, "2023-01-01", tier="basic", city_id=2)
    ],
    "cities": [{"city_id": 1, "region": "North"}, {"city_id": 2, "region": "South"}],
}


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first_night")
    nightly.integrate_sources_into_star(
        spark, write_inputs(base_dir, **TABLES), str(base_dir / "warehouse")
    )
    return base_dir / "warehouse"


@pytest.fixture
def built(first_night, warehouse):
    shutil.copytree(first_night, warehouse.root)
    return warehouse


def write_inputs_with_extra_rows(data_dir, **extra_rows):
    return write_inputs(
        data_dir,
        **TABLES
        | {name: TABLES.get(name, []) + rows for name, rows in extra_rows.items()},
    )


def rewritten_months(warehouse, first_night, table_name):
    before = Warehouse(warehouse.spark, str(first_night)).table(table_name).current()
    return sorted(
        date.fromisoformat(day).month
        for day in warehouse.table(table_name).current().without(before).partitions()
    )


def monthly_revenue(warehouse):
    return [
        row.revenue
        for row in warehouse.read(SALES_MART).orderBy("order_month").collect()
    ]


def test_csv_correction_rewrites_only_its_month_and_can_be_rolled_back(
    spark, tmp_path, built, first_night
):
    correction = make_csv_archive_rows(
        "fix.csv", record(2, ordered_at="2024-02-10 00:00:00", quantity=3)
    )
    data_dir = write_inputs_with_extra_rows(tmp_path, sales_csv=correction)
    fact_df = nightly.integrate_sources_into_star(spark, data_dir, built.root)
    assert_rows_equal(
        fact_df.where("line_id = 2").select("source_name", "net"),
        [("fix.csv", Decimal(30))],
    )
    assert monthly_revenue(built) == [10, 30, 10, 10]

    rollback_df = nightly.withdraw_delivery(built, "nowhere", "fix")
    assert_rows_equal(
        rollback_df.select("line_id", "outcome", "source_name", "net"),
        [(2, "restored", "sales_flat", Decimal(10))],
    )
    assert JOBS["load_csv_to_staging"](spark, data_dir, built.root).isEmpty()
    assert monthly_revenue(built) == [10, 10, 10, 10]
    assert (
        rewritten_months(built, first_night, FACT_SALES)
        == rewritten_months(built, first_night, SALES_MART)
        == [2]
    )


def test_dimension_changes_rewrite_only_affected_months(
    spark, tmp_path, built, first_night
):
    late_changes = [
        make_customer_change(2, 5, "2024-03-01", "2024-09-01", tier="gold"),
        make_customer_change(3, 7, "2020-01-01"),
    ]
    cities = [TABLES["cities"][0], {"city_id": 2, "region": "West"}]
    tables = TABLES | {"customer_changes": late_changes, "cities": cities}
    fact_df = sales_star.build_star_schema(
        spark, write_inputs(tmp_path, **tables), built.root
    )
    expected = [
        (1, "basic", "North"),
        (2, "basic", "North"),
        (3, "gold", "North"),
        (4, "Unknown", "West"),
    ]
    assert_rows_equal(fact_df.select("line_id", "tier", "region"), expected)
    assert built.table(SALES_LINES).current().rows_written == 0
    assert (
        JOBS["build_sales_mart"](spark, "nowhere", built.root)
        .where("region = 'West'")
        .count()
        == 1
    )
    assert [
        rewritten_months(built, first_night, name) for name in (FACT_SALES, SALES_MART)
    ] == [[3, 4]] * 2


def test_crash_between_dimension_and_fact_loads_leaves_views_unchanged(
    spark, tmp_path, built, monkeypatch
):
    def crash(*_):
        raise OSError("storage is gone")

    before = built.read(DIMENSIONS["customer_key"]).collect()
    backdated_change = make_customer_change(2, 5, "2022-01-01", tier="basic", city_id=2)
    monkeypatch.setattr(sales_star, "build_fact", crash)
    with pytest.raises(OSError):
        sales_star.build_star_schema(
            spark,
            write_inputs_with_extra_rows(tmp_path, customer_changes=[backdated_change]),
            built.root,
        )
    assert_rows_equal(built.read(DIMENSIONS["customer_key"]), before)
    assert_rows_equal(
        query_star_schema(built, ["tier"], ["line_count"]),
        [("basic", 3), ("Unknown", 1)],
    )


def test_nightly_refresh_publishes_nothing_when_reconciliation_fails(
    spark, tmp_path, built, monkeypatch
):
    monkeypatch.setattr(nightly, "_carry_through", lambda *_: None)
    data_dir = write_inputs(
        tmp_path, **TABLES | {"sales_flat": [make_sale(1, quantity=7), make_sale(9)]}
    )
    with pytest.raises(QualityError, match="differs from the export"):
        nightly.refresh_warehouse(spark, data_dir, built.root)
    assert built.read(SALES_LINES).count() == 4


def test_star_query_groups_by_any_attribute_and_counts_unknown_customers(built):
    attributes = sorted(
        {name for table in DIMENSIONS.values() for name in built.read(table).columns}
    )
    assert query_star_schema(built, attributes, ["line_count"]).count() == 4
    assert query_star_schema(built, [], ["customer_count"]).first()[0] == 2
    assert_rows_equal(
        query_star_schema(built, ["city_id", "home_city_id"], ["line_count"]),
        [(1, 2, 3), (2, None, 1)],
    )


def test_hot_key_detection_does_not_recompute_joins_when_broadcast_is_disabled(
    skewed_spark, tmp_path, monkeypatch
):
    plans = []
    original_find_hot_keys = skew.find_hot_keys

    def spy_find_hot_keys(df, *args):
        plans.append(get_physical_plan(df))
        return original_find_hot_keys(df, *args)

    for module in (skew, dimensions):
        monkeypatch.setattr(module, "find_hot_keys", spy_find_hot_keys)
    sales_star.build_star_schema(skewed_spark, write_inputs(tmp_path, **TABLES))
    assert len(plans) == 2 and not any(
        "Join" in plan or "sales_flat" in plan for plan in plans
    )
