"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from starloft.plans.dashboards.products import top_products
from starloft.plans.dashboards.revenue import (
    dashboard_headline_metrics,
    geography_rollup,
)
from starloft.plans.sales import current_lines
from starloft.plans.staging.deliveries import quarantine_csv_records
from starloft.session import tune_shuffle_partitions, get_shuffle_partitions
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


def test_current_lines_prune_unused_columns(verbose_spark, odd_dir):
    plan = get_physical_plan(current_lines(verbose_spark, odd_dir).select("channel"))
    assert "ReadSchema: struct<line_id:bigint,revision:int,channel:string>" in plan


def test_current_lines_partially_deduplicate_before_single_shuffle(spark, odd_dir):
    operators = re.findall(
        r"Exchange|WindowGroupLimit", get_physical_plan(current_lines(spark, odd_dir))
    )
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_headline_metrics_push_down_quarter_filter(verbose_spark, odd_dir):
    scans = re.findall(
        r"FileScan .*sales_flat.*",
        get_physical_plan(dashboard_headline_metrics(verbose_spark, odd_dir)),
    )
    wide_scans = [scan for scan in scans if "unit_price" in scan]
    assert wide_scans and all(
        "GreaterThanOrEqual(ordered_at,2024-07-01" in scan for scan in wide_scans
    )


def test_geography_rollup_scans_once_and_expands_only_preaggregated_rows_for_subtotals(
    verbose_spark, odd_dir
):
    plan = get_physical_plan(geography_rollup(verbose_spark, odd_dir))
    assert len(re.findall(r"FileScan .*sales_flat", plan)) == 1
    rollup_expand, count_distinct_expand = re.findall(r"Expand .*", plan)
    assert "order_id" not in rollup_expand and count_distinct_expand.count("], [") == 2


def test_top_products_apply_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(top_products(spark, odd_dir)),
    )


def test_filter_does_not_reparse_csv_records(verbose_spark, odd_dir):
    assert (
        get_physical_plan(quarantine_csv_records(verbose_spark, odd_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    session = spark.newSession()
    tune_shuffle_partitions(session, 2**40)
    assert get_shuffle_partitions(session) == get_shuffle_partitions(spark)
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 2**40)
    assert get_shuffle_partitions(session) == 4096
