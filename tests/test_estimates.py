"""Test that sketches and samples match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starloft.plans.analysis import estimates
from starloft.plans.dashboards.extracts import sample_orders_for_extract
from tests.compare import assert_rows_equal, library_sql, run_sql
from tests.tables import generate_edge_case_tables, write_inputs

ORDERS_SQL = f"""SELECT order_id, min(order_month) AS order_month, sum(net) AS amount, count(*) AS size
    FROM ({library_sql("current_lines")}) GROUP BY ALL"""


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, sample_dirs, odd_dir, empty_dir):
    return {"sample": str(sample_dirs / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (estimates.approx_column_profile, "exact_column_profile"),
        (estimates.approx_distinct_customers, "exact_distinct_customers"),
    ],
)
def test_distinct_estimates_are_within_five_percent(spark, data_dir, job, exact):
    approx_counts = {tuple(row[:-1]): row[-1] for row in job(spark, data_dir).collect()}
    exact_counts = {
        row[:-1]: row[-1] for row in run_sql(data_dir, library_sql(exact)).fetchall()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT order_month, list(amount ORDER BY amount) FROM ({ORDERS_SQL}) WHERE order_month IS NOT NULL GROUP BY 1"
    amounts_by_month = dict(run_sql(data_dir, sql).fetchall())
    rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(amounts_by_month) * len(estimates.PERCENT_LEVELS)
    for month, percentile, count, estimate in rows:
        min_rank = bisect_left(amounts_by_month[month], estimate) + 1
        max_rank = bisect_right(amounts_by_month[month], estimate)
        tolerance = 0.005 * count + 1
        assert count == len(amounts_by_month[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    rows = run_sql(
        data_dir, f"SELECT {', '.join(estimates.JOIN_KEYS)} FROM sales_flat"
    ).fetchall()
    counts = Counter(
        key
        for row in rows
        for key in zip(estimates.JOIN_KEYS, row)
        if key[1] is not None
    )
    reported = {
        (row.column_name, row.key_value): row
        for row in estimates.approx_heavy_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    } <= reported.keys()
    for key, row in reported.items():
        assert row.total_rows == len(rows) and counts[key] >= 0.005 * len(rows)
        assert abs(row.row_estimate - counts[key]) <= 0.0025 * len(rows)


def test_stratified_sample_has_complete_orders_and_meets_monthly_quotas_without_bias(
    spark, data_dir
):
    orders = {
        order_id: (month, size)
        for order_id, month, _, size in run_sql(data_dir, ORDERS_SQL).fetchall()
    }
    sample = sample_orders_for_extract(spark, data_dir).collect()
    sampled_orders = Counter((line.order_id, line.order_month) for line in sample)
    assert all(
        orders[order_id] == (month, size)
        for (order_id, month), size in sampled_orders.items()
    )

    orders_per_month = Counter(month for month, _ in orders.values())
    quotas = {month: math.ceil(count / 20) for month, count in orders_per_month.items()}
    assert Counter(month for _, month in sampled_orders) == quotas
    assert all(
        line.sample_weight
        == orders_per_month[line.order_month] / quotas[line.order_month]
        for line in sample
    )
    if sampled_orders:
        single_line_share = sum(size == 1 for _, size in orders.values()) / len(orders)
        assert abs(
            list(sampled_orders.values()).count(1) / len(sampled_orders)
            - single_line_share
        ) <= 2.5 / math.sqrt(len(sampled_orders))


def test_sample_is_independent_of_row_order_and_partitioning(
    spark, skewed_spark, odd_dir, tmp_path
):
    reversed_dir = write_inputs(
        tmp_path, sales_flat=generate_edge_case_tables(seed=1)["sales_flat"][::-1]
    )
    assert_rows_equal(
        sample_orders_for_extract(skewed_spark, reversed_dir),
        sample_orders_for_extract(spark, odd_dir),
    )
