"""Evaluate models on held-out data and check that it does not leak into training."""

import math

import numpy as np
import pytest
from starloft.plans.models.forecast import forecast_daily_orders
from starloft.plans.models.products import (
    predict_line_returns,
    suggest_product_categories,
)
from tests.compare import assert_rows_equal, library_sql, run_sql
from tests.tables import at, generate_edge_case_tables, make_sale, write_inputs


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("scale", "most_of_baseline"), [("sf0.01", 1.25), ("sf0.1", 0.85)]
)
def test_forecast_error_is_bounded_relative_to_trailing_mean_baseline(
    spark, sample_dirs, scale, most_of_baseline
):
    data_dir = str(sample_dirs / scale)
    rows = forecast_daily_orders(spark, data_dir).collect()
    sql = f"""SELECT region, count(DISTINCT (order_date, order_id)) / 28 FROM ({library_sql("located_lines")})
        WHERE DATE '{min(row.order_date for row in rows)}' - order_date BETWEEN 1 AND 28 GROUP BY 1"""
    baseline = dict(run_sql(data_dir, sql).fetchall())
    abs_error = sum(abs(row.forecast_orders - row.actual_orders) for row in rows)
    assert abs_error <= most_of_baseline * sum(
        abs(baseline.get(row.region, 0) - row.actual_orders) for row in rows
    )


def test_held_out_orders_do_not_leak_into_forecast(spark, tmp_path):
    training_rows = [
        make_sale(day, ordered_at=at(f"2024-01-{day:02}")) for day in range(1, 32)
    ]
    forecasts = []
    for holdout_size in (1, 50):
        holdout_rows = [
            make_sale(100 + i, ordered_at=at("2024-02-28")) for i in range(holdout_size)
        ]
        data_dir = write_inputs(
            tmp_path / str(holdout_size), sales_flat=training_rows + holdout_rows
        )
        forecasts.append(
            forecast_daily_orders(spark, data_dir)
            .select("order_date", "forecast_orders")
            .collect()
        )
    assert_rows_equal(*forecasts)
    assert [row.forecast_orders for row in forecasts[0]] == pytest.approx([1] * 28)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.68)])
def test_return_probabilities_meet_min_auc_and_are_calibrated(
    spark, sample_dirs, scale, least_area
):
    predictions = (
        predict_line_returns(spark, str(sample_dirs / scale)).dropna().toPandas()
    )
    assert (
        area_under_curve(predictions.returned, predictions.return_probability)
        >= least_area
    )
    assert (
        1 / 1.5
        <= predictions.return_probability.mean() / predictions.returned.mean()
        <= 1.5
    )


@pytest.mark.parametrize(
    ("job", "altered"), [(predict_line_returns, {"returned": True})]
)
def test_scoring_period_labels_do_not_leak_into_model(
    spark, odd_dir, tmp_path, job, altered
):
    rows = generate_edge_case_tables(seed=1)["sales_flat"]
    relabelled_rows = [
        (
            row | altered
            if row["ordered_at"] and row["ordered_at"] >= at("2024-10-01")
            else row
        )
        for row in rows
    ]
    before, after = (
        {key: probability for key, _, probability in job(spark, data_dir).collect()}
        for data_dir in (odd_dir, write_inputs(tmp_path, sales_flat=relabelled_rows))
    )
    assert before and all(0 <= probability <= 1 for probability in before.values())
    assert after == pytest.approx(before, abs=1e-6)


def test_category_suggestions_meet_min_accuracy(spark, sample_dirs):
    predictions = (
        suggest_product_categories(spark, str(sample_dirs / "sf0.1"))
        .dropna()
        .toPandas()
    )
    is_correct = predictions.suggested_category_id == predictions.category_id
    assert is_correct.mean() >= 0.7
    assert (
        predictions.confidence[is_correct].mean()
        > predictions.confidence[~is_correct].mean()
    )


def test_category_suggestions_ignore_case_and_own_label_and_handle_unknown_tokens(
    spark, tmp_path
):
    products = [
        *[
            ("2024-01-01", "Чай зелёный", 1),
            ("2024-01-01", "Steel pipe", 2),
            ("2024-01-01", "Copper pipe", 2),
        ],
        *[
            ("2024-01-01", "  ЧАЙ ", None),
            ("2024-10-01", "pipe", 1),
            ("2024-10-01", None, 9),
        ],
    ]
    snapshots = [
        {
            "product_id": product_id,
            "snapshot_date": at(day).date(),
            "product_name": name,
            "category_id": category_id,
        }
        for product_id, (day, name, category_id) in enumerate(products)
    ]
    suggestions_df = suggest_product_categories(
        spark, write_inputs(tmp_path, product_snapshots=snapshots)
    )
    assert_rows_equal(
        suggestions_df.drop("confidence"), [(3, None, 1), (4, 1, 2), (5, 9, 2)]
    )
