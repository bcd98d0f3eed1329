"""Test the relational operators on inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

from starloft.functions.keys import UNKNOWN_KEY
from starloft.operators.allocation import allocate
from starloft.operators.calendar import build_date_dimension
from starloft.operators.dimensions import (
    DimensionLookup,
    build_dimension,
    build_fact,
    build_scd2_history,
)
from starloft.operators.merging import detect_changes
from starloft.operators.metrics import (
    metric_crosstab,
    metric_ranking,
    metric_rollup,
    metric_trend,
    rank_members,
)
from starloft.operators.normalization import profile_dependencies
from starloft.operators.profiling import histogram, profile_columns
from starloft.operators.quality import check_rules, check_unique, quarantine, reconcile
from starloft.operators.statistics import correlations, describe_numeric
from starloft.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


def test_scd2_skips_noop_changes_and_facts_in_gaps_map_to_unknown_member(spark):
    rows = [
        (1, 1, "a", False),
        (2, 2, "a", False),
        (3, 3, "x", False),
        (3, 4, None, False),
        (5, 5, "a", True),
    ]
    changes_df = create_literal_df(
        spark,
        [*rows, (7, 6, None, False)],
        "at int, seq int, tier string, deleted boolean",
    )
    history_df = build_scd2_history(
        changes_df.selectExpr("*", "9 AS id"), ["id"], ["tier"], "at", "seq", "deleted"
    )
    expected = [(1, "a", 1, 3), (2, None, 3, 5), (3, None, 7, None)]
    assert_rows_equal(
        history_df.select("version_no", "tier", "valid_from", "valid_to"), expected
    )

    dim_df = build_dimension(history_df, "member", ["id", "valid_from"])
    sales_df = spark.range(8).selectExpr("id AS sold_at", "9 AS id")
    fact_df = build_fact(
        sales_df,
        "sold_at",
        [DimensionLookup(dim_df, "member_key", "id", at="sold_at")],
        ["sold_at"],
    )
    joined_df = fact_df.join(dim_df, "member_key").select("sold_at", "version_no")
    assert_rows_equal(joined_df, enumerate([None, 1, 1, 2, 2, None, None, 3]))
    assert_rows_equal(
        dim_df.where("id IS NULL").select("member_key", "tier"),
        [(UNKNOWN_KEY, "Unknown")],
    )


def test_date_dimension_covers_full_years_with_iso_weeks(spark):
    dim_date_df = build_date_dimension(
        create_literal_df(spark, [(date(2024, 6, 1),), (None,)], "day date"), ["day"]
    )
    assert dim_date_df.count() == 366 + 1
    last_day = (20241231, date(2024, 12, 31), 2024, 4, 12, 31, 2, 2025, 1, False, True)
    assert_rows_equal(dim_date_df.where("date_key = 20241231"), [last_day])


def test_detect_changes_uses_null_safe_equality(spark):
    current_df = create_literal_df(
        spark, [(1, None, 1), (2, None, 1), (3, "", 1)], "id int, name string, size int"
    )
    incoming_df = create_literal_df(
        spark, [(1, None, 1), (2, "", None), (4, None, None)], current_df.schema
    )
    expected = [
        (1, "unchanged", None),
        (2, "changed", "name,size"),
        (3, "absent", None),
        (4, "new", None),
    ]
    assert_rows_equal(detect_changes(current_df, incoming_df, ["id"]), expected)


def test_allocate_assigns_leftover_cents_by_largest_remainder_then_lowest_id(spark):
    weights_by_group = {1: [1, 1, 1], 2: [1, 2, -5], 3: [0, -1]}
    rows = [
        (group, i, weight)
        for group, weights in weights_by_group.items()
        for i, weight in enumerate(weights)
    ]
    fees_df = create_literal_df(spark, rows, "pot int, id int, weight int").selectExpr(
        "*", "0.07 AS fee"
    )
    allocated_df = allocate(fees_df, "pot", "id", "fee", "weight").orderBy("pot", "id")
    assert [row.allocated for row in allocated_df.collect()] == [
        Decimal(cents) / 100 for cents in (3, 2, 2, 2, 5, 0, 4, 3)
    ]


def test_rollup_distinguishes_subtotals_from_null_keys_and_recomputes_distinct_counts(
    spark,
):
    df = create_literal_df(
        spark,
        [("N", "web", 1), (None, "web", 1)],
        "region string, channel string, buyer int",
    )
    subtotals_df = metric_rollup(
        df, ["region"], "channel", {"buyers": "count(DISTINCT buyer)"}
    ).where("all_values")
    assert_rows_equal(
        subtotals_df.select("depth", "region", "buyers"),
        [(0, None, 1), (1, None, 1), (1, "N", 1)],
    )


def test_trend_fills_missing_days_with_zero(spark):
    daily_df = create_literal_df(
        spark,
        [(1, date(2024, 1, 1), 4), (1, date(2024, 1, 3), 2)],
        "shop int, day date, sold int",
    )
    trend_df = metric_trend(daily_df, ["shop"], "day", "sold", average_days=2).drop(
        "shop", "day"
    )
    assert_rows_equal(trend_df, [(4, None, 4, 4.0), (0, -4, 4, 2.0), (2, 2, 6, 1.0)])


def test_metric_ranking_breaks_ties_and_rank_members_preserves_them(spark):
    totals_df = create_literal_df(
        spark,
        [(None, 1, 2), (None, 2, 4), (None, 3, 4)],
        "market int, product int, sold int",
    )
    top_df = metric_ranking(totals_df, ["market"], "product", "sold", top=1)
    assert_rows_equal(top_df.select("product", "rank_no", "share"), [(2, 1, 0.4)])
    assert_rows_equal(
        rank_members(totals_df, ["market"], "product", "sold").select(
            "product", "rank_no"
        ),
        [(1, 3), (2, 1), (3, 1)],
    )


def test_crosstab_groups_unlisted_values_and_leaves_empty_cells_null(spark):
    df = create_literal_df(
        spark,
        [(1, "web", 1), (1, "fax", 2), (1, None, 4)],
        "shop int, channel string, sold int",
    )
    assert_rows_equal(
        metric_crosstab(df, ["shop"], "channel", ["web", "app"], "rest", "sum(sold)"),
        [(1, 1, None, 6)],
    )


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = create_literal_df(spark, [(1,), (-2,), (2,), (None,)], "n int")
    rules = {"positive": "n > 0", "even": "n % 2 = 0"}
    assert_rows_equal(check_rules(df, rules), [(4, "positive", 2), (4, "even", 2)])
    valid_df, rejected_df = quarantine(df, rules)
    assert_rows_equal(valid_df, [(2,)])
    assert_rows_equal(
        rejected_df, [(1, ["even"]), (-2, ["positive"]), (None, ["even", "positive"])]
    )


def test_check_unique_distinguishes_exact_duplicates_from_conflicts(spark):
    df = create_literal_df(
        spark,
        [(1, None), (1, None), (2, None), (2, ""), (3, "")],
        "id int, name string",
    )
    assert_rows_equal(check_unique(df, ["id"]), [(1, 2, 1), (2, 2, 2)])


def test_reconcile_reports_moved_row_as_missing_in_old_group_and_extra_in_new(spark):
    source_df = create_literal_df(
        spark, [(1, None, 5), (2, "May", 5)], "id int, month string, net int"
    )
    target_df = create_literal_df(
        spark, [(1, "May", 5), (2, "May", 6)], source_df.schema
    )
    expected = [(None, 1, 0, 5, 0, 1, 0, 0), ("May", 1, 2, 5, 11, 0, 1, 1)]
    assert_rows_equal(reconcile(source_df, target_df, "id", "month", "net"), expected)


def test_profile_columns_orders_values_by_native_type(spark):
    df = create_literal_df(
        spark, [(9, "9"), (10, "10"), (None, None)], "number int, text string"
    )
    profile_df = profile_columns(df).select(
        "column_name", "null_count", "min_value", "max_value", "top_value"
    )
    assert_rows_equal(
        profile_df, [("number", 1, "9", "10", "9"), ("text", 1, "10", "9", "10")]
    )


def test_histogram_bins_include_lower_bound_and_exclude_upper_bound(spark):
    bins_df = histogram(
        create_literal_df(spark, [(-1,), (0,), (9,), (20,), (None,)], "n int"),
        "n",
        start=0,
        width=10,
        bins=2,
    )
    assert_rows_equal(
        bins_df.drop("total"),
        [(0, None, 0, 1), (1, 0, 10, 2), (2, 10, 20, 0), (3, 20, None, 1)],
    )


def test_quartiles_interpolate_and_correlation_is_null_for_constant_columns(spark):
    df = create_literal_df(
        spark, [(1, 1, 7), (1, 1, 7), (2, 10, 7), (4, 1000, 7)], "a int, b int, c int"
    )
    assert_rows_equal(
        describe_numeric(df, ["a"]), [("a", 4, 2.0, 2**0.5, 1.0, 1.0, 1.5, 2.5, 4.0)]
    )
    spearman_df = correlations(df, df.columns).select(
        "measure_a", "measure_b", "spearman"
    )
    assert_rows_equal(
        spearman_df, [("a", "b", 1.0), ("a", "c", None), ("b", "c", None)]
    )


def test_functional_dependencies_are_profiled_separately_in_each_direction(spark):
    df = create_literal_df(
        spark, [(1, 5), (1, 5), (1, None), (2, 5), (None, 6)], "a int, b int"
    )
    profile_df = profile_dependencies(
        df, [("a", "b"), ("b", "a")], count_null=True
    ).drop("dependent")
    assert_rows_equal(
        profile_df,
        [("a", 1, 2, 3, 2), ("a", 2, 1, 1, 1), ("b", 5, 2, 3, 2), ("b", 6, 1, 1, 1)],
    )
