from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lower

from starloft.functions.dates import (
    parse_date,
    parse_instant,
    parse_timestamp,
    whole_seconds_between,
)
from starloft.functions.keys import surrogate_key
from starloft.functions.money import net_amount
from starloft.functions.text import email_address, phone_digits, squeeze_spaces
from starloft.operators.cleaning import Cleaning, clean_columns
from starloft.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.tables import at

LEAP_DAY = date(2024, 2, 29)

# All contact details are synthetic.
CASES = {
    squeeze_spaces: {" a \t\xa0b\r\n": "a b", "\xa0": None, "": None},
    email_address: {
        "A@Example.test": "a@example.test",
        "a@b@c": None,
        "@b": None,
        "a b@c": None,
    },
    phone_digits: {
        "+9 (555) 010-0199": "95550100199",
        "555-0199": None,
        "٣" * 10: None,
    },
    parse_date: {
        "2024-02-29": LEAP_DAY,
        "29.02.2024": LEAP_DAY,
        "2023-02-29": None,
        "2024-2-9": None,
    },
    parse_timestamp: {
        "31.03.2024 02:30:00": at("2024-03-31 02:30"),
        "2024-03-31 24:00:00": None,
        "2024-03-31": None,
    },
    parse_instant: {
        "2024-03-31T02:30:00Z": at("2024-03-31 02:30"),
        "2024-01-01T02:00:00+05:30": at("2023-12-31 20:30"),
        "2024-01-01T02:00:00": None,
        "2024-01-01T02:00:00Z\n": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsers_normalize_valid_text_and_return_null_otherwise(skewed_spark, function):
    expected = CASES[function] | {None: None}
    df = create_literal_df(skewed_spark, zip(expected), "text string")
    assert dict(df.select("text", function("text")).collect()) == expected


def test_net_amount_rounds_half_away_from_zero_and_treats_nulls_as_zero(spark):
    half = Decimal("0.5")
    rows = [
        (1, Decimal("0.05"), half),
        (-1, Decimal("0.05"), half),
        (2, Decimal(3), None),
        (None, Decimal(3), half),
    ]
    lines_df = create_literal_df(
        spark, rows, "quantity int, unit_price decimal(12,2), discount decimal(6,4)"
    )
    assert [str(net) for (net,) in lines_df.select(net_amount()).collect()] == [
        "0.03",
        "-0.03",
        "6.00",
        "0.00",
    ]


def test_whole_seconds_between_ignores_session_timezone_dst(skewed_spark):
    rows = [(at("2024-03-31 01:00"), at("2024-03-31 04:00"))]
    df = create_literal_df(skewed_spark, rows, "a timestamp_ntz, b timestamp_ntz")
    assert_rows_equal(
        df.select(whole_seconds_between("a", "b"), whole_seconds_between("b", "a")),
        [(10800, -10800)],
    )


def test_surrogate_keys_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("", "ab"),
        (None, None),
        ("", ""),
        ("a|1:b", None),
    ]
    keys_df = create_literal_df(spark, rows, "x string, y string").select(
        surrogate_key("thing", "x", "y")
    )
    assert keys_df.distinct().count() == len(rows)


def test_clean_columns_renames_applies_steps_and_fills_defaults(spark):
    raw_df = create_literal_df(spark, [(" GOLD ",), (" ",)], "Tier string")
    cleaned_df = clean_columns(
        raw_df,
        {"level": Cleaning([squeeze_spaces, lower], default="none", source="Tier")},
    )
    assert [row.level for row in cleaned_df.collect()] == ["gold", "none"]
