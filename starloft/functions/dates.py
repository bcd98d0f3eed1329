"""Date arithmetic and strict parsing of dates and timestamps."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    datediff,
    dayofmonth,
    expr,
    lit,
    make_date,
    month,
    regexp_replace,
    to_date,
    trunc,
    unix_seconds,
    when,
    year,
)

from starloft.functions import ColumnOrName, as_column
from starloft.functions.text import null_unless_matches

UNKNOWN_DATE_KEY = -1

# Accepted formats. Spark's casts are far more lenient, allowing '2024-1' or trailing text, for example.
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "(?:Z|[+-][0-9]{2}:[0-9]{2})"


def timestamp_literal(text: str | None) -> Column:
    """Build a `timestamp_ntz` literal from a string such as '2024-12-01'."""
    return lit(text).cast("timestamp_ntz")


def within_months(timestamp: ColumnOrName, start_date: str, months: int) -> Column:
    """Test whether the timestamp is in [start_date, start_date + months). A plain range allows predicate pushdown."""
    end = add_months(lit(start_date), months).cast("timestamp_ntz")
    return (as_column(timestamp) >= timestamp_literal(start_date)) & (
        as_column(timestamp) < end
    )


def in_months(timestamp: ColumnOrName, month_starts: Iterable[str | None]) -> Column:
    """Test whether the timestamp is in any of the given months, using ranges to allow predicate pushdown.

    A None entry matches null timestamps.
    """
    predicates = [
        within_months(timestamp, day, 1) if day else as_column(timestamp).isNull()
        for day in month_starts
    ]
    # Combine predicates pairwise so the expression tree stays shallow even with many months.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else lit(False)


def period_start(timestamp: ColumnOrName, period: str) -> Column:
    """Truncate the timestamp to the first day of its 'week' (Monday), 'month', 'quarter' or 'year'."""
    return trunc(to_date(timestamp), period)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return period_start(timestamp, "month")


def half_year_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the first day of its half-year (1 January or 1 July)."""
    day = to_date(timestamp)
    return make_date(year(day), when(month(day) > 6, 7).otherwise(1), lit(1))


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the integer yyyyMMdd date key, or `UNKNOWN_DATE_KEY` for null."""
    day = to_date(timestamp)
    return coalesce(
        year(day) * 10000 + month(day) * 100 + dayofmonth(day), lit(UNKNOWN_DATE_KEY)
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def _normalize_date_format(text: ColumnOrName) -> Column:
    return regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return null_unless_matches(text, _ISO_DATE_PATTERN).try_cast("date")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd or dd.MM.yyyy date, returning null if invalid."""
    return parse_iso_date(_normalize_date_format(text))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a date in a `parse_date` format followed by a space and HH:mm:ss, returning null if invalid."""
    return null_unless_matches(
        _normalize_date_format(text), f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}"
    ).try_cast("timestamp_ntz")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss followed by Z or an offset into a UTC `timestamp_ntz`, returning null if invalid."""
    instant = null_unless_matches(
        text, f"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}"
    ).try_cast("timestamp")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + expr(
        "INTERVAL 1 SECOND"
    ) * unix_seconds(instant)
