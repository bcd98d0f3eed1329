"""Date dimensions and gap filling for time series.

A group with one row per day or month is bounded by the date range rather than the data volume, so standard
window functions are safe on the series produced here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    collect_list,
    date_from_unix_date,
    explode,
    expr,
    lit,
    month,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    year,
    zeroifnull,
)

from starloft.functions import ColumnOrName, as_column
from starloft.functions.dates import UNKNOWN_DATE_KEY, date_key
from starloft.sources.scratch import materialize


def each_day(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Generate one row per date from `first` to `last`, inclusive."""
    return explode(
        transform(sequence(unix_date(first), unix_date(last)), date_from_unix_date)
    )


def each_month(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Generate one row per month from `first` to `last`, inclusive. Inputs and outputs are month start dates."""
    offsets = sequence(lit(0), calendar_months_between(first, last))
    return explode(transform(offsets, lambda offset: add_months(first, offset)))


def calendar_months_between(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return the number of calendar months from `first` to `last`."""
    return (year(last) - year(first)) * 12 + month(last) - month(first)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over the entire DataFrame as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def fill_gaps(
    df: DataFrame, group_cols: Sequence[str], period_col: str, period_generator=each_day
) -> DataFrame:
    """Fill in missing periods so that every group covers the DataFrame's full date range.

    `df` must have at most one row per group and period. All other columns are measures, set to 0 in the added rows.
    """
    df = materialize(df)
    measures = [
        field for field in df.schema if field.name not in (*group_cols, period_col)
    ]
    date_range = global_aggregate(
        df, struct(F.min(period_col).alias("first"), F.max(period_col).alias("last"))
    )
    groups_df = df.select(*group_cols).distinct().withColumn("span", date_range)
    date_spine_df = groups_df.select(
        *group_cols, period_generator("span.first", "span.last").alias(period_col)
    )
    grouped = df.unionByName(date_spine_df, allowMissingColumns=True).groupBy(
        *group_cols, period_col
    )
    return grouped.agg(
        *[zeroifnull(F.max(m.name)).cast(m.dataType).alias(m.name) for m in measures]
    )


def successive_dates(df: DataFrame, date_col: str, next_col: str) -> DataFrame:
    """Pair each distinct date with the next one. `next_col` is null for the latest date."""
    dates_df = (
        df.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)).alias("dates"))
    )
    return dates_df.selectExpr(
        f"inline(transform(dates, (d, i) -> (d AS {date_col}, get(dates, i + 1) AS {next_col})))"
    )


def build_date_dimension(df: DataFrame, date_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Build a date dimension covering the full years spanned by `date_cols`, plus an unknown member."""
    years = array(*[year(as_column(date_col)) for date_col in date_cols])
    year_range_df = df.agg(
        F.min(array_min(years)).alias("first"), F.max(array_max(years)).alias("last")
    )
    days_df = year_range_df.selectExpr(
        "explode(sequence(first, last)) AS year_no"
    ).select(
        each_day(
            expr("make_date(year_no, 1, 1)"), expr("make_date(year_no, 12, 31)")
        ).alias("calendar_date")
    )
    calendar_df = days_df.withColumn("date_key", date_key("calendar_date")).selectExpr(
        "date_key",
        "calendar_date",
        "year(calendar_date) AS year_no",
        "quarter(calendar_date) AS quarter_no",
        "month(calendar_date) AS month_no",
        "day(calendar_date) AS day_no",
        "weekday(calendar_date) + 1 AS weekday_no",
        "extract(YEAROFWEEK FROM calendar_date) AS iso_year",
        "weekofyear(calendar_date) AS iso_week",
        "weekday(calendar_date) >= 5 AS is_weekend",
        "calendar_date = last_day(calendar_date) AS is_month_end",
    )
    unknown_df = df.sparkSession.sql(f"SELECT {UNKNOWN_DATE_KEY} AS date_key")
    return calendar_df.unionByName(unknown_df, allowMissingColumns=True)
