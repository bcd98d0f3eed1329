"""A seasonal forecast of daily orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expr,
    isnotnull,
    least,
    lit,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from starloft.functions.money import safe_divide
from starloft.operators.calendar import fill_gaps
from starloft.operators.metrics import compute_metrics
from starloft.plans.sales import located_lines, metrics

# Use exactly 52 weeks so that weekdays align year over year.
_YEAR_DAYS = 364
_LEVEL_DAYS = 56
_SHARE_DAYS = 182
_SEASON_RADIUS_DAYS = 7
_SPIKE_RADIUS_DAYS = 14
# Cap each day at this multiple of the moving average plus a noise margin, as promotions don't recur on the same date.
_SPIKE_FACTOR = 1.1


def forecast_daily_orders(
    spark: SparkSession, data_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Hold out the last `horizon_days` days and return each region's actual and forecast daily orders for them.

    The forecast is the product of the recent level, a weekday factor, a seasonal factor from the same weeks a
    year earlier, and the region's share. The first three are estimated across all regions, because
    a single region's counts are too noisy.
    """
    lines = located_lines(spark, data_dir).dropna(subset="ordered_at")
    daily_counts = compute_metrics(
        lines, metrics("order_count"), ["region", "order_date"]
    )
    region_window = Window.partitionBy("region")
    date_window = region_window.orderBy("order_date")

    def mask_by_age(min_age: int, num_days: int, column: str) -> Column:
        return when(col("age").between(min_age, min_age + num_days - 1), col(column))

    def estimate_level(min_age: int) -> Column:
        return avg(mask_by_age(min_age, _LEVEL_DAYS, "calm")).over(region_window)

    weekday_mean = avg("total").over(
        Window.partitionBy("region", weekday("order_date"))
    )
    moving_avg = avg("adjusted").over(
        date_window.rowsBetween(-_SPIKE_RADIUS_DAYS, _SPIKE_RADIUS_DAYS)
    )
    spike_cap = moving_avg * _SPIKE_FACTOR + 2 * sqrt(moving_avg)
    prior_year_window = date_window.rowsBetween(
        -_YEAR_DAYS - _SEASON_RADIUS_DAYS, -_YEAR_DAYS + _SEASON_RADIUS_DAYS
    )
    seasonal_factor = coalesce(
        safe_divide(avg("calm").over(prior_year_window), estimate_level(_YEAR_DAYS)),
        lit(1),
    )
    region_share = safe_divide(
        *[
            F.sum(mask_by_age(0, _SHARE_DAYS, column)).over(region_window)
            for column in ("seen", "total")
        ]
    )
    return (
        fill_gaps(daily_counts, ["region"], "order_date")
        .withColumn(
            "age",
            datediff(F.max("order_date").over(region_window), "order_date")
            - horizon_days,
        )
        .withColumn("seen", expr("if(age >= 0, order_count, NULL)"))
        .withColumn("total", F.sum("seen").over(Window.partitionBy("order_date")))
        .withColumn(
            "weekday_factor",
            coalesce(
                safe_divide(weekday_mean, avg("total").over(region_window)), lit(1)
            ),
        )
        .withColumn("adjusted", safe_divide("total", "weekday_factor"))
        .withColumn("calm", when(isnotnull("adjusted"), least("adjusted", spike_cap)))
        .withColumn(
            "forecast_orders",
            zeroifnull(
                estimate_level(0)
                * col("weekday_factor")
                * seasonal_factor
                * region_share
            ),
        )
        .where("age < 0")
        .selectExpr(
            "region", "order_date", "order_count AS actual_orders", "forecast_orders"
        )
    )
