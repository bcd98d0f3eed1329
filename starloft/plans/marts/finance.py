"""Finance reporting: revenue in local currencies and as of each month-end close."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, date_sub, lag, least, struct

from starloft.functions.dates import month_start
from starloft.functions.money import MONEY_TYPE, to_money
from starloft.operators.calendar import each_day
from starloft.operators.cleaning import deduplicate
from starloft.operators.metrics import compute_metrics
from starloft.operators.skew import lookup_join
from starloft.plans.nds.exchange_rates import get_daily_rates, read_rate_responses
from starloft.plans.sales import located_lines, metrics, with_derived_columns
from starloft.sources.inputs import read_input
from starloft.sources.scratch import materialize


def local_currency_revenue(
    spark: SparkSession, data_dir: str, max_quote_age_days: int = 7
) -> DataFrame:
    """Return monthly revenue in each destination's currency, converted at the order date's exchange rate.

    Lines whose latest quote is older than `max_quote_age_days` are left unconverted.
    """
    valid_to = least(
        date_sub("next_quoted_on", 1), date_add("quoted_on", max_quote_age_days)
    )
    quotes = get_daily_rates(read_rate_responses(spark, data_dir))
    rates = materialize(
        quotes.select(
            "currency", each_day("quoted_on", valid_to).alias("order_date"), "rate"
        )
    )
    measures = metrics(
        *("line_count", "revenue"),
        unconverted_lines="count_if(rate IS NULL)",
        local_revenue=f"CAST(sum(CAST(net * rate AS {MONEY_TYPE})) AS {MONEY_TYPE})",
    )
    lines = lookup_join(
        located_lines(spark, data_dir),
        rates,
        ["currency", "order_date"],
        ["line_id"],
        "left",
    )
    return compute_metrics(lines, measures, ["order_month", "currency"])


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order month's line count and revenue as of the end of every month in which they changed.

    To avoid recomputing a snapshot per month, each revision that takes effect is booked in the month it was
    received, together with a reversal of the revision it supersedes.
    """
    revisions = read_input(spark, data_dir, "sales_flat").withColumn(
        "known_month", month_start("received_at")
    )
    # After deduplication, each line has at most one row per calendar month.
    monthly = with_derived_columns(
        deduplicate(revisions, ["line_id", "known_month"], ["revision"])
    )
    line_window = Window.partitionBy("line_id").orderBy("known_month")
    prior_max = F.max("revision").over(
        line_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    effective = monthly.withColumn("best_before", prior_max).where(
        "best_before IS NULL OR revision > best_before"
    )
    journal_entries = effective.withColumn(
        "old", lag(struct("order_month", "net")).over(line_window)
    ).selectExpr(
        "known_month",
        "stack(2, order_month, 1, net, old.order_month, -1, -old.net) AS (order_month, lines, net)",
    )
    changes = (
        journal_entries.dropna(subset="net")
        .groupBy("order_month", "known_month")
        .agg(
            F.sum("lines").alias("line_change"),
            to_money(F.sum("net")).alias("revenue_change"),
        )
        .where("line_change != 0 OR revenue_change != 0")
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("known_month")
    return changes.select(
        "order_month",
        "known_month",
        F.sum("line_change").over(cumulative_window).alias("line_count"),
        to_money(F.sum("revenue_change").over(cumulative_window)).alias("revenue"),
        "line_change",
        "revenue_change",
    )
