"""Daily exchange rates from the rate API."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, expr, lead

from starloft.functions.dates import parse_iso_date
from starloft.functions.variants import conform_to_schema
from starloft.operators.calendar import each_day, global_aggregate
from starloft.operators.cleaning import deduplicate
from starloft.session import run_concurrently
from starloft.sources.inputs import read_input
from starloft.sources.payloads import ingest_api_payloads, get_invalid_responses
from starloft.sources.schemas import DOUBLE, EXCHANGE_RATE_BODY, RATE
from starloft.sources.warehouse import Warehouse

EXCHANGE_RATES = "nds.exchange_rates"
QUARANTINED_RESPONSES = "quarantine.rate_responses"


def read_rate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rate API responses and parse `quoted_on`. Responses without a valid date are also flagged as invalid."""
    responses = ingest_api_payloads(
        read_input(spark, data_dir, "fx_payloads"), EXCHANGE_RATE_BODY
    )
    with_quote_date = responses.withColumn("quoted_on", parse_iso_date("payload.date"))
    return with_quote_date.withColumn(
        "reason", expr("coalesce(reason, nvl2(quoted_on, NULL, 'bad_date'))")
    )


def get_daily_rates(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched positive `rate` per `currency` and day, with the currency's next quote date."""
    rate_entries = responses.where("reason IS NULL").selectExpr(
        "*", "explode(payload.rates) AS (currency, entry)"
    )
    positive_rates = rate_entries.where(
        conform_to_schema("entry", DOUBLE) > 0
    ).withColumn("rate", conform_to_schema("entry", RATE))
    latest_rates = deduplicate(
        positive_rates.dropna(subset="rate"),
        ["currency", "quoted_on"],
        ["fetched_at", "request_id"],
    )
    next_quote_date = lead("quoted_on").over(
        Window.partitionBy("currency").orderBy("quoted_on")
    )
    return latest_rates.select(
        "currency", "quoted_on", "rate", next_quote_date.alias("next_quoted_on")
    )


def load_exchange_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a rate for every currency and day, forward-filling over weekends and gaps."""
    warehouse = Warehouse(spark, warehouse_dir)
    responses = read_rate_responses(spark, data_dir)
    quotes = get_daily_rates(responses)
    valid_through = coalesce(
        date_sub("next_quoted_on", 1), global_aggregate(quotes, F.max("quoted_on"))
    )
    rate_date = each_day("quoted_on", "through").alias("rate_date")
    daily_rates = quotes.withColumn("through", valid_through).select(
        "currency", rate_date, "rate", "quoted_on"
    )
    published_rates, _ = run_concurrently(
        spark,
        lambda: warehouse.publish(EXCHANGE_RATES, daily_rates, ["fx_payloads"]),
        lambda: warehouse.publish(
            QUARANTINED_RESPONSES, get_invalid_responses(responses), ["fx_payloads"]
        ),
    )
    return published_rates
