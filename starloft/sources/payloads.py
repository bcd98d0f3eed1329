"""Ingestion of raw API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import DataType

from starloft.functions.evaluation import with_columns_once
from starloft.functions.variants import conform_to_schema, parse_json_object


def ingest_api_payloads(responses: DataFrame, schema: DataType) -> DataFrame:
    """Add `payload`, the JSON body parsed with the given schema, and `reason`, which is null for a valid response.

    The reason is 'http_status' for any status other than 200, and 'invalid_json' unless the body is one JSON object.
    If an object has duplicate keys, the last value is kept. Spark supports that only through a session setting,
    which this function enables.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_http_ok = col("http_status").eqNullSafe(200)
    parsed_df = with_columns_once(
        responses, {"document": when(is_http_ok, parse_json_object("body"))}
    )
    reason = when(~is_http_ok, "http_status").when(isnull("document"), "invalid_json")
    return with_columns_once(
        parsed_df, {"payload": conform_to_schema("document", schema), "reason": reason}
    ).drop("document")


def get_invalid_responses(ingested_df: DataFrame) -> DataFrame:
    """Return the raw responses to quarantine, each with its rejection reason."""
    return ingested_df.where("reason IS NOT NULL").select(
        "request_id", "fetched_at", "http_status", "body", "reason"
    )
