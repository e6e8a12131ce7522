"""Normalization, deduplication and aggregation of campaign responses from feedback files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null
from subscriber_mart.functions.days import as_date, before, to_utc_date
from subscriber_mart.functions.text import normalize_code
from subscriber_mart.operators.joins import as_of_join
from subscriber_mart.sources.feeds import COLLECTIONS_POSTPAID, FIELD_TYPES

FIXED_PRODUCT = "fixed"
POSTPAID_PRODUCT = "postpaid"

# Response IDs are only unique within a feed.
RESPONSE_KEY = ["feed", "response_id"]
RESPONSE_VALUES = [
    "subscriber_id",
    "campaign_id",
    "code",
    "ts",
    "remark",
    "promised_amount",
]


def response_product() -> Column:
    """Return an expression that maps a response's feed to its product."""
    is_postpaid = F.col("feed") == COLLECTIONS_POSTPAID.name
    return F.when(is_postpaid, POSTPAID_PRODUCT).otherwise(FIXED_PRODUCT)


def filter_responses_by_product(responses: DataFrame, product: str) -> DataFrame:
    return responses.filter(response_product() == product)


def with_response_columns(responses: DataFrame) -> DataFrame:
    """Add any missing columns of the common response schema as typed nulls."""
    types = {name: FIELD_TYPES[name] for name in RESPONSE_VALUES} | {
        "delivered_at": "timestamp"
    }
    missing_cols = (name for name in types if name not in responses.columns)
    return responses.withColumns(
        {name: F.lit(None).cast(types[name]) for name in missing_cols}
    )


def normalize_responses(parsed: DataFrame) -> DataFrame:
    """Conform accepted feedback records to the common response schema and normalize their codes."""
    return with_response_columns(parsed).withColumn("code", normalize_code("code"))


def deduplicate_responses(responses: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per response, since providers may resend it with different values."""
    values = F.struct(*RESPONSE_VALUES, "delivered_at")
    earliest = responses.groupBy(*RESPONSE_KEY).agg(
        F.min_by(values, F.struct(*order_by)).alias("first")
    )
    return earliest.select(*RESPONSE_KEY, "first.*")


def summarize_responses(responses: DataFrame, as_of: date) -> DataFrame:
    """Return each subscriber's response count and latest code and timestamp before ``as_of``."""
    return (
        _get_eligible_responses(responses, as_of)
        .groupBy("subscriber_id")
        .agg(
            F.count("*").alias("response_count"),
            F.max(_response_sort_key()).alias("last"),
        )
        .transform(_flatten_last_response)
    )


def attach_responses_by_run(
    base_by_run: DataFrame, responses: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Add the ``summarize_responses`` columns as of each row's ``run_dt``."""
    effective_date = F.greatest(F.date_add(to_utc_date("ts"), 1), as_date(first_run))
    daily_summaries = (
        _get_eligible_responses(responses, last_run)
        .groupBy("subscriber_id", effective_date.alias("known_on"))
        .agg(
            F.count("*").alias("response_count"),
            F.max(_response_sort_key()).alias("last"),
        )
    )
    window = Window.partitionBy("subscriber_id").orderBy("known_on")
    running_summaries = daily_summaries.withColumns(
        {
            "response_count": F.sum("response_count").over(window),
            "last": F.max("last").over(window),
        }
    )
    return (
        as_of_join(
            base_by_run, running_summaries, ["subscriber_id"], "run_dt", "known_on"
        )
        .withColumn("response_count", zero_if_null("response_count"))
        .transform(_flatten_last_response)
    )


def _get_eligible_responses(responses: DataFrame, as_of: date) -> DataFrame:
    eligible = responses.filter(all_not_null("subscriber_id") & before("ts", as_of))
    return eligible.select(*RESPONSE_KEY, "subscriber_id", "code", "ts").distinct()


def _response_sort_key() -> Column:
    return F.struct("ts", "response_id", "feed", "code")


def _flatten_last_response(rows: DataFrame) -> DataFrame:
    flattened_cols = {
        "last_code": normalize_code("last.code"),
        "last_response_at": F.col("last.ts"),
    }
    return rows.withColumns(flattened_cols).drop("last")
