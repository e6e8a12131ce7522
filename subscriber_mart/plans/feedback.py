"""Jobs that load campaign feedback into staging and the response history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import any_of
from subscriber_mart.operators.responses import (
    FIXED_PRODUCT,
    POSTPAID_PRODUCT,
    RESPONSE_KEY,
    RESPONSE_VALUES,
    deduplicate_responses,
    normalize_responses,
    filter_responses_by_product,
    with_response_columns,
)
from subscriber_mart.operators.rows import (
    union_with_added_flag,
    require_matching_row_counts,
    filter_new_rows,
)
from subscriber_mart.plans.file_loads import FileLoad
from subscriber_mart.session import cached, materialize, run_concurrently
from subscriber_mart.settings import RUN_DATE
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources import feeds
from subscriber_mart.sources.depot import Depot, open_depot
from subscriber_mart.sources.lake import Lake
from subscriber_mart.sources.parsing import filter_accepted, is_csv_data, parse_csv


def fixed_feedback_history(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Stage the day's four fixed-line feedback feeds and append new responses to the history.

    Call records are backed up with them, but not loaded. Returns the full history.
    """
    history = _load_day(
        Lake(spark, lake_dir),
        Warehouse(spark, warehouse_dir),
        open_depot(spark, lake_dir, depot_dir),
        run_date,
        FIXED_PRODUCT,
        loaded=feeds.FIXED_RESPONSE_FEEDS,
        only_backed_up=feeds.CALL_RECORD_FEEDS,
    )
    return history.drop("promised_amount")


def postpaid_feedback_history(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Stage the day's postpaid collections feedback and append new responses to the history.

    Returns that feed's history.
    """
    history = _load_day(
        Lake(spark, lake_dir),
        Warehouse(spark, warehouse_dir),
        open_depot(spark, lake_dir, depot_dir),
        run_date,
        POSTPAID_PRODUCT,
        loaded=[feeds.COLLECTIONS_POSTPAID],
    )
    return filter_responses_by_product(history, POSTPAID_PRODUCT).drop("feed")


def unify_responses(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Normalize all five feedback feeds, across all dates, to one schema and drop exact duplicates.

    A response that was redelivered with different values appears once per version.
    """
    lines = open_depot(spark, lake_dir, depot_dir).feed_lines(feeds.RESPONSE_FEEDS)
    rejected_line_text = F.when(F.isnotnull("reject_reason"), F.col("line_text"))
    parsed = parse_responses(lines, feeds.RESPONSE_FEEDS).withColumn(
        "line_text", rejected_line_text
    )
    parsed = materialize(parsed)
    FileLoad(Warehouse(spark, warehouse_dir), "all_feedback", run_date).set_aside(
        parsed
    )
    return (
        normalize_responses(filter_accepted(parsed))
        .select(*RESPONSE_KEY, *RESPONSE_VALUES)
        .distinct()
    )


def parse_responses(
    lines: DataFrame, response_feeds: Sequence[feeds.Feed]
) -> DataFrame:
    return parse_csv(lines, response_feeds, required=["response_id"])


def reload_staging(
    warehouse: Warehouse, product: str, responses: DataFrame
) -> DataFrame:
    """Overwrite a product's staging partition with its rows in ``responses``, even if there are none.

    The other product's partition is unchanged. Returns the overwritten partition's new rows.
    """
    product_responses = with_response_columns(
        filter_responses_by_product(responses, product)
    )
    return warehouse.staged_feedback.replace_partition(
        product_responses, product=product
    )


def bootstrap_response_history(lake: Lake, warehouse: Warehouse) -> None:
    """Seed the response history from the lake if the warehouse table does not exist yet."""
    if not warehouse.response_history.exists():
        seed_responses = lake.read("response_history").distinct()
        warehouse.response_history.append(with_response_columns(seed_responses))


def append_new_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append and return the responses that are not already in the history.

    Response IDs increase within each feed, so filtering on the batch's ID range skips most of
    the history.
    """
    history = warehouse.response_history
    id_ranges = (
        responses.groupBy("feed")
        .agg(F.min("response_id"), F.max("response_id"))
        .collect()
    )
    in_id_range = any_of(
        (F.col("feed") == feed) & F.col("response_id").between(min_id, max_id)
        for feed, min_id, max_id in id_ranges
    )
    return history.append(
        filter_new_rows(responses, history.read().filter(in_id_range), RESPONSE_KEY)
    )


def _load_day(
    lake: Lake,
    warehouse: Warehouse,
    depot: Depot,
    day: date,
    product: str,
    loaded: Sequence[feeds.Feed],
    only_backed_up: Sequence[feeds.Feed] = (),
) -> DataFrame:
    load = FileLoad(warehouse, f"{product}_feedback", day)
    raw_lines, _ = run_concurrently(
        lake.spark,
        lambda: load.fetch(depot, [*loaded, *only_backed_up], days=(day, day)),
        lambda: bootstrap_response_history(lake, warehouse),
    )

    data_lines = raw_lines.filter(
        F.col("feed").isin([feed.name for feed in loaded]) & is_csv_data()
    )
    with cached(parse_responses(data_lines, loaded)) as parsed:
        responses = deduplicate_responses(
            normalize_responses(filter_accepted(parsed)), ["uri", "line_no"]
        )
        staged, rejects = run_concurrently(
            lake.spark,
            lambda: reload_staging(warehouse, product, responses),
            lambda: load.set_aside(parsed),
        )
        require_matching_row_counts(data_lines, filter_accepted(parsed), rejects)

    existing_responses = warehouse.response_history.read()
    return union_with_added_flag(
        existing_responses, append_new_responses(warehouse, staged)
    ).drop("delivered_at")
