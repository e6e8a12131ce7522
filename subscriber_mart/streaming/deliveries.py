"""Streaming jobs that ingest delivered files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.operators.offers import get_top_offers, filter_known_subscribers
from subscriber_mart.operators.responses import (
    deduplicate_responses,
    normalize_responses,
)
from subscriber_mart.operators.snapshots import filter_market, get_latest_snapshots
from subscriber_mart.plans.feedback import (
    append_new_responses,
    bootstrap_response_history,
    parse_responses,
)
from subscriber_mart.plans.file_loads import FileLoad
from subscriber_mart.session import cached, run_concurrently
from subscriber_mart.settings import PREPAID, RUN_DATE
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.depot import DELIVERY_KEY, open_depot
from subscriber_mart.sources.feeds import OFFERS, RESPONSE_FEEDS
from subscriber_mart.sources.lake import Lake
from subscriber_mart.sources.parsing import filter_accepted, parse_csv
from subscriber_mart.streaming.inbox import DELIVERIES_PER_BATCH, Inbox


def ingest_on_arrival(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Stage the top offers from each offer file delivery exactly once, as it arrives.

    Returns the staged offers of all deliveries so far.
    """
    job = "offer_stream"
    warehouse = Warehouse(spark, warehouse_dir)
    prepaid = filter_market(Lake(spark, lake_dir).read("subscriber_snapshots"), PREPAID)

    def stage_deliveries(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_csv(lines, [OFFERS], required=OFFERS.fields)) as parsed:
            offers = filter_known_subscribers(
                get_top_offers(filter_accepted(parsed), within=DELIVERY_KEY),
                get_latest_snapshots(prepaid, run_date),
            )
            run_concurrently(
                spark,
                lambda: warehouse.delivered_offers.replace_partition(
                    offers, load=batch_id
                ),
                lambda: FileLoad(warehouse, job, batch_id).set_aside(parsed),
            )

    inbox = Inbox(warehouse, job, [OFFERS])
    inbox.consume(
        open_depot(spark, lake_dir, depot_dir), stage_deliveries, deliveries_per_batch
    )
    return warehouse.delivered_offers.read().drop("load")


def stream_feedback_history(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    depot_dir: str | None = None,
    deliveries_per_batch: int = DELIVERIES_PER_BATCH,
) -> DataFrame:
    """Merge the files of all five feedback feeds into the response history as they arrive.

    Only the first version of each response is kept. Returns the responses ingested from files.
    """
    job = "feedback_stream"
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.response_history
    bootstrap_response_history(Lake(spark, lake_dir), warehouse)

    def merge_deliveries(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_responses(lines, RESPONSE_FEEDS)) as parsed:
            responses = deduplicate_responses(
                normalize_responses(filter_accepted(parsed)),
                ["delivered_at", "uri", "line_no"],
            )
            run_concurrently(
                spark,
                lambda: append_new_responses(warehouse, responses),
                lambda: FileLoad(warehouse, job, batch_id).set_aside(parsed),
            )

    inbox = Inbox(warehouse, job, RESPONSE_FEEDS)
    inbox.consume(
        open_depot(spark, lake_dir, depot_dir), merge_deliveries, deliveries_per_batch
    )
    return history.read().filter(all_not_null("delivered_at")).drop("promised_amount")
