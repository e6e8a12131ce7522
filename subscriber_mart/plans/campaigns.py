"""Jobs that build the email engagement, suppression and audience tables for campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subscriber_mart.operators.mail import summarize_engagement, build_suppression_list
from subscriber_mart.operators.recharges import find_subscribers_without_recharge
from subscriber_mart.operators.snapshots import filter_market
from subscriber_mart.plans.bases import read_latest_base
from subscriber_mart.plans.run import Run
from subscriber_mart.settings import PREPAID, RUN_DATE
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake


def mail_engagement(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Aggregate and stage email opens, clicks and bounces per market, subscriber and campaign."""
    events = Lake(spark, lake_dir).read("mail_events")
    return Warehouse(spark, warehouse_dir).mail_engagement.replace(
        summarize_engagement(events, run_date)
    )


def stage_market_mail(run: Run, market: str) -> None:
    """Rebuild a single market's partition of ``mail_engagement``."""
    events = filter_market(run.lake.read("mail_events"), market)
    run.warehouse.mail_engagement.replace_partition(
        summarize_engagement(events, run.day), market=market
    )


def mail_suppression(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    max_weekly_sends: int = 2,
) -> DataFrame:
    """Build the suppression list from unsubscribes, bounces and the weekly frequency cap."""
    suppression_list = build_suppression_list(
        Lake(spark, lake_dir).read("mail_events"), run_date, max_weekly_sends
    )
    return Warehouse(spark, warehouse_dir).mail_suppression.replace(suppression_list)


def winback_audience(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List prepaid subscribers with no recharge in four weeks, with their top-ranked offer."""
    run = Run.on(spark, lake_dir, warehouse_dir, run_date)
    lapsed_subscribers = find_subscribers_without_recharge(
        read_latest_base(run, PREPAID).rows, run.recharges(), run_date
    )
    top_offers = run.ranked_offers().filter("offer_rank = 1")
    return run.warehouse.winback_audience.replace(
        lapsed_subscribers.join(top_offers, "subscriber_id", "left")
    )
