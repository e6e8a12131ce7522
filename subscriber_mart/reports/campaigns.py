"""Performance reports for mail, call and collections campaigns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null, sum_if
from subscriber_mart.functions.days import to_micros, micros_between, to_utc_date
from subscriber_mart.functions.sketches import distinct_sketch, estimate_distinct_count
from subscriber_mart.functions.text import normalize_code
from subscriber_mart.operators.joins import as_of_join
from subscriber_mart.operators.mail import (
    CLICK,
    OPEN,
    SENT,
    compute_funnel_steps,
    filter_mail_events,
)
from subscriber_mart.operators.responses import RESPONSE_KEY
from subscriber_mart.operators.snapshots import LINE_KEY, filter_market, stage
from subscriber_mart.settings import FIXED, POSTPAID
from subscriber_mart.sources import feeds
from subscriber_mart.sources.depot import open_depot
from subscriber_mart.sources.lake import Lake
from subscriber_mart.sources.parsing import filter_accepted, parse_csv

COLLECTIONS_MARKETS = {
    feeds.COLLECTIONS.name: FIXED,
    feeds.COLLECTIONS_POSTPAID.name: POSTPAID,
}


def call_response_rates(
    spark: SparkSession, lake_dir: str, depot_dir: str | None = None
) -> DataFrame:
    """Count subscribers called per campaign and those who subsequently responded or accepted."""
    call_feeds = (*feeds.CALL_RESPONSE_FEEDS, *feeds.CALL_RECORD_FEEDS)
    lines = open_depot(spark, lake_dir, depot_dir).feed_lines(call_feeds)
    contacts = filter_accepted(
        parse_csv(lines, call_feeds, ["subscriber_id", "campaign_id", "ts"])
    )

    is_call = F.col("feed").endswith("_records")
    ts = F.col("ts")
    subscribers = (
        contacts.groupBy(
            F.replace("feed", F.lit("_records")).alias("feed"),
            "campaign_id",
            "subscriber_id",
        )
        .agg(
            F.min(F.when(is_call, ts)).alias("first_call"),
            F.max(F.when(~is_call, ts)).alias("last_response"),
            F.max(F.when(normalize_code("code") == "ACCEPTED", ts)).alias(
                "last_acceptance"
            ),
        )
        .filter(all_not_null("first_call"))
    )
    return (
        subscribers.groupBy("feed", "campaign_id")
        .agg(
            F.count("*").alias("called"),
            F.count_if(F.col("last_response") >= F.col("first_call")).alias(
                "responded"
            ),
            F.count_if(F.col("last_acceptance") >= F.col("first_call")).alias(
                "accepted"
            ),
        )
        .withColumn("response_rate", F.col("responded") / F.col("called"))
    )


def campaign_funnel(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count subscribers per mail campaign at each step of the ordered send, open, click funnel."""
    return (
        compute_funnel_steps(Lake(spark, lake_dir).read("mail_events"))
        .groupBy("market", "campaign_id")
        .agg(
            F.count("*").alias("sent"),
            *(
                F.count_if(step).alias(step)
                for step in ("opened", "clicked", "bounced")
            ),
        )
        .withColumn("click_rate", F.col("clicked") / F.col("sent"))
    )


def approx_campaign_reach(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate distinct subscribers reached and engaged by mail, per campaign and overall.

    The overall row has a null ``campaign_id``. It merges the per-campaign sketches to deduplicate
    subscribers without rescanning the events.
    """
    events = filter_mail_events(
        Lake(spark, lake_dir).read("mail_events"), SENT, OPEN, CLICK
    )
    is_send = F.col("kind") == SENT
    subscriber_id = F.col("subscriber_id")
    return (
        events.filter(all_not_null("campaign_id"))
        .groupBy("campaign_id")
        .agg(
            distinct_sketch(F.when(is_send, subscriber_id)).alias("reached"),
            distinct_sketch(F.when(~is_send, subscriber_id)).alias("engaged"),
            F.max("ts").alias("ts"),
        )
        .rollup("campaign_id")
        .agg(
            estimate_distinct_count("reached").alias("reached"),
            estimate_distinct_count("engaged").alias("engaged"),
            F.max("ts").alias("last_event_at"),
        )
    )


def mail_response_attribution(
    spark: SparkSession, lake_dir: str, days: int = 7
) -> DataFrame:
    """Attribute each response to the campaign's last click, falling back to its last open.

    Only events in the ``days`` before the response are eligible.
    """
    lake = Lake(spark, lake_dir)
    join_keys = ["subscriber_id", "campaign_id"]
    responses = (
        lake.read("response_history").select(*RESPONSE_KEY, *join_keys, "ts").distinct()
    )

    def get_max_id_event(kind: str) -> Column:
        event_id = F.max(F.when(F.col("kind") == kind, F.col("event_id")))
        return F.when(
            event_id.isNotNull(), F.struct(event_id.alias("event_id"), "ts")
        ).alias(kind)

    def is_in_window(kind: str) -> Column:
        return micros_between(f"{kind}.ts", "ts") <= to_micros(timedelta(days=days))

    touchpoints = (
        filter_mail_events(lake.read("mail_events"), CLICK, OPEN)
        .groupBy(*join_keys, "ts")
        .agg(get_max_id_event(CLICK), get_max_id_event(OPEN))
    )
    touch_type = (
        F.when(is_in_window(CLICK), CLICK)
        .when(is_in_window(OPEN), OPEN)
        .otherwise("NONE")
    )
    attributed_event = F.when(is_in_window(CLICK), F.col(CLICK)).when(
        is_in_window(OPEN), F.col(OPEN)
    )
    return as_of_join(responses, touchpoints, join_keys, "ts", "ts").select(
        *RESPONSE_KEY,
        *join_keys,
        touch_type.alias("touch"),
        attributed_event["event_id"].alias("event_id"),
        attributed_event["ts"].alias("touched_at"),
    )


def collections_outcomes(
    spark: SparkSession, lake_dir: str, days: int = 14
) -> DataFrame:
    """Summarize balance changes in the ``days`` after a collections contact, by outcome code."""
    lake = Lake(spark, lake_dir)
    market = F.coalesce(
        *(
            F.when(F.col("feed") == feed, name)
            for feed, name in COLLECTIONS_MARKETS.items()
        )
    )
    contacts = (
        lake.read("response_history")
        .filter(
            F.col("feed").isin(*COLLECTIONS_MARKETS)
            & all_not_null("subscriber_id", "ts")
        )
        .distinct()
        .withColumns(
            {"market": market, "dt": to_utc_date("ts"), "code": normalize_code("code")}
        )
        .groupBy(*LINE_KEY, "dt", "feed", "code")
        .agg(F.count("*").alias("responses"))
    )
    snapshots = filter_market(
        lake.read("subscriber_snapshots"), *COLLECTIONS_MARKETS.values()
    )
    balances = stage(snapshots).select(
        *LINE_KEY, "dt", F.struct("dt", "balance").alias("reading")
    )

    line_window = Window.partitionBy(*LINE_KEY).orderBy("day")
    last_balance = F.last("reading", ignorenulls=True)
    balance_change = F.col("after.balance") - F.col("before.balance")
    contact_balances = (
        contacts.unionByName(balances, allowMissingColumns=True)
        .withColumn("day", F.unix_date("dt"))
        .withColumns(
            {
                "before": last_balance.over(
                    line_window.rangeBetween(Window.unboundedPreceding, 0)
                ),
                "after": last_balance.over(
                    line_window.rangeBetween(Window.unboundedPreceding, days)
                ),
            }
        )
        .filter(all_not_null("responses"))
        .withColumn("change", F.when(F.col("after.dt") > F.col("dt"), balance_change))
    )

    total_change = zero_if_null(F.sum(F.col("change") * F.col("responses"))).cast(
        "decimal(23,2)"
    )
    return contact_balances.groupBy("feed", "code").agg(
        F.sum("responses").alias("responses"),
        sum_if("responses", all_not_null("change")).alias("measured"),
        sum_if("responses", F.col("change") < 0).alias("reduced"),
        total_change.alias("balance_change"),
    )
