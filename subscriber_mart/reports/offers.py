"""Reports on historical recommendation batches and offer uptake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, money_sum
from subscriber_mart.functions.days import to_utc_date
from subscriber_mart.operators.joins import (
    as_of_join,
    broadcast_if_small,
    filter_by_keys,
)
from subscriber_mart.operators.offers import get_top_offers
from subscriber_mart.operators.recharges import deduplicate_recharges
from subscriber_mart.operators.snapshots import filter_market, get_daily_presence
from subscriber_mart.settings import PREPAID
from subscriber_mart.sources.lake import Lake


def stage_offers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the top offers per batch for each subscriber who was prepaid as of the batch date."""
    lake = Lake(spark, lake_dir)
    offers = lake.read("offer_scores")
    prepaid = filter_market(lake.read("subscriber_snapshots"), PREPAID)

    snapshot_dates = prepaid.select(
        "market", "dt", F.col("dt").alias("since")
    ).distinct()
    batch_dates = offers.select(F.lit(PREPAID).alias("market"), "batch_dt").distinct()
    date_lookup = as_of_join(
        batch_dates, snapshot_dates, ["market"], "batch_dt", "since"
    )
    date_lookup = broadcast_if_small(
        date_lookup.filter(all_not_null("dt")).drop("market")
    )

    eligible = get_daily_presence(
        filter_by_keys(prepaid, date_lookup.select("dt"))
    ).join(date_lookup, "dt")
    return get_top_offers(offers, within=["batch_dt"]).join(
        eligible, ["batch_dt", "subscriber_id"], "left_semi"
    )


def offer_uptake(spark: SparkSession, lake_dir: str, days: int = 7) -> DataFrame:
    """Compute each recommended offer's purchase rate within ``days`` of its batch, by rank."""
    lake = Lake(spark, lake_dir)
    offers = lake.read("offer_scores")
    attribution_dates = F.explode(
        F.sequence("batch_dt", F.date_add("batch_dt", days - 1))
    )
    batch_dates = (
        offers.select("batch_dt").distinct().withColumn("dt", attribution_dates)
    )

    join_keys = ["batch_dt", "subscriber_id", "offer_id"]
    offer_recharges = (
        lake.read("recharges")
        .filter(all_not_null("subscriber_id", "offer_id"))
        .withColumn("dt", to_utc_date("ts"))
        .join(broadcast_if_small(batch_dates), "dt")
    )
    purchases = (
        deduplicate_recharges(offer_recharges, "offer_id", "batch_dt")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    return (
        get_top_offers(offers, within=["batch_dt"])
        .join(purchases, join_keys, "left")
        .groupBy("batch_dt", "offer_id", "offer_rank")
        .agg(
            F.count("*").alias("recommended"),
            F.count("purchases").alias("taken"),
            (F.count("purchases") / F.count("*")).alias("uptake"),
            money_sum("amount").alias("revenue"),
        )
    )
