"""Ranking and filtering of recommender offers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import as_date
from subscriber_mart.operators.freshness import get_watermark_date
from subscriber_mart.settings import OFFERS_PER_SUBSCRIBER


def get_top_offers(
    offers: DataFrame, within: Sequence[str] = (), top_n: int = OFFERS_PER_SUBSCRIBER
) -> DataFrame:
    """Return each subscriber's ``top_n`` offers per batch, as identified by the ``within`` columns.

    Duplicate offers keep their highest score. Ties are broken by the smaller offer ID.
    """
    partition_cols = [*within, "subscriber_id"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), "offer_id"
    )
    # Spark also applies the rank limit before the window's shuffle.
    return (
        offers.filter(all_not_null("subscriber_id", "offer_id", "score"))
        .groupBy(*partition_cols, "offer_id")
        .agg(F.max("score").alias("score"))
        .select(
            *partition_cols,
            F.row_number().over(rank_window).alias("offer_rank"),
            "offer_id",
            "score"
        )
        .filter(F.col("offer_rank") <= top_n)
    )


def filter_known_subscribers(
    offers: DataFrame, known_subscribers: DataFrame
) -> DataFrame:
    """Return the offers for subscribers in ``known_subscribers``, which may contain duplicates."""
    subscriber_ids = known_subscribers.select("subscriber_id").distinct()
    return offers.join(subscriber_ids, "subscriber_id", "left_semi").select(
        *offers.columns
    )


def get_latest_batch(offer_scores: DataFrame, as_of: date) -> DataFrame:
    """Return the latest recommender batch on or before ``as_of``."""
    batch_date = get_watermark_date(
        offer_scores.filter(F.col("batch_dt") <= as_of), "batch_dt"
    )
    return offer_scores.filter(F.col("batch_dt") == as_date(batch_date))
