"""Prepaid recharge metrics.

The lake contains duplicates. Rows with the same ``recharge_id`` are identical, so ``distinct`` on
the ID and the required columns counts each recharge once and drops duplicates before the shuffle.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, money_sum
from subscriber_mart.functions.days import (
    as_date,
    before,
    in_lookback_window,
    parse_date_key,
    to_utc_date,
)
from subscriber_mart.operators.events import is_late_arrival
from subscriber_mart.settings import ALLOWED_LATENESS, INACTIVITY_DAYS


def deduplicate_recharges(recharges: DataFrame, *extra_cols: str) -> DataFrame:
    return recharges.select(
        "recharge_id", "subscriber_id", "ts", "amount", *extra_cols
    ).distinct()


def filter_recharges_before(recharges: DataFrame, as_of: date) -> DataFrame:
    """Return recharges with a non-null subscriber ID made before the start of ``as_of``."""
    return recharges.filter(all_not_null("subscriber_id") & before("ts", as_of))


def aggregate_daily_topups(recharges: DataFrame) -> DataFrame:
    """Count and sum top-ups per subscriber and day. ``amount`` is null if all amounts are null."""
    return (
        deduplicate_recharges(recharges)
        .groupBy("subscriber_id", to_utc_date("ts").alias("dt"))
        .agg(F.count("*").alias("topups"), F.sum("amount").alias("amount"))
    )


def summarize_topups(
    recharges: DataFrame, as_of: date, lookback_days: Sequence[int]
) -> DataFrame:
    """Summarize each subscriber's top-ups before ``as_of``.

    Returns the count and amount for each lookback window, and the last top-up date.
    """
    in_window = {days: in_lookback_window("ts", as_of, days) for days in lookback_days}
    return (
        deduplicate_recharges(filter_recharges_before(recharges, as_of))
        .groupBy("subscriber_id")
        .agg(
            *(
                F.count_if(in_window[days]).alias(f"topups_{days}d")
                for days in lookback_days
            ),
            *(
                money_sum("amount", in_window[days]).alias(f"amount_{days}d")
                for days in lookback_days
            ),
            to_utc_date(F.max("ts")).alias("last_topup_dt"),
        )
        .withColumn("days_since", F.datediff(as_date(as_of), "last_topup_dt"))
    )


def find_subscribers_without_recharge(
    base: DataFrame, recharges: DataFrame, as_of: date, days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return the subscribers without a recharge in the ``days`` before ``as_of``.

    Adds ``last_topup_dt``, which is null for subscribers who never recharged.
    """
    last_topups = (
        filter_recharges_before(recharges, as_of)
        .groupBy("subscriber_id")
        .agg(to_utc_date(F.max("ts")).alias("last_topup_dt"))
    )
    is_inactive = F.col("last_topup_dt") < as_of - timedelta(days=days)
    return base.join(last_topups, "subscriber_id", "left").filter(
        F.isnull("last_topup_dt") | is_inactive
    )


def prepare_recharges_for_landing(
    recharges: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Deduplicate recharges, add the booking date ``dt`` (null if invalid) and flag late rows."""
    derived_cols = {"dt": parse_date_key("day_key"), "late": is_late_arrival(lateness)}
    return recharges.distinct().withColumns(derived_cols)
