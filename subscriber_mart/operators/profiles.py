"""Subscriber views and profiles: a base enriched with features, one row per subscriber."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import as_money, all_not_null, zero_if_null
from subscriber_mart.operators.events import count_recent_events
from subscriber_mart.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_left_join,
)
from subscriber_mart.operators.recharges import summarize_topups


def build_subscriber_view(
    base: DataFrame, *features: DataFrame, key: str = "subscriber_id"
) -> DataFrame:
    """Left-join tables with one row per ``key`` to the base. Non-key column names must be unique."""
    for feature in features:
        existing_cols = {name.lower() for name in base.columns if name != key}
        duplicate_cols = [
            name for name in feature.columns if name.lower() in existing_cols
        ]
        if duplicate_cols:
            raise ValueError(f"The view already has the columns {duplicate_cols}")
        base = base.join(feature, key, "left")
    return base


def attach_postpaid(fixed: DataFrame, postpaid: DataFrame) -> DataFrame:
    """Add the count and total balance of the postpaid lines on each fixed line's account."""
    account_totals = (
        postpaid.filter(all_not_null("account_id"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("postpaid_lines"),
            F.sum("balance").alias("postpaid_balance"),
        )
    )
    hot_keys = find_hot_keys(fixed, "account_id")  # Corporate accounts skew the join.
    return salted_left_join(fixed, account_totals, "account_id", hot_keys).withColumns(
        {
            "postpaid_lines": zero_if_null("postpaid_lines"),
            "postpaid_balance": as_money("postpaid_balance"),
            "is_convergent": all_not_null("postpaid_lines"),
        }
    )


def attach_responses(base: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each subscriber's response summary, defaulting the response count to 0."""
    return build_subscriber_view(base, summaries).withColumn(
        "response_count", zero_if_null("response_count")
    )


def build_prepaid_profile(
    base: DataFrame,
    recharges: DataFrame,
    events: DataFrame,
    plans: DataFrame,
    as_of: date,
) -> DataFrame:
    """Add the effective plan, plus top-up and event metrics for the 28 days before ``as_of``."""
    topups = summarize_topups(recharges, as_of, [28]).drop("days_since")
    with_activity = build_subscriber_view(
        base, topups, count_recent_events(events, as_of, 28)
    )
    plan_details = broadcast_if_small(plans.select("plan_id", "plan_name", "fee"))
    profile = build_subscriber_view(with_activity, plan_details, key="plan_id")
    counts = {
        name: zero_if_null(name)
        for name in ("topups_28d", "low_balance_28d", "adjustments_28d")
    }
    return profile.withColumns(
        {
            **counts,
            "amount_28d": as_money("amount_28d"),
            "no_recharge": counts["topups_28d"] == 0,
        }
    )


def build_postpaid_profile(base: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the effective plan. Keep and flag subscribers whose plan is not in the catalogue."""
    plan_details = plans.select("plan_id", "version_id", "plan_name", "family", "fee")
    return (
        build_subscriber_view(base, broadcast_if_small(plan_details), key="plan_id")
        .withColumn("unknown_plan", F.isnull("version_id"))
        .drop("version_id")
    )
