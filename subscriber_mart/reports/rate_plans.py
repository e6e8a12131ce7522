"""Reports on rate plans, their fees and their subscribers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, money_sum, sum_if
from subscriber_mart.operators.history import build_validity_ranges
from subscriber_mart.operators.rate_plans import (
    attach_plan_as_of,
    plan_changes,
    build_plan_periods,
    build_plan_table,
    get_effective_plans,
)
from subscriber_mart.operators.snapshots import get_base_as_of, filter_market, stage
from subscriber_mart.settings import POSTPAID, RUN_DATE
from subscriber_mart.sources.lake import Lake


def plan_dimension(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each plan's effective version and subscriber count, even if unused or uncatalogued."""
    lake = Lake(spark, lake_dir)
    base = get_base_as_of(lake.read("subscriber_snapshots"), run_date)
    return build_plan_table(
        base, get_effective_plans(lake.read("rate_plans"), run_date)
    )


def rate_plan_changes(
    spark: SparkSession, lake_dir: str, market: str = POSTPAID
) -> DataFrame:
    """Return every plan change in a market with its fee difference and direction."""
    lake = Lake(spark, lake_dir)
    staged = stage(filter_market(lake.read("subscriber_snapshots"), market))
    plan_ranges = build_validity_ranges(
        staged.filter(all_not_null("plan_id")), ["plan_id"]
    )
    return plan_changes(plan_ranges, lake.read("rate_plans"))


def plan_fee_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Roll up each snapshot's active lines and point-in-time fees by plan family and in total."""
    lake = Lake(spark, lake_dir)
    lines_by_plan = (
        stage(lake.read("subscriber_snapshots"))
        .filter(F.col("status") == "ACTIVE")
        .groupBy("market", "dt", "plan_id")
        .agg(F.count("*").alias("lines"))
    )
    lines_with_fees = attach_plan_as_of(
        lines_by_plan, build_plan_periods(lake.read("rate_plans")), "plan_id", "dt"
    ).select("market", "dt", "lines", "plan.family", "plan.fee")
    snapshot_keys = ["market", "dt"]
    family_keys = ["market", "dt", "family"]
    return (
        lines_with_fees.groupingSets([family_keys, snapshot_keys], *family_keys)
        .agg(
            (F.grouping("family") == 1).alias("is_total"),
            F.sum("lines").alias("active_lines"),
            sum_if("lines", F.isnull("fee")).alias("unpriced_lines"),
            money_sum(F.col("fee") * F.col("lines")).alias("monthly_fees"),
        )
        .select(
            *snapshot_keys,
            "is_total",
            "family",
            "active_lines",
            "unpriced_lines",
            "monthly_fees"
        )
    )
