"""The versioned plan catalogue and subscriber plan changes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null
from subscriber_mart.operators.joins import broadcast_if_small
from subscriber_mart.operators.rows import get_latest_per_key
from subscriber_mart.operators.snapshots import LINE_KEY


def get_effective_plans(versions: DataFrame, as_of: date) -> DataFrame:
    """Return each plan's version effective on ``as_of``, excluding plans that start later."""
    started_versions = versions.filter(F.col("valid_from") <= as_of)
    return get_latest_per_key(
        started_versions, ["plan_id"], ["valid_from", "version_id"]
    )


def build_plan_periods(versions: DataFrame) -> DataFrame:
    """Return each version that takes effect, with its ``[valid_from, valid_to)`` interval."""
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("plan_id").orderBy("valid_from")
    )
    effective_versions = get_latest_per_key(
        versions, ["plan_id", "valid_from"], ["version_id"]
    )
    return broadcast_if_small(
        effective_versions.withColumn("valid_to", next_valid_from)
    )


def attach_plan_as_of(
    df: DataFrame,
    periods: DataFrame,
    plan_id_col: str,
    date_col: str,
    output_col: str = "plan",
) -> DataFrame:
    """Add the plan version effective on each row's ``date_col`` as a struct, or null if none."""
    plan = F.col(output_col)
    join_condition = (
        (F.col(plan_id_col) == plan["plan_id"])
        & (F.col(date_col) >= plan["valid_from"])
        & (plan["valid_to"].isNull() | (F.col(date_col) < plan["valid_to"]))
    )
    return df.join(
        periods.select(F.struct("*").alias(output_col)), join_condition, "left"
    )


def build_plan_table(base: DataFrame, plans: DataFrame) -> DataFrame:
    """Return every plan that is effective or in use, with its subscriber count."""
    subscriber_counts = (
        base.filter(all_not_null("plan_id"))
        .groupBy("plan_id")
        .agg(F.count_distinct("subscriber_id").alias("subscribers"))
    )
    return plans.join(subscriber_counts, "plan_id", "full").select(
        "plan_id",
        all_not_null("version_id").alias("in_catalogue"),
        "version_id",
        "valid_from",
        "plan_name",
        "family",
        "fee",
        zero_if_null("subscribers").alias("subscribers"),
    )


def plan_changes(plan_ranges: DataFrame, versions: DataFrame) -> DataFrame:
    """Return changes between consecutive plan ranges, comparing fees as of the change date."""
    previous_plan = F.lag("plan_id").over(
        Window.partitionBy(*LINE_KEY).orderBy("valid_from")
    )
    changes = plan_ranges.select(
        "subscriber_id",
        F.col("valid_from").alias("change_dt"),
        previous_plan.alias("old_plan_id"),
        F.col("plan_id").alias("new_plan_id"),
    ).filter(all_not_null("old_plan_id"))

    periods = build_plan_periods(versions)
    with_plans = attach_plan_as_of(
        changes, periods, "old_plan_id", "change_dt", "old_plan"
    )
    with_plans = attach_plan_as_of(
        with_plans, periods, "new_plan_id", "change_dt", "new_plan"
    )
    fee_difference = F.col("new_plan.fee") - F.col("old_plan.fee")
    direction = (
        F.when(fee_difference > 0, "UPGRADE")
        .when(fee_difference < 0, "DOWNGRADE")
        .when(fee_difference == 0, "LATERAL")
        .otherwise("UNKNOWN")
    )
    return with_plans.select(
        *changes.columns,
        fee_difference.alias("fee_difference"),
        direction.alias("direction")
    )
