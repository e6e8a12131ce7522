"""Account and household rollups of subscriber lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, money_sum
from subscriber_mart.operators.households import assign_households
from subscriber_mart.operators.joins import broadcast_if_small
from subscriber_mart.operators.rate_plans import get_effective_plans
from subscriber_mart.operators.snapshots import get_base_as_of, filter_market
from subscriber_mart.settings import FIXED, MARKETS, POSTPAID, RUN_DATE
from subscriber_mart.sources.lake import Lake


def account_convergence(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate lines and fees per account, flagging accounts with both fixed and postpaid lines."""
    lake = Lake(spark, lake_dir)
    base = get_base_as_of(
        filter_market(lake.read("subscriber_snapshots"), *MARKETS), run_date
    )
    fees = get_effective_plans(lake.read("rate_plans"), run_date).select(
        "plan_id", "fee"
    )
    line_counts = {market: F.count_if(F.col("market") == market) for market in MARKETS}
    return (
        base.filter(all_not_null("account_id"))
        .join(broadcast_if_small(fees), "plan_id", "left")
        .groupBy("account_id")
        .agg(
            *(
                line_counts[market].alias(f"{market.lower()}_lines")
                for market in MARKETS
            ),
            F.count_if(F.col("status") == "ACTIVE").alias("active_lines"),
            ((line_counts[FIXED] > 0) & (line_counts[POSTPAID] > 0)).alias(
                "is_convergent"
            ),
            money_sum("balance", F.col("market").isin(FIXED, POSTPAID)).alias(
                "billed_balance"
            ),
            money_sum("fee").alias("monthly_fees"),
        )
    )


def household_links(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Assign lines to households: connected components over shared accounts and contacts."""
    return assign_households(
        get_base_as_of(Lake(spark, lake_dir).read("subscriber_snapshots"), run_date)
    )
