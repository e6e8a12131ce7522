"""Acquisition, churn and reactivation reports based on line presence in consecutive snapshots.

Each line is first deduplicated to one entry per snapshot date, so window and array sizes are
bounded by the number of dates, regardless of the line's row count in the lake.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null, sum_if
from subscriber_mart.functions.days import as_date
from subscriber_mart.operators.joins import broadcast_if_small
from subscriber_mart.operators.snapshots import (
    LINE_KEY,
    get_base_as_of,
    aggregate_presence_days,
    find_churn_events,
    explode_presence_days,
    build_snapshot_calendar,
    stage,
)
from subscriber_mart.settings import RUN_DATE
from subscriber_mart.sources.lake import Lake


def snapshot_fallback(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE - timedelta(weeks=1)
) -> DataFrame:
    """Return each market's latest subscriber base as of the run date, with its staleness in days."""
    base = get_base_as_of(Lake(spark, lake_dir).read("subscriber_snapshots"), run_date)
    stale_days = F.datediff(as_date(run_date), "data_dt").alias("stale_days")
    return base.select(
        *LINE_KEY, "data_dt", stale_days, "account_id", "plan_id", "status", "balance"
    )


def detect_churn(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each market's churn events with the line's last known plan and balance."""
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    next_seen = F.lead("dt").over(Window.partitionBy(*LINE_KEY).orderBy("dt"))
    presence = stage(snapshots).withColumn("next_seen", next_seen)
    churn_events = find_churn_events(presence, build_snapshot_calendar(snapshots))
    return churn_events.select(
        *LINE_KEY, "churn_dt", "last_seen_dt", "plan_id", "balance"
    )


def churn_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Classify each churn event as returned, moved or lost from the subscriber's next appearance."""
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    presence = aggregate_presence_days(snapshots)
    churn_events = find_churn_events(
        explode_presence_days(presence), build_snapshot_calendar(snapshots)
    )

    next_seen_date = F.array_min(F.filter("days", lambda day: day >= F.col("churn_dt")))
    is_migration = (F.col("next_market") != F.col("market")).alias("is_move")
    appearance = F.when(
        all_not_null("next_dt"), F.struct("next_dt", is_migration, "next_market")
    )
    next_appearances = (
        churn_events.join(
            presence.withColumnRenamed("market", "next_market"), "subscriber_id"
        )
        .withColumn("next_dt", next_seen_date)
        .groupBy(*LINE_KEY, "churn_dt")
        .agg(F.min(appearance).alias("next"))
    )
    outcome = (
        F.when(F.isnull("next"), "LOST")
        .when(F.col("next.is_move"), "MOVED")
        .otherwise("RETURNED")
    )
    return next_appearances.select(
        *LINE_KEY,
        "churn_dt",
        outcome.alias("outcome"),
        "next.next_market",
        "next.next_dt",
        F.datediff("next.next_dt", "churn_dt").alias("days_away"),
    )


def base_movement(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return opening, new, reactivated, churned and closing line counts per market and snapshot."""
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    line_counts = (
        explode_presence_days(aggregate_presence_days(snapshots))
        .groupBy("market", "dt", "last_seen")
        .count()
    )

    period_keys = ["market", "dt", "previous_dt"]
    retained = F.col("closing") - F.col("joined") - F.col("returned")
    return (
        build_snapshot_calendar(snapshots)
        .join(line_counts, ["market", "dt"], "left")
        .groupBy(*period_keys)
        .agg(
            sum_if("count", F.isnull("last_seen")).alias("joined"),
            sum_if("count", F.col("last_seen") < F.col("previous_dt")).alias(
                "returned"
            ),
            zero_if_null(F.sum("count")).alias("closing"),
        )
        .withColumn(
            "opening", F.lag("closing").over(Window.partitionBy("market").orderBy("dt"))
        )
        .withColumn("churned", F.col("opening") - retained)
        .filter(all_not_null("previous_dt"))
        .select(*period_keys, "opening", "joined", "returned", "churned", "closing")
        .withColumn("churn_rate", F.try_divide("churned", "opening"))
    )


def cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute monthly cohort retention at each month's last snapshot, from the cohort month onward."""
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    by_month = snapshots.groupBy("market", F.trunc("dt", "month").alias("report_month"))
    closing_dates = broadcast_if_small(by_month.agg(F.max("dt").alias("dt")))

    cohort_keys = ["market", "cohort_month"]
    daily_counts = (
        aggregate_presence_days(snapshots)
        .withColumn("cohort_month", F.trunc(F.get("days", 0), "month"))
        .select(*cohort_keys, F.posexplode("days").alias("position", "dt"))
        .groupBy(*cohort_keys, "dt")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("position") == 0).alias("joiners"),
        )
    )
    cohorts = daily_counts.groupBy(*cohort_keys).agg(
        F.sum("joiners").alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("dt", "lines"))).alias(
            "lines_by_day"
        ),
    )
    retained = zero_if_null(F.try_element_at("lines_by_day", "dt"))
    return (
        cohorts.join(closing_dates, "market")
        .filter(F.col("report_month") >= F.col("cohort_month"))
        .select(*cohort_keys, "report_month", "cohort_size", retained.alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )
