"""Reports on prepaid recharge activity.

Recharges are aggregated to one row per subscriber and day before any window function, so a hot key,
such as a dealer's line with a third of all recharges, does not skew the window partitions.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import (
    MONEY_TOTAL_TYPE,
    as_money,
    all_not_null,
    money_sum,
    zero_if_null,
)
from subscriber_mart.functions.days import (
    as_date,
    in_lookback_window,
    to_micros,
    micros_between,
    to_utc_date,
)
from subscriber_mart.functions.sketches import distinct_sketch, estimate_distinct_count
from subscriber_mart.operators.joins import as_of_join
from subscriber_mart.operators.ranking import rank_by_value
from subscriber_mart.operators.recharges import (
    aggregate_daily_topups,
    filter_recharges_before,
    summarize_topups,
)
from subscriber_mart.operators.snapshots import filter_market, get_daily_presence, stage
from subscriber_mart.session import materialize
from subscriber_mart.settings import INACTIVITY_DAYS, LOW_BALANCE, PREPAID, RUN_DATE
from subscriber_mart.sources.lake import Lake


def topup_summary(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each subscriber's 7, 28 and 90-day top-up totals and days since the last top-up."""
    return summarize_topups(
        Lake(spark, lake_dir).read("recharges"), run_date, [7, 28, 90]
    )


def rolling_topups(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute rolling 28-day top-up metrics and an inactivity flag as of each prepaid snapshot."""
    lake = Lake(spark, lake_dir)
    lines = get_daily_presence(
        filter_market(lake.read("subscriber_snapshots"), PREPAID)
    )
    topups = aggregate_daily_topups(
        lake.read("recharges").filter(all_not_null("subscriber_id"))
    )
    timeline = lines.drop("market").unionByName(topups, allowMissingColumns=True)

    subscriber_window = Window.partitionBy("subscriber_id").orderBy("day")
    history_window = subscriber_window.rangeBetween(Window.unboundedPreceding, -1)
    before_28d_window = subscriber_window.rangeBetween(Window.unboundedPreceding, -29)

    def rolling_sum_28d(measure: str) -> Column:
        # Spark recomputes a sliding frame for every row but updates running totals incrementally.
        return F.sum(measure).over(history_window) - zero_if_null(
            F.sum(measure).over(before_28d_window)
        )

    last_topup_day = F.max(F.when(all_not_null("topups"), F.col("day"))).over(
        history_window
    )
    return (
        timeline.withColumn("day", F.unix_date("dt"))
        .withColumns(
            {
                "topups_28d": zero_if_null(rolling_sum_28d("topups")),
                "amount_28d": as_money(rolling_sum_28d("amount")),
                "days_since": F.col("day") - last_topup_day,
            }
        )
        .filter(F.isnull("topups"))
        .withColumn("no_recharge", F.col("topups_28d") == 0)
        .select(
            "subscriber_id",
            "dt",
            "topups_28d",
            "amount_28d",
            "no_recharge",
            "days_since",
        )
    )


def recharges_by_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate monthly recharge revenue by subscriber plan and status as of the recharge date."""
    lake = Lake(spark, lake_dir)
    states = stage(filter_market(lake.read("subscriber_snapshots"), PREPAID)).select(
        "subscriber_id", "dt", F.struct("plan_id", "status").alias("state")
    )
    return (
        as_of_join(
            aggregate_daily_topups(lake.read("recharges")),
            states,
            ["subscriber_id"],
            "dt",
            "dt",
        )
        .groupBy(
            F.trunc("dt", "month").alias("recharge_month"),
            all_not_null("state").alias("matched"),
            F.col("state.plan_id").alias("plan_id"),
            F.col("state.status").alias("status"),
        )
        .agg(
            F.sum("topups").alias("topups"),
            F.count_distinct("subscriber_id").alias("subscribers"),
            money_sum("amount").alias("total_amount"),
        )
    )


def recharge_lapses(
    spark: SparkSession,
    lake_dir: str,
    run_date: date = RUN_DATE,
    days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Find gaps of at least ``days`` without a recharge, with the amount paid on reactivation."""
    topups = aggregate_daily_topups(
        filter_recharges_before(Lake(spark, lake_dir).read("recharges"), run_date)
    )
    subscriber_window = Window.partitionBy("subscriber_id").orderBy("dt")
    next_topup_date = F.lead("dt").over(subscriber_window)
    gaps = topups.select(
        "subscriber_id",
        F.col("dt").alias("last_topup_dt"),
        next_topup_date.alias("return_dt"),
        (F.datediff(F.coalesce(next_topup_date, as_date(run_date)), "dt") - 1).alias(
            "idle_days"
        ),
        F.lead("amount")
        .over(subscriber_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("return_amount"),
    )
    return gaps.filter(F.col("idle_days") >= days)


def recharge_value_deciles(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank subscribers by 90-day value, with exact deciles and cumulative revenue share."""
    recent = (
        Lake(spark, lake_dir)
        .read("recharges")
        .filter(in_lookback_window("ts", run_date, 90))
    )
    totals = summarize_topups(recent, run_date, [90]).select(
        "subscriber_id", "amount_90d"
    )
    ranked = rank_by_value(
        materialize(totals.filter(F.col("amount_90d") > 0)), "amount_90d"
    )
    decile = F.expr("1 + 10 * (value_rank - 1) DIV population").cast("int")
    return ranked.select(
        *totals.columns, "value_rank", decile.alias("decile"), "cumulative_share"
    )


def low_balance_conversion(
    spark: SparkSession, lake_dir: str, hours: int = 24
) -> DataFrame:
    """Match each low-balance event to the next recharge within ``hours``, if any."""
    lake = Lake(spark, lake_dir)
    events = lake.read("account_events").filter(
        (F.col("kind") == LOW_BALANCE) & all_not_null("subscriber_id", "ts")
    )
    distinct_events = events.select(
        "event_id", "subscriber_id", F.col("ts").alias("event_at")
    ).distinct()

    # Recharges have a longer retention period than events, so skip those before the first event.
    [(min_event_micros,)] = events.agg(F.unix_micros(F.min("ts"))).collect()
    first_recharge_per_ts = F.struct(
        F.min("recharge_id").alias("recharge_id"),
        F.col("ts").alias("recharged_at"),
        F.min_by("amount", "recharge_id").alias("amount"),
    )
    recharges = (
        lake.read("recharges")
        .filter(F.col("ts") >= F.timestamp_micros(F.lit(min_event_micros).cast("long")))
        .groupBy("subscriber_id", "ts")
        .agg(first_recharge_per_ts.alias("next"))
    )
    joined = as_of_join(
        distinct_events,
        recharges,
        ["subscriber_id"],
        "event_at",
        "ts",
        forward=True,
        strict=True,
    )

    delay_micros = micros_between("event_at", "next.recharged_at")
    is_converted = all_not_null("next") & (
        delay_micros <= to_micros(timedelta(hours=hours))
    )
    recharge_columns = (
        F.when(is_converted, F.col("next")[name]).alias(name)
        for name in ("recharge_id", "recharged_at", "amount")
    )
    return joined.select(
        *distinct_events.columns, is_converted.alias("converted"), *recharge_columns
    )


def approx_active_rechargers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate, for each date, the distinct subscribers who recharged in the last 1, 7 and 28 days.

    Recharges are scanned once to build daily sketches, which are then merged per lookback period.
    """
    lookback_days = (1, 7, 28)
    recharges = (
        Lake(spark, lake_dir).read("recharges").filter(all_not_null("subscriber_id"))
    )
    daily_sketches = recharges.groupBy(to_utc_date("ts").alias("day")).agg(
        distinct_sketch("subscriber_id").alias("sketch")
    )
    active_counts = (
        estimate_distinct_count(F.when(F.col("age") < days, F.col("sketch"))).alias(
            f"active_{days}d"
        )
        for days in lookback_days
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(lookback_days) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("dt"))
        .agg(*active_counts, F.bool_or(F.col("age") == 0).alias("has_recharges"))
        .filter("has_recharges")
        .drop("has_recharges")
    )
