"""Prepaid network events: top-ups, low balances and adjustments."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, money_sum
from subscriber_mart.functions.days import (
    in_lookback_window,
    to_micros,
    micros_between,
    time_bucket,
    to_utc_date,
    truncate_to_utc_hour,
)
from subscriber_mart.settings import ADJUSTMENT, LOW_BALANCE


def is_late_arrival(lateness: timedelta) -> Column:
    """True for rows that arrived in the lake more than ``lateness`` after their event time."""
    return micros_between("ts", "arrived_at") > to_micros(lateness)


def with_event_day(events: DataFrame) -> DataFrame:
    return events.withColumn("dt", to_utc_date("ts"))


def count_recent_events(events: DataFrame, as_of: date, days: int) -> DataFrame:
    """Count low-balance events and adjustments per subscriber in the ``days`` before ``as_of``."""
    kind = F.col("kind")
    event_filter = kind.isin(LOW_BALANCE, ADJUSTMENT) & in_lookback_window(
        "ts", as_of, days
    )
    return (
        events.filter(event_filter & all_not_null("subscriber_id"))
        .select("event_id", "subscriber_id", "kind")
        .distinct()
        .groupBy("subscriber_id")
        .agg(
            F.count_if(kind == LOW_BALANCE).alias(f"low_balance_{days}d"),
            F.count_if(kind == ADJUSTMENT).alias(f"adjustments_{days}d"),
        )
    )


def update_hourly_totals(
    totals: DataFrame, events: DataFrame, lateness: timedelta
) -> DataFrame:
    """Add new events to the running totals by event-time hour and kind."""
    increments = events.select(
        truncate_to_utc_hour("ts").alias("hour_start"),
        "kind",
        F.lit(1).alias("event_count"),
        F.col("amount").alias("total_amount"),
        is_late_arrival(lateness).cast("int").alias("late_events"),
    )
    return (
        totals.unionByName(increments)
        .groupBy("hour_start", "kind")
        .agg(
            F.sum("event_count").alias("event_count"),
            money_sum("total_amount").alias("total_amount"),
            F.sum("late_events").alias("late_events"),
        )
    )


def merge_into_episodes(
    episodes: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Sessionize new events, which may arrive out of order, into the existing episodes.

    Consecutive events in an episode are at most ``gap`` apart, so a new event may start an episode,
    extend one or merge two.
    """
    event_intervals = events.select(
        "subscriber_id",
        F.col("ts").alias("started_at"),
        F.col("ts").alias("ended_at"),
        F.lit(1).alias("event_count"),
        F.col("amount").alias("lowest_amount"),
    )
    intervals = episodes.select(*event_intervals.columns).union(event_intervals)
    # Intervals starting in the same gap-sized time bucket always share an episode. Pre-aggregating
    # them limits the window's input to a few rows per day, even for the busiest line.
    intervals = _merge_episodes(intervals, time_bucket("started_at", gap))

    window = Window.partitionBy("subscriber_id").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = micros_between(prev_max_end, "started_at") > to_micros(gap)
    numbered = intervals.withColumn("opens", is_new_episode).withColumn(
        "episode", F.count_if("opens").over(window)
    )
    return _merge_episodes(numbered, F.col("episode"))


def _merge_episodes(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.groupBy("subscriber_id", group_key.alias("group"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.min("lowest_amount").alias("lowest_amount"),
        )
        .drop("group")
    )
