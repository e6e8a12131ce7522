"""Streaming jobs for recharges and network events, which can arrive duplicated and weeks late.

Each job first deduplicates its rows into a landing table. A derived table uses the last load it
processed as its write number and reads only later loads, so a failure between the two steps
neither loses nor double-counts a load.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import to_micros, to_utc_date
from subscriber_mart.operators.events import (
    merge_into_episodes,
    update_hourly_totals,
    is_late_arrival,
    with_event_day,
)
from subscriber_mart.operators.recharges import prepare_recharges_for_landing
from subscriber_mart.session import run_concurrently
from subscriber_mart.settings import ALLOWED_LATENESS, LOW_BALANCE
from subscriber_mart.sinks.tables import AppendTable, VersionedTable
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake
from subscriber_mart.streaming.batches import run_available_now, append_new_rows

EPISODE_GAP = timedelta(hours=6)


def stream_recharges(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Replicate each recharge into the landing table exactly once.

    Recharges that exceed the allowed lateness are still written to their own date partition, and
    are flagged ``late`` for consumers that have already finalized that date.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def append_recharges(recharges: DataFrame, _batch_id: int) -> None:
        append_new_rows(
            prepare_recharges_for_landing(recharges),
            warehouse.landed_recharges,
            "recharge_id",
        )

    stream = Lake(spark, lake_dir).stream("recharges", files_per_batch)
    run_available_now(stream, warehouse, "recharges", append_recharges)
    landed = warehouse.landed_recharges.read()
    return landed.select("recharge_id", "subscriber_id", "dt", "ts", "amount", "late")


def stream_event_totals(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly event counts and amounts by kind, updating past hours for late events."""
    job = "event_totals"
    warehouse = Warehouse(spark, warehouse_dir)
    landing = warehouse.landed_events
    totals = warehouse.event_totals

    def aggregate_events(events: DataFrame, batch_id: int) -> None:
        _append_or_quarantine(
            events, all_not_null("ts"), landing, warehouse, job, batch_id
        )
        if landing.last_write() > totals.last_write():
            new_events = landing.read_loads(after_write=totals.last_write())
            updated = update_hourly_totals(totals.read(), new_events, ALLOWED_LATENESS)
            totals.replace(updated, number=landing.last_write())

    stream = Lake(spark, lake_dir).stream("account_events", files_per_batch)
    run_available_now(stream, warehouse, job, aggregate_events)
    return totals.read()


def stream_low_balance_episodes(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize low-balance events into episodes, so that a campaign triggers once per episode.

    An episode is written as soon as its first event arrives and may be extended later. Events that
    exceed the allowed lateness are quarantined, as it is too late to act on them.
    """
    job = "low_balance_episodes"
    warehouse = Warehouse(spark, warehouse_dir)
    landing = warehouse.landed_low_balances
    episodes = warehouse.low_balance_episodes

    def merge_events(events: DataFrame, batch_id: int) -> None:
        is_on_time = ~is_late_arrival(ALLOWED_LATENESS)
        _append_or_quarantine(events, is_on_time, landing, warehouse, job, batch_id)
        if landing.last_write() > episodes.last_write():
            _merge_episodes(episodes, landing)

    stream = Lake(spark, lake_dir).stream("account_events", files_per_batch)
    low_balance_events = stream.filter(
        (F.col("kind") == LOW_BALANCE) & all_not_null("subscriber_id", "ts")
    )
    run_available_now(low_balance_events, warehouse, job, merge_events)
    return episodes.read().drop("end_dt")


def _append_or_quarantine(
    events: DataFrame,
    is_valid: Column,
    landing: AppendTable,
    warehouse: Warehouse,
    job: str,
    batch_id: int,
) -> None:
    valid_df = with_event_day(events.filter(is_valid).distinct())
    invalid_df = events.filter(~is_valid)
    run_concurrently(
        warehouse.spark,
        lambda: append_new_rows(valid_df, landing, "event_id"),
        lambda: warehouse.set_aside_events.replace_partition(
            invalid_df, job=job, load=batch_id
        ),
    )


def _merge_episodes(episodes: VersionedTable, landing: AppendTable) -> None:
    """Merge new loads into the episodes table, rewriting only the partitions they can affect."""
    events = landing.read_loads(after_write=episodes.last_write())
    earliest_end = F.timestamp_micros(
        F.min(F.unix_micros("ts")) - to_micros(EPISODE_GAP)
    )
    min_end_date = events.agg(to_utc_date(earliest_end)).scalar()
    affected_episodes = episodes.read().filter(F.col("end_dt") >= min_end_date)
    merged = merge_into_episodes(affected_episodes, events, EPISODE_GAP)
    merged = merged.withColumn("end_dt", to_utc_date("ended_at"))
    episodes.rewrite(affected_episodes, merged, number=landing.last_write())
