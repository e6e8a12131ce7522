"""Incremental replication from the lake. Each load is appended atomically."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import money_sum
from subscriber_mart.functions.days import (
    before,
    in_lookback_window,
    parse_date_key,
    to_utc_date,
)
from subscriber_mart.operators.events import with_event_day
from subscriber_mart.operators.freshness import (
    join_watermarks,
    rows_after_watermark,
    compute_watermark,
    with_replication_lag,
)
from subscriber_mart.operators.joins import join_null_safe
from subscriber_mart.operators.recharges import prepare_recharges_for_landing
from subscriber_mart.operators.rows import (
    union_with_added_flag,
    create_empty_df,
    filter_new_rows,
)
from subscriber_mart.session import run_concurrently
from subscriber_mart.settings import RUN_DATE
from subscriber_mart.sinks.compaction import TARGET_BYTES, compact
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake


def recharge_catch_up(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load recharges from the lake that are dated after the landing table's watermark.

    Dates up to the watermark are not reprocessed; ``late_recharges`` reports the rows this misses.
    Returns the loaded rows, with the replication lag in days before the load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing_table = warehouse.landed_recharges
    recharges = Lake(spark, lake_dir).read("recharges")
    booking_date = parse_date_key("day_key")

    watermarks = join_watermarks(
        compute_watermark(recharges.select("day_key").distinct(), booking_date),
        compute_watermark(landing_table.read(), "dt"),
    )
    [lag] = with_replication_lag(watermarks).collect()

    def load_missing_days() -> DataFrame:
        if lag.caught_up:
            return create_empty_df(spark, landing_table.schema)
        return landing_table.append(
            prepare_recharges_for_landing(
                rows_after_watermark(recharges, "day_key", lag.tgt)
            )
        )

    loaded_recharges, _ = run_concurrently(
        spark,
        load_missing_days,
        lambda: warehouse.undated_recharges.replace(
            recharges.filter(booking_date.isNull())
        ),
    )
    days_behind = F.lit(lag.days_behind).cast("int").alias("days_behind")
    return loaded_recharges.select(
        "recharge_id", "subscriber_id", "dt", "ts", "amount", days_behind
    )


def compact_landing(
    spark: SparkSession, warehouse_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact small files in each recharge landing partition and verify that no rows are lost.

    Partitions that are already compact are skipped. Returns each date's control totals, with file
    counts and checksums before and after. ``loads`` counts the distinct arrival dates of its rows.
    """
    landing_table = Warehouse(spark, warehouse_dir).landed_recharges
    compaction_stats = compact(landing_table, target_bytes)
    by_date = landing_table.read().groupBy("dt")
    control_totals = by_date.agg(
        F.count_distinct(to_utc_date("arrived_at")).alias("loads"),
        F.count("*").alias("row_count"),
        money_sum("amount").alias("total_amount"),
    )
    stat_columns = ("files_before", "files_after", "checksum_before", "checksum_after")
    return join_null_safe(control_totals, compaction_stats, "dt").select(
        *control_totals.columns, *stat_columns
    )


def copy_events(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    lookback_days: int = 7,
) -> DataFrame:
    """Copy new prepaid events into the mart, using a lookback window to catch late arrivals.

    The initial load also backfills all earlier dates, because profiles need a longer lookback.
    Returns all of the mart's events, with ``added`` true for the new ones.
    """
    target_table = Warehouse(spark, warehouse_dir).events
    source_events = Lake(spark, lake_dir).read("account_events")
    is_recent = in_lookback_window("ts", run_date, lookback_days)
    incoming_events = source_events.filter(
        is_recent if target_table.exists() else before("ts", run_date)
    ).distinct()

    existing_events = target_table.read()
    # Duplicate events share a timestamp, so only target dates in the window need to be checked.
    existing_in_window = existing_events.filter(
        F.col("dt") >= run_date - timedelta(days=lookback_days)
    )
    new_events = target_table.append(
        with_event_day(
            filter_new_rows(incoming_events, existing_in_window, ["event_id"])
        )
    )
    return union_with_added_flag(existing_events, new_events).drop("arrived_at", "dt")
