"""Verified backups and archives. Rows are stored unchanged, including duplicates."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import money_sum
from subscriber_mart.functions.days import as_date, before, in_lookback_window
from subscriber_mart.operators.events import with_event_day
from subscriber_mart.operators.snapshots import filter_market, with_retention_flag
from subscriber_mart.plans.run import Run
from subscriber_mart.session import cached, run_concurrently
from subscriber_mart.settings import EVENT_KINDS, KEEP_DAYS, POSTPAID, PREPAID, RUN_DATE
from subscriber_mart.sinks.archives import archive_lines
from subscriber_mart.sinks.backups import (
    BackupPair,
    backup_table,
    inspect_backup,
    verify_backups,
)
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.depot import DELIVERY_KEY, open_depot
from subscriber_mart.sources.lake import Lake


def prepaid_backups(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Back up the prepaid snapshot, its rate plans and yesterday's events, and verify each backup.

    Returns the row counts and checksums of the sources and their backups.
    """
    return back_up_prepaid(Run.on(spark, lake_dir, warehouse_dir, run_date))


def back_up_prepaid(run: Run) -> DataFrame:
    previous_day_events = run.lake.read("account_events").filter(
        in_lookback_window("ts", run.day, 1)
    )

    def back_up_events(kind: str) -> BackupPair:
        events = previous_day_events.filter(F.col("kind") == kind)
        return backup_table(
            kind.lower(), events, run.warehouse.event_backups, run.day, kind=kind
        )

    with cached(previous_day_events):
        backups = run_concurrently(
            run.spark,
            lambda: _back_up_snapshot(run, PREPAID),
            lambda: _back_up_plans(run, PREPAID),
            *(partial(back_up_events, kind) for kind in EVENT_KINDS),
        )
        return verify_backups(backups).withColumnRenamed("data_dt", "backup_dt")


def postpaid_backups(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Back up the postpaid snapshot and plans, archive recent and month-end snapshots, and verify.

    Returns the row counts and checksums of the sources and their backups, by dataset and day.
    """
    return back_up_postpaid(Run.on(spark, lake_dir, warehouse_dir, run_date), keep_days)


def back_up_postpaid(run: Run, keep_days: int = KEEP_DAYS) -> DataFrame:
    def back_up_base() -> DataFrame:
        snapshot_backup, plans_backup = run_concurrently(
            run.spark,
            lambda: _back_up_snapshot(run, POSTPAID),
            lambda: _back_up_plans(run, POSTPAID),
        )
        return verify_backups([snapshot_backup._replace(day="dt"), plans_backup])

    base_report, archive_report = run_concurrently(
        run.spark, back_up_base, lambda: _sync_snapshot_archive(run, keep_days)
    )
    return base_report.union(archive_report).filter(F.col("source_rows") > 0)


def archive_events(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Archive events by kind for all days before ``run_date``, or only the last ``days``.

    Re-archiving a day overwrites its partitions, which picks up late-arriving events. Returns
    control totals for the entire archive.
    """
    archive = Warehouse(spark, warehouse_dir).event_archive
    in_date_range = (
        before("ts", run_date)
        if days is None
        else in_lookback_window("ts", run_date, days)
    )
    events = Lake(spark, lake_dir).read("account_events")
    events_to_archive = events.filter(F.col("kind").isin(*EVENT_KINDS) & in_date_range)
    archive.replace_partitions(with_event_day(events_to_archive))
    by_day = archive.read().groupBy("kind", "dt")
    return by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
        money_sum("amount").alias("total_amount"),
    )


def archive_deliveries(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    depot_dir: str | None = None,
) -> DataFrame:
    """Archive the raw lines of every delivery, including unexpected and superseded ones.

    The depot is not modified; only jobs with their own inbox ask ``archive_lines`` to remove the
    source files. Returns the line count and byte size of each archived delivery.
    """
    archive = Warehouse(spark, warehouse_dir).delivery_archive
    archive_lines(open_depot(spark, lake_dir, depot_dir).all_lines(), archive)
    by_delivery = archive.read().groupBy(*DELIVERY_KEY, "delivery_dt")
    return by_delivery.agg(
        F.count("*").alias("archived_lines"),
        F.sum(F.octet_length("line_text")).alias("archived_bytes"),
    )


def _back_up_snapshot(run: Run, market: str) -> BackupPair:
    snapshot = run.snapshot(market, run.served_day(market))
    backups = run.warehouse.snapshot_backups
    return backup_table("snapshot", snapshot, backups, run.day, market=market)


def _back_up_plans(run: Run, market: str) -> BackupPair:
    plans = filter_market(run.lake.read("rate_plans"), market)
    return backup_table(
        "plans", plans, run.warehouse.plan_backups, run.day, market=market
    )


def _sync_snapshot_archive(run: Run, keep_days: int) -> DataFrame:
    """Sync the archive to exactly the retained postpaid snapshots and return a verification report.

    The entire archive is compared with the lake once. Only mismatched dates, including expired
    ones, are then rewritten and verified again.
    """
    archive = run.warehouse.safekept_snapshots

    def read_snapshots(days: Sequence[date]) -> DataFrame:
        postpaid = filter_market(run.snapshots, POSTPAID)
        return postpaid.filter(F.col("dt").isin([as_date(day) for day in days]))

    def rewrite_partitions(partition_dates: Sequence[date]) -> DataFrame:
        source = read_snapshots(
            [day for day in partition_dates if day in retained_dates]
        )
        archived = archive.replace_partitions(source, emptied=partition_dates)
        return verify_backups([BackupPair("safekeeping", source, archived, day="dt")])

    retention = with_retention_flag(run.stamps(POSTPAID), run.day, keep_days)
    retained_dates = [row.dt for row in retention.filter("kept").collect()]
    if not archive.exists():
        return rewrite_partitions(retained_dates)
    verified, mismatched_dates = inspect_backup(
        BackupPair(
            "safekeeping", read_snapshots(retained_dates), archive.read(), day="dt"
        )
    )
    return (
        verified.union(rewrite_partitions(mismatched_dates))
        if mismatched_dates
        else verified
    )
