"""Warehouse catalog: the path, schema and write strategy of every output table."""

from functools import cached_property
from typing import TypeVar

from pyspark.sql import SparkSession

from subscriber_mart.session import new_scratch_path
from subscriber_mart.sinks import schemas
from subscriber_mart.sinks.tables import (
    AppendTable,
    PublishedTable,
    Table,
    VersionedTable,
)
from subscriber_mart.sources import lake

Kind = TypeVar("Kind", Table, AppendTable, VersionedTable, PublishedTable)


def _table(
    table_cls: type[Kind],
    name: str,
    schema: str,
    *partition_by: str,
    **write_options: bool | str,
) -> cached_property[Kind]:
    return cached_property(
        lambda self: table_cls(
            self.spark, self.folder(name), schema, partition_by, **write_options
        )
    )


class Warehouse:
    """The output tables under ``root``.

    The root defaults to a new directory in the session's shared scratch space, which suits trial
    runs. Incremental jobs must be given the same root on every run.
    """

    landed_extracts = _table(Table, "landing/extracts", lake.SNAPSHOTS, "market")
    landed_snapshot = _table(
        VersionedTable, "landing/snapshot", lake.SNAPSHOTS, "market"
    )
    delivered_snapshots = _table(
        Table, "landing/delivered_snapshots", schemas.DELIVERED_SNAPSHOTS
    )
    landed_scores = _table(AppendTable, "landing/scores", schemas.LANDED_SCORES)
    landed_offers = _table(Table, "landing/offers", schemas.LANDED_OFFERS)
    landed_recharges = _table(
        AppendTable, "landing/recharges", schemas.LANDED_RECHARGES, "dt", rebalance=True
    )
    landed_events = _table(
        AppendTable, "landing/events", schemas.DATED_EVENTS, "dt", rebalance=True
    )
    landed_low_balances = _table(
        AppendTable, "landing/low_balances", schemas.DATED_EVENTS, "dt", rebalance=True
    )

    rejected_lines = _table(
        Table, "rejects/lines", schemas.REJECTED_LINES, "job", "load"
    )
    rejected_records = _table(
        Table, "rejects/extract_records", schemas.REJECTED_RECORDS, "market"
    )
    rejected_snapshot_rows = _table(
        Table, "rejects/snapshot_rows", schemas.REJECTED_ROWS, "market"
    )
    undated_recharges = _table(Table, "rejects/undated_recharges", lake.RECHARGES)
    set_aside_events = _table(
        Table, "rejects/events", schemas.QUARANTINED_EVENTS, "job", "load"
    )

    staged_snapshots = _table(
        Table,
        "staging/snapshots",
        schemas.STAGED_SNAPSHOTS,
        "market",
        "dt",
        rebalance=True,
    )
    staged_bases = _table(Table, "staging/bases", schemas.STAGED_BASES, "market")
    churned_lines = _table(
        Table, "staging/churned_lines", schemas.STAGED_BASES, "market"
    )
    staged_feedback = _table(
        Table, "staging/feedback", schemas.STAGED_FEEDBACK, "product"
    )
    staged_scores = _table(Table, "staging/scores", lake.MODEL_SCORES)
    fixed_scores = _table(Table, "staging/fixed_scores", lake.MODEL_SCORES)
    staged_offers = _table(Table, "staging/offers", schemas.RANKED_OFFERS)
    delivered_offers = _table(
        Table, "staging/delivered_offers", schemas.DELIVERED_OFFERS, "load"
    )
    mail_engagement = _table(
        Table, "staging/mail_engagement", schemas.MAIL_ENGAGEMENT, "market"
    )
    prepaid_profiles = _table(
        Table, "staging/prepaid_profiles", schemas.PREPAID_PROFILES
    )
    postpaid_profiles = _table(
        Table, "staging/postpaid_profiles", schemas.POSTPAID_PROFILES
    )

    subscribers = _table(VersionedTable, "mart/subscribers", schemas.SUBSCRIBERS)
    fixed_subscribers = _table(VersionedTable, "mart/fixed", schemas.FIXED_SUBSCRIBERS)
    prepaid_subscribers = _table(
        VersionedTable, "mart/prepaid", schemas.PREPAID_PROFILES
    )
    postpaid_subscribers = _table(
        VersionedTable, "mart/postpaid", schemas.POSTPAID_PROFILES
    )
    status_history = _table(
        VersionedTable, "mart/status_history", schemas.STATUS_RANGES, "market"
    )
    restated_ranges = _table(
        Table, "mart/restated_ranges", schemas.RESTATED_RANGES, "repair"
    )
    line_history = _table(
        VersionedTable,
        "mart/line_history",
        schemas.LINE_RANGES,
        "valid_to",
        rebalance=True,
    )
    postpaid_history = _table(
        VersionedTable, "mart/postpaid_history", schemas.LINE_RANGES, "market"
    )
    postpaid_plans = _table(Table, "mart/postpaid_plans", schemas.PLANS)
    plan_changes = _table(Table, "mart/plan_changes", schemas.PLAN_CHANGES)
    prepaid_offers = _table(Table, "mart/prepaid_offers", schemas.RANKED_OFFERS)
    response_history = _table(
        AppendTable,
        "mart/response_history",
        schemas.RESPONSES,
        "feed",
        sort_by="response_id",
    )
    events = _table(
        AppendTable, "mart/events", schemas.DATED_EVENTS, "dt", rebalance=True
    )
    latest_scores = _table(AppendTable, "mart/latest_scores", lake.MODEL_SCORES)
    event_totals = _table(VersionedTable, "mart/event_totals", schemas.EVENT_TOTALS)
    low_balance_episodes = _table(
        VersionedTable, "mart/episodes", schemas.EPISODES, "end_dt", rebalance=True
    )

    churn_weights = _table(VersionedTable, "models/churn_weights", schemas.WEIGHTS)
    recommended_offers = _table(
        Table, "models/recommended_offers", schemas.RECOMMENDED_OFFERS
    )

    published = _table(
        PublishedTable, "published/subscribers", lake.PUBLISHED_VIEW, "market"
    )
    fixed_view = _table(PublishedTable, "published/fixed_view", schemas.FIXED_VIEW)
    postpaid_view = _table(
        PublishedTable, "published/postpaid_view", schemas.POSTPAID_VIEW
    )
    postpaid_view_history = _table(
        PublishedTable,
        "published/postpaid_view_history",
        schemas.VIEW_HISTORY,
        "data_dt",
    )
    winback_audience = _table(
        PublishedTable, "published/winback", schemas.WINBACK_AUDIENCE
    )
    mail_suppression = _table(
        PublishedTable, "published/mail_suppression", schemas.SUPPRESSIONS
    )

    snapshot_backups = _table(
        Table, "backups/snapshots", schemas.SNAPSHOT_BACKUP, "market", "backup_dt"
    )
    plan_backups = _table(
        Table, "backups/rate_plans", schemas.PLANS_BACKUP, "market", "backup_dt"
    )
    event_backups = _table(
        Table, "backups/events", schemas.EVENTS_BACKUP, "kind", "backup_dt"
    )

    safekept_snapshots = _table(
        VersionedTable, "archive/postpaid_snapshots", lake.SNAPSHOTS, "dt"
    )
    event_archive = _table(
        Table, "archive/events", schemas.DATED_EVENTS, "kind", "dt", rebalance=True
    )
    delivery_archive = _table(
        AppendTable, "archive/deliveries", schemas.RAW_LINES, "delivery_dt"
    )

    check_log = _table(AppendTable, "control/check_log", schemas.CHECK_LOG)
    replayed_days = _table(
        VersionedTable, "control/replayed_days", schemas.REPLAYED_DAYS, "run_dt"
    )
    feed_states = _table(VersionedTable, "control/feed_states", schemas.FEED_STATES)
    status_history_notes = _table(
        VersionedTable,
        "control/status_history_notes",
        schemas.SNAPSHOT_MANIFEST,
        "market",
    )
    postpaid_history_notes = _table(
        VersionedTable,
        "control/postpaid_history_notes",
        schemas.SNAPSHOT_MANIFEST,
        "market",
    )

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_path(spark, "warehouse")
            if root is None
            else str(root).rstrip("/")
        )

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def consumed_deliveries(self, job: str) -> AppendTable:
        """Return the backup table of raw delivery lines that a streaming job has processed."""
        folder = self.folder(f"backups/deliveries/{job}")
        return AppendTable(self.spark, folder, schemas.RAW_LINES, ["delivery_dt"])
