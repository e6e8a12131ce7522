"""Batch jobs. Each reads the lake, writes warehouse tables and returns its main result."""

from subscriber_mart.plans.backups import (
    archive_deliveries,
    archive_events,
    postpaid_backups,
    prepaid_backups,
)
from subscriber_mart.plans.bases import (
    fixed_base_refresh,
    mobile_base_refresh,
    stage_subscribers,
)
from subscriber_mart.plans.campaigns import (
    mail_engagement,
    mail_suppression,
    winback_audience,
)
from subscriber_mart.plans.daily import daily_refresh, next_day_refresh
from subscriber_mart.plans.feedback import (
    fixed_feedback_history,
    postpaid_feedback_history,
    unify_responses,
)
from subscriber_mart.plans.file_loads import (
    land_offers,
    land_scores,
    land_snapshot,
    offer_intake,
    read_date_markers,
    scan_dated_feed,
    score_intake,
)
from subscriber_mart.plans.histories import restate_history, status_history
from subscriber_mart.plans.marts import postpaid_mart, prepaid_mart, upsert_subscribers
from subscriber_mart.plans.replication import (
    compact_landing,
    copy_events,
    recharge_catch_up,
)
from subscriber_mart.plans.snapshot_intake import (
    fixed_snapshot_intake,
    postpaid_snapshot_intake,
)
from subscriber_mart.plans.views import (
    fixed_view,
    postpaid_view,
    publish_market,
    view_history_backfill,
)
from subscriber_mart.plans.whole_day import whole_day_run

__all__ = [
    "archive_deliveries",
    "archive_events",
    "compact_landing",
    "copy_events",
    "daily_refresh",
    "fixed_base_refresh",
    "fixed_feedback_history",
    "fixed_snapshot_intake",
    "fixed_view",
    "land_offers",
    "land_scores",
    "land_snapshot",
    "mail_engagement",
    "mail_suppression",
    "mobile_base_refresh",
    "next_day_refresh",
    "offer_intake",
    "postpaid_backups",
    "postpaid_feedback_history",
    "postpaid_mart",
    "postpaid_snapshot_intake",
    "postpaid_view",
    "prepaid_backups",
    "prepaid_mart",
    "publish_market",
    "read_date_markers",
    "recharge_catch_up",
    "restate_history",
    "scan_dated_feed",
    "score_intake",
    "stage_subscribers",
    "status_history",
    "unify_responses",
    "upsert_subscribers",
    "view_history_backfill",
    "whole_day_run",
    "winback_audience",
]
