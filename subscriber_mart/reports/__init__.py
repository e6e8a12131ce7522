"""Reports that query the lake directly, without writing to the warehouse."""

from subscriber_mart.reports.accounts import account_convergence, household_links
from subscriber_mart.reports.campaigns import (
    approx_campaign_reach,
    call_response_rates,
    campaign_funnel,
    collections_outcomes,
    mail_response_attribution,
)
from subscriber_mart.reports.churn import (
    base_movement,
    churn_outcomes,
    cohort_retention,
    detect_churn,
    snapshot_fallback,
)
from subscriber_mart.reports.deliveries import (
    delivery_quality,
    list_deliveries,
    missing_deliveries,
    pick_delivery,
    redelivery_changes,
)
from subscriber_mart.reports.freshness import (
    feed_freshness,
    lake_watermarks,
    latest_check,
    load_timeliness,
    load_volume_anomalies,
    market_freshness,
    refresh_action,
    replication_lag,
)
from subscriber_mart.reports.offers import offer_uptake, stage_offers
from subscriber_mart.reports.quality import (
    approx_balance_quantiles,
    day_key_audit,
    late_recharges,
    orphan_records,
    snapshot_quality,
    snapshot_retention,
    topup_reconciliation,
    view_reconciliation,
)
from subscriber_mart.reports.rate_plans import (
    plan_dimension,
    plan_fee_rollup,
    rate_plan_changes,
)
from subscriber_mart.reports.recharges import (
    approx_active_rechargers,
    low_balance_conversion,
    recharge_lapses,
    recharge_value_deciles,
    recharges_by_status,
    rolling_topups,
    topup_summary,
)
from subscriber_mart.reports.scores import attach_scores, score_band_churn, score_drift

__all__ = [
    "account_convergence",
    "approx_active_rechargers",
    "approx_balance_quantiles",
    "approx_campaign_reach",
    "attach_scores",
    "base_movement",
    "call_response_rates",
    "campaign_funnel",
    "churn_outcomes",
    "cohort_retention",
    "collections_outcomes",
    "day_key_audit",
    "delivery_quality",
    "detect_churn",
    "feed_freshness",
    "household_links",
    "lake_watermarks",
    "late_recharges",
    "latest_check",
    "list_deliveries",
    "load_timeliness",
    "load_volume_anomalies",
    "low_balance_conversion",
    "mail_response_attribution",
    "market_freshness",
    "missing_deliveries",
    "offer_uptake",
    "orphan_records",
    "pick_delivery",
    "plan_dimension",
    "plan_fee_rollup",
    "rate_plan_changes",
    "recharge_lapses",
    "recharge_value_deciles",
    "recharges_by_status",
    "redelivery_changes",
    "refresh_action",
    "replication_lag",
    "rolling_topups",
    "score_band_churn",
    "score_drift",
    "snapshot_fallback",
    "snapshot_quality",
    "snapshot_retention",
    "stage_offers",
    "topup_reconciliation",
    "topup_summary",
    "view_reconciliation",
]
