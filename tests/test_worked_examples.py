"""Small test cases with hand-computed results for each report's ties, boundaries and nulls."""

import math
from datetime import date

import pytest

from subscriber_mart import plans, reports
from subscriber_mart.sources.lake import SCHEMAS
from tests.support import LakeBuilder, jan_timestamp, jan, money, rows

DECEMBER = date(2023, 12, 1)


def add(
    lake: LakeBuilder, table: str, columns: str, *records: tuple, **defaults
) -> None:
    lake.add(
        table,
        [defaults | dict(zip(columns.split(), row, strict=True)) for row in records],
    )


def add_mail_events(lake: LakeBuilder, *events: tuple) -> None:
    events_with_ids = [(event_id, *event) for event_id, event in enumerate(events)]
    columns = "event_id subscriber_id kind ts"
    add(
        lake,
        "mail_events",
        columns,
        *events_with_ids * 2,
        market="FIXED",
        campaign_id=7,
    )


def add_daily_snapshots(
    lake: LakeBuilder, market: str, subscriber_ids_by_day: dict[date, list[int | None]]
) -> None:
    for day, subscriber_ids in subscriber_ids_by_day.items():
        lake.add_snapshot(market, day, dict.fromkeys(subscriber_ids, {}))


def test_mail_engagement_deduplicates_events_and_breaks_ties_by_id(spark, lake):
    add_mail_events(
        lake,
        *[
            (1, " open", jan_timestamp(5)),
            (1, "Click", jan_timestamp(6)),
            (1, "BOUNCE", jan_timestamp(6)),
            (1, "OPEN", jan_timestamp(31)),
        ],
        *[(2, "SENT", jan_timestamp(5)), (None, "OPEN", jan_timestamp(5))],
    )
    engagement_df = plans.mail_engagement(spark, lake.root)
    assert rows(engagement_df) == [("FIXED", 1, 7, 1, 1, 1, jan_timestamp(6), "BOUNCE")]


def test_mail_suppression_returns_highest_priority_reason(spark, lake):
    add_mail_events(
        lake,
        *[(1, "UNSUBSCRIBE", jan_timestamp(1)), (1, "BOUNCE", jan_timestamp(2))],
        *[(2, "BOUNCE", jan_timestamp(2)), (2, "OPEN", jan_timestamp(2))],
        *[(3, "BOUNCE", jan_timestamp(2)), (3, "CLICK", jan_timestamp(3))],
        *[(4, "SENT", jan_timestamp(24)), (4, "SENT", jan_timestamp(30, "23:59"))],
        *[
            (5, "SENT", jan_timestamp(23, "23:59")),
            (5, "SENT", jan_timestamp(25)),
            (5, "SENT", jan_timestamp(31)),
        ],
    )
    assert rows(plans.mail_suppression(spark, lake.root)) == [
        (1, "UNSUBSCRIBED", 0),
        (2, "BOUNCING", 0),
        (4, "MAILED_ENOUGH", 2),
    ]


def test_campaign_funnel_ignores_out_of_order_steps(uncoalesced, lake):
    add_mail_events(
        lake,
        *[
            (1, "SENT", jan_timestamp(2)),
            (1, "OPEN", jan_timestamp(2)),
            (1, "CLICK", jan_timestamp(2)),
        ],
        *[
            (2, "OPEN", jan_timestamp(1)),
            (2, "SENT", jan_timestamp(2)),
            (2, "CLICK", jan_timestamp(3)),
            (2, "OPEN", jan_timestamp(4)),
        ],
        *[
            (3, "BOUNCE", jan_timestamp(1)),
            (3, "SENT", jan_timestamp(2)),
            (3, "CLICK", jan_timestamp(3)),
        ],
        *[
            (4, "SENT", jan_timestamp(2)),
            (4, "BOUNCE", jan_timestamp(2)),
            (5, "OPEN", jan_timestamp(2)),
        ],
    )
    assert rows(reports.campaign_funnel(uncoalesced, lake.root)) == [
        ("FIXED", 7, 4, 2, 1, 1, 0.25)
    ]


def test_winback_audience_requires_four_full_weeks_without_recharge(spark, lake):
    add_daily_snapshots(lake, "PREPAID", {jan(30): [1, 2, 3]})
    recharges = (
        (1, 1, jan_timestamp(3)),
        (2, 2, jan_timestamp(2, "23:59")),
        (3, 2, jan_timestamp(31)),
    )
    add(lake, "recharges", "recharge_id subscriber_id ts", *recharges)
    offers = (
        (2, 9, money(0.5), jan(29)),
        (2, 8, money(0.5), jan(29)),
        (3, 1, money(1), jan(22)),
    )
    add(lake, "offer_scores", "subscriber_id offer_id score batch_dt", *offers)
    assert rows(plans.winback_audience(spark, lake.root)) == [
        (2, "ACTIVE", jan(2), 8, money(0.5)),
        (3, "ACTIVE", None, None, None),
    ]


def test_collections_outcomes_use_inclusive_14_day_window(spark, lake):
    for day, first_balance, second_balance in ((5, 50, 50), (19, 20, None), (20, 0, 0)):
        balances = {
            1: money(first_balance),
            2: second_balance and money(second_balance),
        }
        lake.add_snapshot(
            "FIXED",
            jan(day),
            {
                subscriber_id: {"balance": balance}
                for subscriber_id, balance in balances.items()
            },
        )
    responses = (1, 1, "promised"), (1, 1, "promised"), (2, 2, "PROMISED "), (3, 3, " ")
    columns = "response_id subscriber_id code"
    add(
        lake,
        "response_history",
        columns,
        *responses,
        feed="collections",
        ts=jan_timestamp(5, "12:00"),
    )
    assert rows(reports.collections_outcomes(spark, lake.root)) == [
        ("collections", None, 1, 0, 0, money(0)),
        ("collections", "PROMISED", 2, 1, 1, money(-30)),
    ]


def test_churn_outcomes_are_classified_as_returned_moved_or_lost(spark, lake):
    add_daily_snapshots(
        lake, "PREPAID", {jan(1): [1, 2, 3], jan(3): [None], jan(8): [1, 2]}
    )
    add_daily_snapshots(lake, "POSTPAID", {jan(3): [2], jan(8): [1, 2]})
    assert rows(reports.churn_outcomes(spark, lake.root)) == [
        ("PREPAID", 1, jan(3), "RETURNED", "PREPAID", jan(8), 5),
        ("PREPAID", 2, jan(3), "MOVED", "POSTPAID", jan(3), 0),
        ("PREPAID", 3, jan(3), "LOST", None, None, None),
    ]


def test_base_movement_distinguishes_new_from_returning_subscribers(spark, lake):
    add_daily_snapshots(
        lake, "FIXED", {jan(1): [None], jan(2): [1, 2], jan(5): [2], jan(6): [1, 2, 3]}
    )
    assert rows(reports.base_movement(spark, lake.root)) == [
        ("FIXED", jan(2), jan(1), 0, 2, 0, 0, 2, None),
        ("FIXED", jan(5), jan(2), 2, 0, 0, 1, 1, 0.5),
        ("FIXED", jan(6), jan(5), 1, 1, 1, 0, 3, 0.0),
    ]


def test_cohort_retention_uses_last_snapshot_of_each_month(spark, lake):
    snapshots = {DECEMBER: [1, 2], date(2023, 12, 20): [1], jan(4): [3], jan(9): [1, 2]}
    add_daily_snapshots(lake, "FIXED", snapshots)
    assert rows(reports.cohort_retention(spark, lake.root)) == [
        ("FIXED", DECEMBER, DECEMBER, 2, 1, 0.5),
        ("FIXED", DECEMBER, jan(1), 2, 2, 1.0),
        ("FIXED", jan(1), jan(1), 1, 0, 0.0),
    ]


def test_rolling_topups_cover_the_28_days_before_each_snapshot(spark, lake):
    add_daily_snapshots(lake, "PREPAID", dict.fromkeys(map(jan, (1, 29, 30)), [1]))
    recharges = [
        (1, money(5), jan_timestamp(1)),
        (2, None, jan_timestamp(1, "23:59")),
    ] * 2
    add(lake, "recharges", "recharge_id amount ts", *recharges, subscriber_id=1)
    assert rows(reports.rolling_topups(spark, lake.root)) == [
        (1, jan(1), 0, money(0), True, None),
        (1, jan(29), 2, money(5), False, 28),
        (1, jan(30), 0, money(0), True, 29),
    ]


def test_offer_uptake_counts_purchases_within_7_days(spark, lake):
    offers = (
        (1, 5, money(0.1)),
        (1, 5, money(0.7)),
        (1, 6, money(0.7)),
        (2, 5, money(0.2)),
    )
    add(lake, "offer_scores", "subscriber_id offer_id score", *offers, batch_dt=jan(8))
    purchases = (
        (1, 5, money(3), jan_timestamp(8)),
        (2, 5, None, jan_timestamp(14, "23:59")),
        (3, 6, money(9), jan_timestamp(15)),
    )
    add(
        lake,
        "recharges",
        "recharge_id offer_id amount ts",
        *purchases * 2,
        subscriber_id=1,
    )
    assert rows(reports.offer_uptake(spark, lake.root)) == [
        (jan(8), 5, 1, 2, 1, 0.5, money(3)),
        (jan(8), 6, 2, 1, 0, 0.0, money(0)),
    ]


def test_latest_successful_check_per_day_determines_action(spark, lake):
    add(
        lake,
        "freshness_checks",
        "check_id feed checked_at succeeded state",
        *[
            (1, "tied", jan_timestamp(9, "15:00"), True, 1),
            (2, "tied", jan_timestamp(9, "15:00"), True, 0),
        ],
        *[
            (3, "tied", jan_timestamp(9, "16:00"), False, 1),
            (4, "late", jan_timestamp(9, "15:01"), True, None),
        ],
        *[(5, "stale", jan_timestamp(9), True, 1), (6, "open", None, True, 1)],
        requested_at=jan_timestamp(9),
    )
    checks_df = reports.latest_check(spark, lake.root)
    assert rows(checks_df, "feed", "attempts", "check_id", "action") == [
        ("late", 1, 4, "DERIVED_ONLY"),
        ("open", 1, None, "ERROR"),
        ("stale", 1, 5, "ERROR"),
        ("tied", 3, 2, "WAIT"),
    ]


def test_plan_dimension_includes_unused_and_uncatalogued_plans(spark, lake):
    versions = (
        (1, 1, jan(31)),
        (2, 1, jan(31)),
        (3, 2, jan(1)),
        (4, 3, date(2024, 2, 1)),
    )
    add(lake, "rate_plans", "version_id plan_id valid_from", *versions)
    lake.add_snapshot("FIXED", jan(2), {1: {"plan_id": 1}, 2: {"plan_id": 3}, 3: {}})
    lake.add_snapshot("PREPAID", jan(9), {1: {"plan_id": 1}})
    dimension_df = reports.plan_dimension(spark, lake.root)
    assert rows(
        dimension_df, "plan_id", "in_catalogue", "version_id", "subscribers"
    ) == [
        (1, True, 2, 1),
        (2, True, 3, 0),
        (3, False, None, 1),
    ]


def test_score_drift_compares_consecutive_weeks(spark, lake):
    scores = (
        (1, money(0.05), jan_timestamp(7, "23:59")),
        (2, money(1), jan_timestamp(8)),
        (3, money(0.5), jan_timestamp(22)),
    )
    add(lake, "model_scores", "score_id score scored_at", *scores * 2)
    assert rows(reports.score_drift(spark, lake.root)) == [
        (jan(1), 1, None),
        (jan(8), 1, pytest.approx(2 / 11 * math.log(2), abs=1e-6)),
        (jan(22), 1, None),
    ]


def test_orphan_records_are_counted_separately_from_null_subscriber_ids(spark, lake):
    add_daily_snapshots(lake, "FIXED", {jan(1): [1, None]})
    add(lake, "recharges", "subscriber_id", (1,), (None,), (2,), (2,), (3,))
    report = rows(reports.orphan_records(spark, lake.root))
    assert {("recharges", 5, 1, 3, 2), ("mail_events", 0, 0, 0, 0)} < set(report)


def test_every_lake_table_has_a_watermark_row_even_if_empty(spark, lake):
    add(lake, "recharges", "ts", (jan_timestamp(30),), (None,))
    report = rows(reports.lake_watermarks(spark, lake.root))
    assert [name for name, *_ in report] == sorted(SCHEMAS)
    assert {
        ("recharges", 2, 1, 0, jan(30), 1),
        ("feed_loads", 0, 0, 0, None, None),
    } < set(report)


def test_delivery_quality_includes_header_only_feedback_files(spark, lake):
    lake.deliver("feedback/onboarding_20240101.csv", jan_timestamp(1), ["header"])
    lake.deliver(
        "feedback/onboarding_20240102.csv",
        jan_timestamp(2),
        ["header", "1,2,,DONE", "", "1,2"],
    )
    quality_df = reports.delivery_quality(spark, lake.root).drop("uri", "feed")
    assert rows(quality_df) == [(jan(1), 0, 0, None), (jan(2), 2, 1, 0.5)]
