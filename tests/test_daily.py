"""Test the daily refresh and the marts across multiple days, reruns and restarts."""

import pytest

from subscriber_mart import plans
from subscriber_mart.plans import daily, marts
from subscriber_mart.sinks.warehouse import Warehouse
from tests.support import (
    SimulatedOutage,
    jan_timestamp,
    raise_outage,
    jan,
    money,
    make_published_line,
    rows,
    values,
)


def test_refresh_selects_expected_action_per_market(spark, lake, warehouse):
    published = [("FIXED", 1, 27), ("POSTPAID", 2, 28), ("PREPAID", 3, 30)]
    lake.add("published_view", [make_published_line(*record) for record in published])
    lake.add_snapshot("FIXED", jan(29), {1: {}, 4: {}})
    lake.add_snapshot("POSTPAID", jan(28), {2: {}, 5: {}})
    lake.add_snapshot("PREPAID", jan(30), {3: {}, 6: {}})
    lake.add(
        "recharges", [{"recharge_id": 1, "subscriber_id": 3, "ts": jan_timestamp(30)}]
    )

    report = plans.daily_refresh(spark, lake.root, warehouse.root)

    assert rows(report, "market", "action", "data_dt", "subscribers") == [
        ("FIXED", "FULL", jan(29), 2),
        ("POSTPAID", "WAIT", jan(28), 1),
        ("PREPAID", "DERIVED_ONLY", jan(30), 1),
    ]
    assert rows(warehouse.check_log.read(), "market", "action") == rows(
        report, "market", "action"
    )
    assert set(values(warehouse.staged_bases.read(), "market")) == {"FIXED"}
    assert values(warehouse.published.read_partition("FIXED"), "first_seen") == [
        jan(2),
        jan(29),
    ]
    assert rows(warehouse.prepaid_profiles.read(), "subscriber_id", "topups_28d") == [
        (3, 1)
    ]
    assert set(values(warehouse.snapshot_backups.read(), "market")) == {"PREPAID"}
    assert not warehouse.postpaid_subscribers.exists()


def test_refresh_waits_until_deadline_then_builds_derived_tables(
    spark, lake, warehouse
):
    record = make_published_line("FIXED", 1, 20) | {
        "account_id": 7,
        "status": " active",
    }
    lake.add("published_view", [record])
    lake.add_snapshot("POSTPAID", jan(30), {2: {"account_id": 7}})

    def run_refresh_at(time_of_day: str) -> list[str]:
        now = jan_timestamp(31, time_of_day)
        report = plans.daily_refresh(
            spark, lake.root, warehouse.root, now, markets=["FIXED"]
        )
        return values(report, "action")

    assert run_refresh_at("15:00") == ["WAIT"]
    assert not warehouse.fixed_view.exists()
    assert run_refresh_at("15:01") == ["DERIVED_ONLY"]
    view_rows = rows(
        warehouse.fixed_view.read(),
        "subscriber_id",
        "data_dt",
        "status",
        "postpaid_lines",
    )
    assert view_rows == [(1, jan(20), "ACTIVE", 1)]
    assert warehouse.check_log.read().count() == 2


@pytest.mark.parametrize(
    ("step", "visible"), [("publish", [1]), ("back_up_postpaid", [2, 3])]
)
def test_next_refresh_resumes_failed_run(
    spark, lake, warehouse, monkeypatch, step, visible
):
    lake.add("published_view", [make_published_line("POSTPAID", 1, 20)])
    lake.add_snapshot("POSTPAID", jan(25), {2: {}, 3: {}})

    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(marts, step, raise_outage)
        plans.daily_refresh(
            spark, lake.root, warehouse.root, jan_timestamp(30, "14:00")
        )
    assert values(warehouse.published.read(), "subscriber_id") == visible

    plans.daily_refresh(spark, lake.root, warehouse.root, jan_timestamp(31, "00:10"))
    assert values(warehouse.published.read(), "subscriber_id") == [2, 3]
    assert values(warehouse.postpaid_subscribers.read(), "subscriber_id") == [1, 2, 3]
    backups = rows(warehouse.snapshot_backups.read(), "backup_dt", "subscriber_id")
    assert backups == [(jan(30), 2), (jan(30), 3)]


def test_repeatedly_failing_market_does_not_block_others(
    spark, lake, warehouse, monkeypatch
):
    monkeypatch.setattr(daily, "build_prepaid_mart", raise_outage)
    lake.add_snapshot("PREPAID", jan(29), {1: {}})
    lake.add_snapshot("FIXED", jan(31), {2: {}})
    for day in (30, 31):
        with pytest.raises(SimulatedOutage):
            plans.daily_refresh(spark, lake.root, warehouse.root, jan_timestamp(day))
    assert values(warehouse.published.read(), "market") == ["FIXED"]


def test_rejects_unknown_markets(spark, lake):
    with pytest.raises(ValueError, match="SATELLITE"):
        plans.daily_refresh(spark, lake.root, markets=["SATELLITE"])


def test_incremental_postpaid_mart_matches_full_build(spark, awkward_lake, warehouse):
    for day in (15, 31, 31):
        incremental_df = plans.postpaid_mart(
            spark, awkward_lake, warehouse.root, jan(day)
        )
    full_warehouse = Warehouse(spark)
    full_df = plans.postpaid_mart(spark, awkward_lake, full_warehouse.root)

    assert rows(incremental_df.drop("first_seen")) == rows(full_df.drop("first_seen"))
    assert rows(warehouse.status_history.read()) == rows(
        full_warehouse.status_history.read()
    )
    assert rows(warehouse.plan_changes.read()) == rows(
        full_warehouse.plan_changes.read()
    )
    assert rows(warehouse.postpaid_plans.read()) == rows(
        full_warehouse.postpaid_plans.read()
    )


def test_late_and_corrected_snapshots_update_history(spark, lake, warehouse):
    for day, plan_id in ((10, 1), (11, 2), (13, 3)):
        lake.add_snapshot("POSTPAID", jan(day), {1: {"plan_id": plan_id}})
    plans.postpaid_mart(spark, lake.root, warehouse.root)
    for day, plan_id in ((11, 1), (12, 4)):
        lake.add_snapshot("POSTPAID", jan(day), {1: {"plan_id": plan_id}})
    plans.postpaid_mart(spark, lake.root, warehouse.root)

    changes = rows(
        warehouse.plan_changes.read(), "change_dt", "old_plan_id", "new_plan_id"
    )
    assert changes == [(jan(12), 1, 4), (jan(13), 4, 3)]


def test_replaying_earlier_day_preserves_first_seen(spark, lake, warehouse):
    lake.add("published_view", [make_published_line("PREPAID", 2, 12)])
    lake.add_snapshot("PREPAID", jan(1), {1: {}})
    lake.add_snapshot("PREPAID", jan(20), {1: {}, 2: {}})
    for day in (1, 20):
        plans.prepaid_mart(spark, lake.root, warehouse.root, jan(day))
    published = rows(warehouse.published.read(), "subscriber_id", "first_seen")
    assert published == [(1, jan(1)), (2, jan(2))]


def test_prepaid_mart_retains_but_does_not_publish_churned_subscribers(
    spark, lake, warehouse
):
    lake.add("published_view", [make_published_line("FIXED", 9, 20)])
    offer = {"offer_id": 7, "score": money(0.5), "batch_dt": jan(20)}
    lake.add(
        "offer_scores",
        [offer | {"subscriber_id": subscriber_id} for subscriber_id in (1, 2)],
    )
    lake.add_snapshot("PREPAID", jan(29), {1: {}, 2: {}})
    lake.add_snapshot("PREPAID", jan(30), {2: {"status": "barred"}})

    for day in (29, 30, 30):
        plans.prepaid_mart(spark, lake.root, warehouse.root, jan(day))

    assert rows(
        warehouse.prepaid_subscribers.read(), "subscriber_id", "data_dt", "first_seen"
    ) == [
        (1, jan(29), jan(29)),
        (2, jan(30), jan(29)),
    ]
    assert rows(warehouse.published.read(), "market", "subscriber_id") == [
        ("FIXED", 9),
        ("PREPAID", 2),
    ]
    assert rows(
        warehouse.status_history.read(), "subscriber_id", "valid_to", "status"
    ) == [
        (1, None, "ACTIVE"),
        (2, None, "BARRED"),
        (2, jan(30), "ACTIVE"),
    ]
    assert rows(warehouse.prepaid_offers.read(), "subscriber_id", "offer_id") == [
        (2, 7)
    ]


def test_external_parquet_readers_see_only_current_rows(spark, lake, warehouse):
    for day, subscriber_ids in ((27, [1, 2]), (28, [2]), (29, [1, 3])):
        lake.add_snapshot("FIXED", jan(day), dict.fromkeys(subscriber_ids, {}))
        plans.daily_refresh(
            spark, lake.root, warehouse.root, jan_timestamp(day + 2), markets=["FIXED"]
        )

    published_df, fixed_view_df = map(
        spark.read.parquet, (warehouse.published.path, warehouse.fixed_view.path)
    )
    assert values(fixed_view_df, "subscriber_id") == [1, 3]
    assert rows(published_df, "market", "subscriber_id", "first_seen") == [
        ("FIXED", 1, jan(27)),
        ("FIXED", 3, jan(29)),
    ]


def test_market_without_new_snapshot_keeps_rows_unchanged(spark, lake, warehouse):
    existing_record = make_published_line("PREPAID", 1, 29) | {
        "status": " barred",
        "first_seen": None,
    }
    lake.add("published_view", [existing_record])
    lake.add_snapshot("PREPAID", jan(30), {1: {}})

    plans.next_day_refresh(spark, lake.root, warehouse.root, days=1)
    report = plans.next_day_refresh(spark, lake.root, warehouse.root)
    assert rows(report, "run_dt", "action", "status", "first_seen") == [
        (jan(30), "DERIVED_ONLY", " barred", None),
        (jan(31), "FULL", "ACTIVE", jan(30)),
    ]
    assert warehouse.check_log.read().count() == 6
