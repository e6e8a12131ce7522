"""Test that daily loads propagate to the views and marts. File contents are synthetic."""

import json

import pytest

from subscriber_mart import plans
from subscriber_mart.plans import whole_day
from tests.support import (
    SimulatedOutage,
    LakeBuilder,
    jan_timestamp,
    raise_outage,
    jan,
    money,
    make_published_line,
    rows,
    values,
)


def test_daily_run_processes_all_loads_when_retried_after_failure(
    spark, lake, warehouse, tmp_path, monkeypatch
):
    other_lake = LakeBuilder(tmp_path / "elsewhere")
    timestamps = {"ts": jan_timestamp(10), "arrived_at": jan_timestamp(10)}
    recharge = {
        "recharge_id": 1,
        "subscriber_id": 3,
        "day_key": 20240110,
        "amount": money(5),
    }
    other_lake.add("recharges", [recharge | timestamps])
    event = {"event_id": 1, "subscriber_id": 3, "kind": "LOWBALANCE"}
    other_lake.add("account_events", [event | timestamps])
    plans.recharge_catch_up(spark, other_lake.root, warehouse.root)
    plans.copy_events(spark, other_lake.root, warehouse.root)

    lake.add_snapshot("FIXED", jan(28), {1: {}, 9: {}})
    for market, day, subscriber_id in (
        ("FIXED", 29, 1),
        ("POSTPAID", 30, 2),
        ("PREPAID", 30, 3),
    ):
        lake.add_snapshot(market, jan(day), {subscriber_id: {}})
    score = {
        "score_id": 1,
        "subscriber_id": 1,
        "score": 0.9,
        "scored_at": "2024-01-28T00:00:00Z",
    }
    lake.deliver("scores/scores_20240131.jsonl", jan_timestamp(31), [json.dumps(score)])
    lake.deliver(
        "offers/offers.csv", jan_timestamp(31), ["header", "3,7,0.20", "3,8,0.60"]
    )
    lake.deliver(
        "feedback/onboarding_20240131.csv",
        jan_timestamp(31),
        ["h", "1,1,2024-01-30 09:00:00,done"],
    )
    collections_path = "feedback/dt=2024-01-31/collections_postpaid_20240131.csv"
    lake.deliver(
        collections_path,
        jan_timestamp(31),
        ["header", "2,1,2024-01-30 10:00:00,paid,,"],
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(whole_day, "build_postpaid_view", raise_outage)
        plans.whole_day_run(spark, lake.root, warehouse.root)
    assert rows(plans.whole_day_run(spark, lake.root, warehouse.root)) == [
        ("FIXED", 1, jan(29), 1, "DONE", money(0.9), None, None, None, None, None),
        ("POSTPAID", 2, jan(30), 1, "PAID", None, None, None, None, None, None),
        ("PREPAID", 3, jan(30), None, None, None, 1, money(5), 1, 0, 8),
    ]
    assert values(warehouse.churned_lines.read(), "subscriber_id") == [9]
    assert values(warehouse.landed_snapshot.read(), "subscriber_id") == [1, 2, 3]
    assert values(
        warehouse.postpaid_view_history.read_partition(jan(30)), "subscriber_id"
    ) == [2]
    assert warehouse.landed_scores.read().count() == 1
    assert warehouse.response_history.read().count() == 2


def test_retained_lines_use_score_as_of_their_snapshot_date(spark, lake, warehouse):
    lake.add(
        "published_view",
        [make_published_line("FIXED", 1, 10), make_published_line("FIXED", 2, 29)],
    )
    scores = [
        {
            "score_id": day,
            "subscriber_id": subscriber_id,
            "score": money(day / 100),
            "scored_at": jan_timestamp(day),
        }
        for subscriber_id in (1, 2)
        for day in (10, 11)
    ]
    lake.add("model_scores", scores)
    plans.daily_refresh(spark, lake.root, warehouse.root, markets=["FIXED"])
    assert values(warehouse.fixed_view.read(), "score") == [money(0.10), money(0.11)]


@pytest.mark.parametrize(
    ("job", "market"), [(plans.fixed_view, "FIXED"), (plans.postpaid_view, "POSTPAID")]
)
def test_view_stages_mail_engagement_only_for_its_market(
    spark, lake, warehouse, job, market
):
    open_event = {
        "subscriber_id": 1,
        "campaign_id": 4,
        "kind": "OPEN",
        "ts": jan_timestamp(5),
    }
    markets = enumerate(["FIXED", "POSTPAID", "PREPAID"])
    lake.add(
        "mail_events",
        [open_event | {"event_id": i, "market": name} for i, name in markets],
    )
    job(spark, lake.root, warehouse.root)
    assert rows(warehouse.mail_engagement.read()) == [
        (market, 1, 4, 1, 0, 0, jan_timestamp(5), "OPEN")
    ]
