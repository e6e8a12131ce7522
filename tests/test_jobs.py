"""Tests for the warehouse output and rerun safety of batch jobs."""

from pathlib import Path

import pytest

from subscriber_mart import plans
from subscriber_mart.errors import DataQualityError
from subscriber_mart.plans import feedback
from subscriber_mart.sinks import extracts
from subscriber_mart.sinks.warehouse import Warehouse
from tests.support import (
    SimulatedOutage,
    jan_timestamp,
    raise_outage,
    jan,
    rows,
    values,
)

ONBOARDING_PATH = "feedback/onboarding_20240131.csv"
COLLECTIONS_POSTPAID_PATH = "feedback/dt=2024-01-31/collections_postpaid_20240131.csv"
CALL_RECORDS_PATH = "feedback/dt=2024-01-31/callme_post_records_20240131.csv"


def list_entry_names(directory: str) -> list[str]:
    return sorted(path.name for path in Path(directory).glob("*"))


def test_fixed_intake_publishes_backs_up_and_logs(spark, lake, warehouse):
    lake.add_snapshot("FIXED", jan(29), {1: {}, 2: {}})
    for _ in range(2):
        landed_df = plans.fixed_snapshot_intake(spark, lake.root, warehouse.root)

    assert values(landed_df, "subscriber_id") == [1, 2]
    assert list_entry_names(warehouse.folder("extracts/published")) == [
        "fixed_2024-01-31"
    ]
    assert (
        len(
            list_entry_names(
                warehouse.folder("backups/extracts/2024-01-31/fixed_2024-01-31")
            )
        )
        == 2
    )
    assert (
        rows(warehouse.check_log.read(), "src", "tgt", "state")
        == [(jan(29), None, 1)] * 2
    )


def test_fixed_intake_quarantines_corrupt_records_and_fails_on_row_loss(
    spark, lake, warehouse, monkeypatch
):
    def patch_publish_extract(transform):
        def fake_publish(_spark, extract, target, _workspace):
            extracts.write_extract(
                transform(spark.read.csv(extract, header=True)), target
            )

        monkeypatch.setattr(extracts, "publish_extract", fake_publish)

    lake.add_snapshot("FIXED", jan(29), {1: {}, 2: {"usage_mb": 5}})
    patch_publish_extract(lambda df: df.replace("5", "five", "usage_mb"))
    landed_df = plans.fixed_snapshot_intake(spark, lake.root, warehouse.root)
    assert values(landed_df, "subscriber_id") == [1]
    assert "five" in values(warehouse.rejected_records.read(), "raw_record")[0]

    patch_publish_extract(
        lambda df: df.union(df.replace("5", "six", "usage_mb")).distinct()
    )
    landed_df = plans.fixed_snapshot_intake(spark, lake.root, warehouse.root)
    assert values(landed_df, "subscriber_id") == [1, 2]
    assert "six" in values(warehouse.rejected_records.read(), "raw_record")[0]

    patch_publish_extract(lambda df: df.limit(1))
    with pytest.raises(DataQualityError, match="lost 1 rows"):
        plans.fixed_snapshot_intake(spark, lake.root, warehouse.root)


def test_postpaid_intake_extracts_only_when_newer_snapshot_exists(
    spark, lake, warehouse
):
    lake.add(
        "published_view",
        [{"market": "POSTPAID", "subscriber_id": 1, "data_dt": jan(28)}],
    )
    lake.add_snapshot("POSTPAID", jan(28), {1: {}})
    assert rows(plans.postpaid_snapshot_intake(spark, lake.root, warehouse.root)) == []
    assert list_entry_names(warehouse.folder("extracts")) == ["markers"]

    lake.add_snapshot("POSTPAID", jan(29), {1: {}})
    assert plans.postpaid_snapshot_intake(spark, lake.root, warehouse.root).count() == 2
    assert list_entry_names(warehouse.folder("extracts/published")) == [
        "postpaid_2024-01-29"
    ]


def test_fixed_base_refresh_stores_churned_subscribers_separately(
    spark, lake, warehouse
):
    lake.add_snapshot("FIXED", jan(20), {1: {}, 2: {}, 3: {}})
    lake.add_snapshot("FIXED", jan(25), {2: {}, 3: {}})
    lake.add_snapshot("FIXED", jan(29), {3: {}})
    for day, staged_ids, churned_ids in ((28, [2, 3], [1]), (31, [3], [2])):
        plans.fixed_base_refresh(spark, lake.root, warehouse.root, jan(day))
        assert values(warehouse.staged_bases.read(), "subscriber_id") == staged_ids
        assert values(warehouse.churned_lines.read(), "subscriber_id") == churned_ids


def test_mobile_base_refresh_restages_only_selected_markets(spark, lake, warehouse):
    lake.add_snapshot("POSTPAID", jan(29), {1: {}})
    lake.add_snapshot("PREPAID", jan(29), {2: {}, 3: {"snap_key": 20240230}, None: {}})
    plans.mobile_base_refresh(spark, lake.root, warehouse.root)
    lake.add_snapshot("POSTPAID", jan(30), {4: {}})
    lake.add_snapshot("PREPAID", jan(30), {5: {}})
    plans.mobile_base_refresh(spark, lake.root, warehouse.root, markets=["PREPAID"])

    assert values(warehouse.staged_bases.read(), "subscriber_id") == [1, 5]
    reasons = values(warehouse.rejected_snapshot_rows.read(), "reject_reason")
    assert reasons == ["invalid snap_key", "missing subscriber_id"]


def test_postpaid_view_loads_only_newer_snapshots_and_retains_history(
    spark, lake, warehouse
):
    lake.add_snapshot("POSTPAID", jan(28), {1: {}})
    lake.add_snapshot("POSTPAID", jan(30), {1: {}, 2: {}})
    for day in (29, 30, 31):
        plans.postpaid_view(spark, lake.root, warehouse.root, jan(day))

    assert warehouse.landed_snapshot.last_write() == 2
    history_rows = rows(
        warehouse.postpaid_view_history.read(), "data_dt", "run_dt", "subscriber_id"
    )
    assert history_rows == [
        (jan(28), jan(29), 1),
        (jan(30), jan(31), 1),
        (jan(30), jan(31), 2),
    ]
    with pytest.raises(ValueError, match="backfill"):
        plans.postpaid_view(spark, lake.root, warehouse.root, jan(29))


def test_chunked_backfill_matches_daily_runs(spark, awkward_lake, warehouse):
    for day in (28, 29, 30, 31):
        plans.postpaid_view(spark, awkward_lake, warehouse.root, jan(day))
    backfill_warehouse = Warehouse(spark)
    for start_day, end_day in ((28, 29), (29, 31)):
        plans.view_history_backfill(
            spark, awkward_lake, backfill_warehouse.root, jan(start_day), jan(end_day)
        )

    expected = rows(warehouse.postpaid_view_history.read())
    assert rows(backfill_warehouse.postpaid_view_history.read()) == expected


@pytest.mark.parametrize(
    "job",
    [
        plans.publish_market,
        plans.upsert_subscribers,
        plans.status_history,
        plans.fixed_view,
    ],
)
def test_job_is_idempotent(spark, awkward_lake, warehouse, job):
    first_run_rows = rows(job(spark, awkward_lake, warehouse.root).drop("outcome"))
    assert (
        rows(job(spark, awkward_lake, warehouse.root).drop("outcome")) == first_run_rows
    )


def test_feedback_is_loaded_exactly_once_after_failure_and_replay(
    spark, lake, warehouse, monkeypatch
):
    lake.add(
        "response_history",
        [{"feed": "onboarding", "response_id": 1, "code": " old"}] * 2,
    )
    lake.deliver(
        ONBOARDING_PATH,
        jan_timestamp(31),
        ["header", "1,5,,resent", "2,5,,done", "2,5,,again", "3,x,,"],
    )
    lake.deliver(CALL_RECORDS_PATH, jan_timestamp(31), ["header", "1,2,3,"])

    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(feedback, "reload_staging", raise_outage)
        plans.fixed_feedback_history(spark, lake.root, warehouse.root)
    for added in (True, False):
        history_df = plans.fixed_feedback_history(spark, lake.root, warehouse.root)
        expected = [(1, " old", False), (2, "DONE", added)]
        assert rows(history_df, "response_id", "code", "added") == expected

    assert values(warehouse.rejected_lines.read(), "line_text") == ["3,x,,"]
    assert len(list(Path(warehouse.folder("backups/files")).rglob("*.txt"))) == 2


def test_run_without_files_clears_staging_only_for_its_product(spark, lake, warehouse):
    lake.deliver(ONBOARDING_PATH, jan_timestamp(31), ["header", "1,5,,done"])
    lake.deliver(
        COLLECTIONS_POSTPAID_PATH, jan_timestamp(31), ["header", "5,1,,paid,,"]
    )
    plans.postpaid_feedback_history(spark, lake.root, warehouse.root)
    plans.fixed_feedback_history(spark, lake.root, warehouse.root)
    assert values(warehouse.staged_feedback.read(), "product") == ["fixed", "postpaid"]

    plans.fixed_feedback_history(spark, lake.root, warehouse.root, jan(30))
    assert values(warehouse.staged_feedback.read(), "product") == ["postpaid"]


def test_postpaid_view_includes_loaded_feedback(spark, lake, warehouse):
    lake.add_snapshot("POSTPAID", jan(30), {5: {}})
    lake.deliver(
        COLLECTIONS_POSTPAID_PATH,
        jan_timestamp(31),
        ["header", "5,1,2024-01-30 10:00:00,paid,,"],
    )
    plans.postpaid_feedback_history(spark, lake.root, warehouse.root)
    assert values(
        plans.postpaid_view(spark, lake.root, warehouse.root), "last_code"
    ) == ["PAID"]


def test_recharge_catch_up_loads_each_date_after_watermark_once(spark, lake, warehouse):
    def add_recharges(*date_keys: int) -> None:
        timestamps = {"ts": jan_timestamp(1), "arrived_at": jan_timestamp(1)}
        lake.add(
            "recharges",
            [{"recharge_id": key, "day_key": key} | timestamps for key in date_keys],
        )

    def run_catch_up() -> list[tuple]:
        return rows(
            plans.recharge_catch_up(spark, lake.root, warehouse.root),
            "dt",
            "days_behind",
        )

    add_recharges(20240110, 20240110, 99999999)
    assert run_catch_up() == [(jan(10), None)]
    add_recharges(20240109, 20240111, 20240113)
    assert run_catch_up() == [(jan(11), 3), (jan(13), 3)]
    assert run_catch_up() == []
    assert values(warehouse.landed_recharges.read(), "dt") == [
        jan(10),
        jan(11),
        jan(13),
    ]
    assert values(warehouse.undated_recharges.read(), "day_key") == [99999999]


def test_copy_events_loads_late_events_within_lookback_window(spark, lake, warehouse):
    def run_copy_events() -> list[tuple]:
        return rows(
            plans.copy_events(spark, lake.root, warehouse.root), "event_id", "added"
        )

    lake.add("account_events", [{"event_id": 1, "ts": jan_timestamp(24)}] * 2)
    assert run_copy_events() == [(1, True)]
    late_events = [
        {"event_id": 2, "ts": jan_timestamp(24)},
        {"event_id": 3, "ts": jan_timestamp(23, "23:59")},
    ]
    lake.add("account_events", late_events)
    assert run_copy_events() == [(1, False), (2, True)]
    assert run_copy_events() == [(1, False), (2, False)]
