"""History tables must reflect replaced, corrected, late-arriving and deleted snapshots."""

from itertools import count

import pytest

from subscriber_mart import plans
from subscriber_mart.plans import histories
from tests.support import SimulatedOutage, LakeBuilder, raise_outage, jan, rows, values


@pytest.fixture
def lake_of(tmp_path):
    """Return a factory that builds a new lake from one postpaid subscriber's daily statuses.

    The plan ID is derived from the status, so each status change is also a plan change.
    """
    lake_ids = count()

    def build_lake(status_by_day: dict[int, str]) -> str:
        lake = LakeBuilder(tmp_path / f"lake-{next(lake_ids)}")
        for day, status in status_by_day.items():
            lake.add_snapshot(
                "POSTPAID", jan(day), {1: {"status": status, "plan_id": ord(status)}}
            )
        return lake.root

    return build_lake


def test_same_size_snapshot_replacement_updates_mart(spark, lake_of, warehouse):
    plans.postpaid_mart(
        spark, lake_of({10: "A", 11: "A", 12: "A", 13: "C"}), warehouse.root
    )
    updated_lake = lake_of({10: "A", 11: "B", 12: "A", 13: "C"})
    profiles_df = plans.postpaid_mart(spark, updated_lake, warehouse.root)
    assert values(profiles_df, "plan_changes") == [3]
    assert values(warehouse.status_history.read(), "valid_from") == [
        *map(jan, range(10, 14))
    ]


def test_restatement_reports_changed_ranges_and_is_atomic(
    spark, lake_of, warehouse, monkeypatch
):
    plans.restate_history(
        spark, lake_of({1: "A", 2: "B", 4: "A", 5: "C"}), warehouse.root
    )
    original_rows = rows(warehouse.status_history.read())
    corrected_lake = lake_of({1: "A", 4: "A", 5: "C"})
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(histories, "range_differences", raise_outage)
        plans.restate_history(spark, corrected_lake, warehouse.root)
    assert rows(warehouse.status_history.read()) == original_rows

    diff_df = plans.restate_history(spark, corrected_lake, warehouse.root)
    assert rows(diff_df, "difference", "valid_from", "valid_to") == [
        ("ADDED", jan(1), jan(5)),
        ("REMOVED", jan(1), jan(2)),
        ("REMOVED", jan(2), jan(4)),
        ("REMOVED", jan(4), jan(5)),
    ]
    assert rows(plans.restate_history(spark, corrected_lake, warehouse.root)) == []
    assert values(warehouse.status_history.read(), "status") == ["A", "C"]


def test_unchanged_snapshots_in_new_files_are_not_restaged(
    spark, lake_of, warehouse, monkeypatch
):
    staged_dates = []
    original_stage_after = histories.stage_after

    def spy_stage_after(ranges_df, snapshots_df):
        staged_dates.extend(values(snapshots_df, "dt"))
        return original_stage_after(ranges_df, snapshots_df)

    monkeypatch.setattr(histories, "stage_after", spy_stage_after)
    for _ in range(2):
        plans.restate_history(spark, lake_of({1: "A", 2: "A", 3: "B"}), warehouse.root)
    assert staged_dates == [jan(3)]
