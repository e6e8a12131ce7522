"""Streaming jobs must produce the same tables regardless of micro-batch boundaries or restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from subscriber_mart import filesystem, reports, streaming
from subscriber_mart.sinks.tables import COMMIT_MARKER
from subscriber_mart.streaming import inbox
from tests.support import (
    SimulatedOutage,
    jan_timestamp,
    raise_outage,
    jan,
    rows,
    values,
)

# Each streaming job's source table and a SQL expression assigning each row to one of three batches.
# Where arrival order does not matter, hashing spreads duplicate rows across batches.
BATCH_BY_HASH_SQL = "hash(row_number() OVER ()) % 3"
BATCH_BY_DELIVERY_SQL = (
    "(delivered_at > '2024-01-26')::INT + (delivered_at > '2024-01-31 10:00')::INT"
)
BATCH_SPLITS_BY_JOB = {
    "stream_freshness": ("feed_loads", BATCH_BY_HASH_SQL),
    "stream_latest_scores": ("model_scores", BATCH_BY_HASH_SQL),
    "stream_recharges": ("recharges", BATCH_BY_HASH_SQL),
    "stream_event_totals": ("account_events", BATCH_BY_HASH_SQL),
    "stream_low_balance_episodes": ("account_events", BATCH_BY_HASH_SQL),
    "stream_status_history": (
        "subscriber_snapshots",
        "(dt > '2024-01-14')::INT + (dt > '2024-01-28')::INT",
    ),
    "stream_feedback_history": ("delivery_lines", BATCH_BY_DELIVERY_SQL),
    "ingest_on_arrival": ("delivery_lines", BATCH_BY_DELIVERY_SQL),
}


def fail_after_next_write(patch: pytest.MonkeyPatch) -> None:
    """Inject a failure after the next table write commits but before its batch is checkpointed."""
    original_touch = filesystem.touch

    def touch_and_fail(spark, path: str) -> None:
        original_touch(spark, path)
        if path.endswith(COMMIT_MARKER):
            raise_outage()

    patch.setattr(filesystem, "touch", touch_and_fail)


def test_snapshot_replay_is_idempotent(spark, lake, warehouse):
    for day, status in ((1, "A"), (2, "B"), (3, "A"), (2, "B")):
        lake.add_snapshot("FIXED", jan(day), {1: {"status": status}})
        history_df = streaming.stream_status_history(spark, lake.root, warehouse.root)
    assert values(history_df, "valid_from") == [jan(1), jan(2), jan(3)]


def test_history_matches_batch_result_after_late_correction(spark, lake, warehouse):
    for day, status in ((1, "A"), (2, "A"), (3, "A"), (2, "B")):
        lake.add_snapshot("FIXED", jan(day), {1: {"status": status}})
        history_df = streaming.stream_status_history(spark, lake.root, warehouse.root)
    assert rows(history_df, "valid_from", "valid_to", "status") == [
        (jan(1), jan(2), "A"),
        (jan(2), jan(3), "B"),
        (jan(3), None, "A"),
    ]


def test_feed_becomes_stale_without_new_input(spark, lake, warehouse):
    feed_load = {"feed": "base", "data_day": "2024-01-20"}
    lake.add(
        "feed_loads", [feed_load | {"side": "SOURCE"}, feed_load | {"side": "TARGET"}]
    )
    for day, expected_state in ((21, 2), (22, 0)):
        freshness_df = streaming.stream_freshness(
            spark, lake.root, warehouse.root, jan(day)
        )
        assert rows(freshness_df, "loads", "state") == [(1, expected_state)]


def test_ingests_restored_file_with_old_modification_time(spark, lake, warehouse):
    timestamps = {"ts": jan_timestamp(1), "arrived_at": jan_timestamp(1)}
    lake.add("recharges", [{"recharge_id": 1} | timestamps])
    streaming.stream_recharges(spark, lake.root, warehouse.root)
    lake.add("recharges", [{"recharge_id": 2} | timestamps])
    os.utime(
        max(Path(lake.root, "recharges.parquet").iterdir()),
        (jan_timestamp(1).timestamp(),) * 2,
    )
    landed_df = streaming.stream_recharges(spark, lake.root, warehouse.root)
    assert values(landed_df, "recharge_id") == [1, 2]


def test_sentinel_timestamps_do_not_block_stream_or_double_count(
    spark, lake, warehouse
):
    micros_per_year = 31_556_952 * 10**6
    years = (1, 1582.775, 12_024)
    event = {"subscriber_id": 1, "kind": "LOWBALANCE"}
    events = [
        event | {"event_id": event_id, "ts": ts, "arrived_at": ts}
        for event_id, ts in enumerate(
            int((year - 1970) * micros_per_year) for year in years
        )
    ]
    for _ in range(2):
        lake.add("account_events", events)
        episodes_df = streaming.stream_low_balance_episodes(
            spark, lake.root, warehouse.root
        )
    assert values(episodes_df, "event_count") == [1, 1, 1]
    assert reports.low_balance_conversion(spark, lake.root).count() == 3


def test_out_of_order_event_merges_two_episodes(spark, lake, warehouse):
    def ingest_event(event_id: int, ts, arrived_at) -> list[tuple]:
        event = {"event_id": event_id, "subscriber_id": 1, "kind": "LOWBALANCE"}
        lake.add("account_events", [event | {"ts": ts, "arrived_at": arrived_at}])
        episodes_df = streaming.stream_low_balance_episodes(
            spark, lake.root, warehouse.root
        )
        return rows(episodes_df, "started_at", "ended_at", "event_count")

    evening = jan_timestamp(9, "18:00")
    midnight = jan_timestamp(10)
    morning = jan_timestamp(10, "06:00")
    ingest_event(1, evening, evening)
    assert ingest_event(2, morning, morning) == [
        (evening, evening, 1),
        (morning, morning, 1),
    ]
    assert ingest_event(3, midnight, jan_timestamp(13)) == [(evening, morning, 3)]
    assert ingest_event(4, midnight, jan_timestamp(13, "00:01")) == [
        (evening, morning, 3)
    ]
    assert values(warehouse.set_aside_events.read(), "event_id") == [4]


def test_event_totals_are_independent_of_micro_batch_size(spark, lake, warehouse):
    for event_id in (1, 2, 1):
        lake.add(
            "account_events",
            [
                {
                    "event_id": event_id,
                    "ts": jan_timestamp(1),
                    "arrived_at": jan_timestamp(20),
                }
            ],
        )
    totals_df = streaming.stream_event_totals(
        spark, lake.root, warehouse.root, files_per_batch=1
    )
    assert rows(totals_df, "hour_start", "event_count", "late_events") == [
        (jan_timestamp(1), 2, 2)
    ]
    assert warehouse.landed_events.last_write() > 2


@pytest.fixture
def offer_inbox(lake, warehouse) -> Path:
    lake.add_snapshot("PREPAID", jan(20), {1: {}})
    lake.deliver("offers/offers.csv", jan_timestamp(29), ["header", "1,5,0.50"])
    return Path(warehouse.folder("inbox/offer_stream"))


def test_deliveries_with_same_filename_are_each_staged_backed_up_and_removed(
    spark, lake, warehouse, offer_inbox
):
    streaming.ingest_on_arrival(spark, lake.root, warehouse.root)
    lake.deliver("offers/offers.csv", jan_timestamp(30), ["header", "1,6,0.10", "1,7"])
    staged_df = streaming.ingest_on_arrival(spark, lake.root, warehouse.root)

    assert rows(staged_df, "delivered_at", "offer_id") == [
        (jan_timestamp(29), 5),
        (jan_timestamp(30), 6),
    ]
    backup_df = warehouse.consumed_deliveries("offer_stream").read()
    assert values(backup_df, "delivery_dt") == [jan(29)] * 2 + [jan(30)] * 3
    assert values(warehouse.rejected_lines.read(), "line_text") == ["1,7"]
    assert list(offer_inbox.iterdir()) == []


def test_failed_backup_leaves_delivery_in_inbox(
    spark, lake, warehouse, offer_inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated outage"
    ):
        patch.setattr(inbox, "archive_lines", raise_outage)
        streaming.ingest_on_arrival(spark, lake.root, warehouse.root)
    assert len(list(offer_inbox.rglob("*.txt"))) == 1

    assert values(
        streaming.ingest_on_arrival(spark, lake.root, warehouse.root), "offer_id"
    ) == [5]
    assert warehouse.consumed_deliveries("offer_stream").read().count() == 2
    assert list(offer_inbox.iterdir()) == []


def test_backlog_is_batched_without_splitting_deliveries(
    spark, lake, warehouse, offer_inbox
):
    for day in (30, 31):
        lake.deliver(
            "offers/offers.csv", jan_timestamp(day), ["header", f"1,{day},0.10"]
        )
    streaming.ingest_on_arrival(
        spark, lake.root, warehouse.root, deliveries_per_batch=2
    )
    staged_rows = rows(warehouse.delivered_offers.read(), "load", "offer_id")
    assert staged_rows == [("0", 5), ("0", 30), ("1", 31)]


def test_partially_processed_batch_is_staged_exactly_once(
    spark, lake, warehouse, offer_inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            "subscriber_mart.plans.file_loads.FileLoad.set_aside", raise_outage
        )
        streaming.ingest_on_arrival(spark, lake.root, warehouse.root)
    assert values(
        streaming.ingest_on_arrival(spark, lake.root, warehouse.root), "offer_id"
    ) == [5]


def test_ignores_files_from_interrupted_fetch(
    spark, lake, warehouse, offer_inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(filesystem, "touch", raise_outage)
        streaming.ingest_on_arrival(spark, lake.root, warehouse.root)
    [partial_copy] = offer_inbox.rglob("*.txt")
    partial_copy.with_name("part-extra.txt").write_text("header\n1,9,0.90\n")

    assert values(
        streaming.ingest_on_arrival(spark, lake.root, warehouse.root), "offer_id"
    ) == [5]
