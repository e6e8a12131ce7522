"""Test that incremental loads touch only affected data and compaction preserves every row."""

import random

import pytest

from subscriber_mart import plans, streaming
from subscriber_mart.errors import DataQualityError
from subscriber_mart.sinks.tables import AppendTable
from tests.support import jan_timestamp, create_df, jan, money, rows, values

FILE_COUNT_COLUMNS = ("dt", "files_before", "files_after")


@pytest.fixture
def load(spark, lake, warehouse):
    """Return a function that ingests one recharge per day key, all with the same arrival day."""
    rng = random.Random(0)

    def ingest_recharges(arrival_day: int, *day_keys: int | None) -> None:
        defaults = {
            "ts": jan_timestamp(1),
            "arrived_at": jan_timestamp(arrival_day),
            "amount": money(1),
        }
        recharges = (
            {"recharge_id": rng.getrandbits(60), "day_key": key} for key in day_keys
        )
        lake.add("recharges", [defaults | recharge for recharge in recharges])
        streaming.stream_recharges(spark, lake.root, warehouse.root)

    return ingest_recharges


def test_compacts_only_fragmented_partitions_and_allows_later_loads(
    spark, warehouse, load
):
    landing = warehouse.landed_recharges
    load(2, 20240101, 20240102, None)
    load(3, 20240101, 99999999)
    rows_before = rows(landing.read())
    files_before = landing.read_partition(jan(2)).inputFiles()

    report = plans.compact_landing(spark, warehouse.root)
    assert rows(report, *FILE_COUNT_COLUMNS, "loads") == [
        (None, 2, 1, 2),
        (jan(1), 2, 1, 2),
        (jan(2), 1, 1, 1),
    ]
    assert rows(report, "dt", "checksum_before") == rows(report, "dt", "checksum_after")
    assert rows(landing.read()) == rows_before
    assert landing.read_partition(jan(2)).inputFiles() == files_before

    last_write = landing.last_write()
    assert values(plans.compact_landing(spark, warehouse.root), "files_before") == [
        1,
        1,
        1,
    ]
    assert landing.last_write() == last_write
    load(4, 20240101)
    assert landing.read_partition(jan(1)).count() == 3


def test_large_partition_is_split_by_target_file_size(spark, warehouse, load):
    for arrival_day in (2, 3, 4):
        load(arrival_day, *[20240101] * 2_000)
    sizes = warehouse.landed_recharges.read().select(
        "_metadata.file_path", "_metadata.file_size"
    )
    total_bytes = sum(size for _, size in rows(sizes.distinct()))
    report = plans.compact_landing(
        spark, warehouse.root, target_bytes=total_bytes * 6 // 10
    )
    assert rows(report, *FILE_COUNT_COLUMNS, "row_count") == [(jan(1), 3, 2, 6_000)]


def test_compaction_that_loses_rows_is_not_committed(
    spark, warehouse, load, monkeypatch
):
    load(2, 20240101)
    load(3, 20240101)
    original_merge = AppendTable.merge

    def lossy_merge(table, merged_df, audit):
        return original_merge(table, merged_df.limit(1), audit)

    monkeypatch.setattr(AppendTable, "merge", lossy_merge)
    with pytest.raises(DataQualityError, match="2024-01-01"):
        plans.compact_landing(spark, warehouse.root)
    assert warehouse.landed_recharges.read().count() == 2


def test_batch_lists_only_files_in_matching_partitions(spark, warehouse, load):
    load(2, *range(20240101, 20240121))
    batch_df = create_df(spark, "dt DATE", [(jan(7),)])
    [file] = warehouse.landed_recharges.read_partitions_of(batch_df).inputFiles()
    assert "dt=2024-01-07" in file


def test_score_batches_are_written_incrementally_until_merged(spark, lake, warehouse):
    def ingest_scores(day: int, subscriber_ids: range) -> list:
        score = {
            "score_id": day,
            "score": money(day / 10),
            "scored_at": jan_timestamp(day),
        }
        lake.add(
            "model_scores",
            [
                score | {"subscriber_id": subscriber_id}
                for subscriber_id in subscriber_ids
            ],
        )
        latest_df = streaming.stream_latest_scores(
            spark, lake.root, warehouse.root, merge_after=2
        )
        return values(latest_df, "score_id")

    table = warehouse.latest_scores
    ingest_scores(2, range(100))
    assert ingest_scores(3, range(1)) == [2] * 99 + [3]
    assert table.read_loads(after_write=1).count() == 1
    assert (
        ingest_scores(1, range(1)) == values(table.read(), "score_id") == [2] * 99 + [3]
    )


def test_new_snapshot_does_not_rewrite_closed_history_ranges(spark, lake, warehouse):
    closed_range_files = []
    for status_by_day in ({1: "A", 2: "B"}, {3: "C"}):
        for day, status in status_by_day.items():
            lake.add_snapshot("FIXED", jan(day), {1: {"status": status}})
        history = streaming.stream_status_history(spark, lake.root, warehouse.root)
        closed_range_files.append(
            warehouse.line_history.read_partition(jan(2)).inputFiles()
        )
    assert closed_range_files[0] == closed_range_files[1] != []
    assert values(history, "status") == ["A", "B", "C"]
