from datetime import date
from pathlib import Path

import pytest

from subscriber_mart import plans
from subscriber_mart.errors import DataQualityError
from subscriber_mart.filesystem import OwnedDirectory
from subscriber_mart.sinks.archives import archive_lines
from subscriber_mart.sinks.backups import BackupPair, verify_backups
from subscriber_mart.sinks.tables import AppendTable
from subscriber_mart.sources.lake import Lake
from tests.support import jan_timestamp, create_df, jan, rows, sql_rows, values

PREPAID_ROWS_SQL = """
    WITH snapshots AS (FROM subscriber_snapshots WHERE market = 'PREPAID' AND dt <= '2024-01-31')
    SELECT 'snapshot', count(*) FROM snapshots WHERE dt = (SELECT max(dt) FROM snapshots)
    UNION ALL
    SELECT 'plans', count(*) FROM rate_plans WHERE market = 'PREPAID'
    UNION ALL
    SELECT lower(kind), count(event_id)
    FROM (VALUES ('LOWBALANCE'), ('ADJUSTMENT'), ('TOPUP')) kinds (kind)
    LEFT JOIN (FROM account_events WHERE ts::DATE = '2024-01-30') USING (kind)
    GROUP BY kind"""
POSTPAID_ROWS_SQL = """
    WITH days AS (
        SELECT dt, count(*) FROM subscriber_snapshots
        WHERE market = 'POSTPAID' AND dt <= '2024-01-31' GROUP BY dt
    )
    SELECT 'snapshot', * FROM days QUALIFY dt = max(dt) OVER ()
    UNION ALL
    SELECT 'plans', DATE '2024-01-31', count(*) FROM rate_plans
    WHERE market = 'POSTPAID' GROUP BY market
    UNION ALL
    SELECT 'safekeeping', * FROM days
    QUALIFY dt >= '2024-01-25' OR dt = max(dt) OVER (PARTITION BY last_day(dt))"""


@pytest.mark.parametrize("which_lake", ["sample_lake", "awkward_lake", "empty_lake"])
def test_backups_contain_expected_rows(request, spark, which_lake):
    lake_dir = request.getfixturevalue(which_lake)
    prepaid = plans.prepaid_backups(spark, lake_dir)
    postpaid = plans.postpaid_backups(spark, lake_dir)
    assert rows(prepaid, "dataset", "backup_rows") == sql_rows(
        lake_dir, PREPAID_ROWS_SQL
    )
    assert rows(postpaid, "dataset", "data_dt", "backup_rows") == sql_rows(
        lake_dir, POSTPAID_ROWS_SQL
    )
    for report in (prepaid, postpaid):
        source_stats = rows(report, "dataset", "source_rows", "source_checksum")
        assert source_stats == rows(report, "dataset", "backup_rows", "backup_checksum")


@pytest.mark.parametrize(
    "damaged",
    [
        pytest.param([(1, None), (1, None)], id="row lost"),
        pytest.param([(1, None), (2, 3), (2, 3)], id="another row repeated"),
        pytest.param([(1, None), (None, 1), (2, 3)], id="value in the next column"),
    ],
)
def test_corrupt_backup_fails_verification(spark, damaged):
    source_df = create_df(spark, "a INT, b INT", [(1, None), (1, None), (2, 3)])
    with pytest.raises(DataQualityError, match="plans"):
        verify_backups(
            [
                BackupPair(
                    "plans",
                    source_df,
                    create_df(spark, "a INT, b INT", damaged),
                    jan(31),
                )
            ]
        )


def test_rerun_overwrites_only_backup_for_run_date(spark, lake, warehouse):
    lake.add_snapshot("POSTPAID", date(2023, 12, 1), {1: {}})
    lake.add_snapshot("POSTPAID", date(2023, 12, 2), {1: {}})
    lake.add_snapshot("POSTPAID", jan(29), {1: {}})
    plans.postpaid_backups(spark, lake.root, warehouse.root, jan(30))
    month_end_df = warehouse.safekept_snapshots.read_partition(date(2023, 12, 2))
    plans.postpaid_backups(spark, lake.root, warehouse.root, jan(31))
    lake.add_snapshot("POSTPAID", jan(29), {2: {}})
    plans.postpaid_backups(spark, lake.root, warehouse.root, jan(31))

    backups = rows(warehouse.snapshot_backups.read(), "backup_dt", "subscriber_id")
    assert backups == [(jan(30), 1), (jan(31), 1), (jan(31), 2)]
    retained_dates = values(warehouse.safekept_snapshots.read(), "dt")
    assert retained_dates == [date(2023, 12, 2), jan(29), jan(29)]
    assert set(month_end_df.inputFiles()) < set(
        warehouse.safekept_snapshots.read().inputFiles()
    )


def test_retention_drops_expired_snapshots(spark, lake, warehouse):
    for day in (date(2023, 12, 30), *map(jan, (18, 24, 25, 30))):
        lake.add_snapshot("POSTPAID", day, {1: {}})
    for run_day, retained_days in ((24, (18, 24)), (25, (24, 25)), (31, (25, 30))):
        report = plans.postpaid_backups(spark, lake.root, warehouse.root, jan(run_day))
        expected = [date(2023, 12, 30), *map(jan, retained_days)]
        assert values(warehouse.safekept_snapshots.read(), "dt") == expected
        assert values(report.filter("dataset = 'safekeeping'"), "data_dt") == expected


def test_rearchiving_one_day_preserves_other_partitions(spark, lake, warehouse):
    lake.add(
        "account_events",
        [{"event_id": d, "kind": "TOPUP", "ts": jan_timestamp(d)} for d in (29, 30)],
    )
    plans.archive_events(spark, lake.root, warehouse.root)
    lake.add(
        "account_events",
        [{"event_id": -d, "kind": "TOPUP", "ts": jan_timestamp(d)} for d in (29, 30)],
    )
    totals = plans.archive_events(spark, lake.root, warehouse.root, days=1)
    assert rows(totals, "dt", "row_count") == [(jan(29), 1), (jan(30), 2)]


def test_rearchiving_appends_only_new_deliveries(spark, lake, warehouse):
    lake.deliver("offers/offers.csv", jan_timestamp(30, "08:00"), ["a", "", "ñ"])
    plans.archive_deliveries(spark, lake.root, warehouse.root)
    lake.deliver("offers/offers.csv", jan_timestamp(30, "09:00"), ["b"])
    sizes = plans.archive_deliveries(spark, lake.root, warehouse.root)
    assert rows(sizes, "archived_lines", "archived_bytes") == [(1, 1), (3, 3)]


def test_inbox_is_deleted_only_after_archive_is_verified(
    spark, lake, warehouse, monkeypatch
):
    lake.deliver("offers/offers.csv", jan_timestamp(30), ["a", "b"])
    lines = Lake(spark, lake.root).read("delivery_lines")
    archive = warehouse.delivery_archive
    inbox = OwnedDirectory(spark, warehouse.folder("inbox"), "fetch-")

    def lossy_append(df, audit):
        return AppendTable.append(archive, df.limit(1), audit)

    with monkeypatch.context() as patch, pytest.raises(DataQualityError):
        patch.setattr(archive, "append", lossy_append)
        archive_lines(lines, archive, consume=inbox)
    assert Path(inbox.path).exists()
    assert not archive.exists()

    archive_lines(lines, archive, consume=inbox)
    assert not Path(inbox.path).exists()
    assert values(archive.read(), "line_text") == ["a", "b"]
