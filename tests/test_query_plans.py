"""Tests for the physical plan properties that reports and jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from subscriber_mart import plans, reports, streaming
from subscriber_mart.operators.freshness import rows_after_watermark
from subscriber_mart.sources.lake import Lake
from tests.support import jan_timestamp, capture_executed_plans, jan, rows

CROSS_JOIN_OR_PYTHON_UDF_PATTERN = (
    "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", reports.__all__)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_lake, tmp_path, name):
    executed_plans = capture_executed_plans(
        spark, tmp_path, lambda: getattr(reports, name)(spark, sample_lake)
    )
    assert not re.search(
        rf"{CROSS_JOIN_OR_PYTHON_UDF_PATTERN}|ReadSchema: .*(remark|link_url)",
        "".join(executed_plans),
    )
    assert "SinglePartition" not in executed_plans[-1]


@pytest.mark.parametrize("job", [plans.whole_day_run, streaming.ingest_on_arrival])
def test_jobs_and_streams_avoid_python_udfs_and_cross_joins(
    spark, awkward_lake, tmp_path, job
):
    executed_plans = capture_executed_plans(
        spark, tmp_path, lambda: job(spark, awkward_lake)
    )
    assert len(executed_plans) > 5 and not re.search(
        CROSS_JOIN_OR_PYTHON_UDF_PATTERN, "".join(executed_plans)
    )


def test_incremental_daily_refresh_scans_full_history_once(
    spark, lake, warehouse, tmp_path
):
    def add_snapshots_and_refresh(day: int):
        for market in ("FIXED", "POSTPAID", "PREPAID"):
            lake.add_snapshot(market, jan(day), {1: {"status": str(day)}})
        return plans.daily_refresh(
            spark, lake.root, warehouse.root, jan_timestamp(day + 1)
        )

    add_snapshots_and_refresh(29)
    executed_plans = capture_executed_plans(
        spark, tmp_path, lambda: add_snapshots_and_refresh(30)
    )

    def find_scans(table: str, query_plans: list[str] = executed_plans) -> list[str]:
        return re.findall(rf"Location: .*{table}.*\n((?:.+\n)+)", "".join(query_plans))

    full_scans = [
        s
        for s in find_scans("subscriber_snapshots")
        if not re.search(r"(EqualTo|In)\(dt", s)
    ]
    assert len(full_scans) == 1 and "struct<market:string,dt:date>" in full_scans[0]
    assert (
        len(
            find_scans(
                "subscriber_snapshots",
                [p for p in executed_plans if "max_by(balance" in p],
            )
        )
        == 3
    )
    assert len(find_scans("archive/postpaid_snapshots/write=00000001")) == 1


def test_snapshot_fallback_pushes_down_date_filters(spark, sample_lake, plan_of):
    plan = plan_of(reports.snapshot_fallback(spark, sample_lake))
    assert re.search(r"PushedFilters: .*EqualTo\(dt,2024-01-2\d\)", plan)


def test_timestamp_and_watermark_filters_are_pushed_down(spark, sample_lake, plan_of):
    summary_df = reports.topup_summary(spark, sample_lake)
    assert re.search(r"PushedFilters: .*LessThan\(ts", plan_of(summary_df))
    incremental_df = rows_after_watermark(
        Lake(spark, sample_lake).read("recharges"), "day_key", jan(29)
    )
    assert "GreaterThan(day_key,20240129)" in plan_of(incremental_df)


def test_date_partitioned_lake_uses_partition_pruning(
    spark, sample_lake, plan_of, tmp_path
):
    snapshots_df = Lake(spark, sample_lake).read("subscriber_snapshots")
    snapshots_df.write.partitionBy("dt").parquet(
        str(tmp_path / "subscriber_snapshots.parquet")
    )
    result_df = reports.snapshot_fallback(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: .*dt#\d+", plan_of(result_df))
    assert rows(result_df) == rows(reports.snapshot_fallback(spark, sample_lake))


def test_stage_offers_applies_top_n_limit_before_window_shuffle(
    spark, sample_lake, plan_of
):
    assert "row_number(), 3, Partial" in plan_of(
        reports.stage_offers(spark, sample_lake)
    )


def test_each_csv_line_is_parsed_once(spark, sample_lake, plan_of):
    num_schemas = 2
    assert (
        plan_of(reports.call_response_rates(spark, sample_lake)).count("from_csv(")
        == num_schemas
    )


@pytest.mark.parametrize("subscribers", [200, 600])
def test_snapshot_quality_bounds_rows_per_shuffle_partition(
    spark, lake, plan_of, subscribers
):
    lake.add_snapshot("FIXED", jan(3), dict.fromkeys(range(subscribers), {}))
    for _ in range(2):
        lake.add_snapshot("FIXED", jan(3), {0: {}, None: {}})
    result_df = reports.snapshot_quality(spark, lake.root, rows_per_task=20)

    partition_counts = re.findall(
        r"hashpartitioning\(.*(?:row|subscriber)_id.*, (\d+)\)", plan_of(result_df)
    )
    assert len(partition_counts) == 2 and all(
        int(count) >= subscribers / 20 for count in partition_counts
    )
    assert rows(result_df) == [
        ("FIXED", jan(3), subscribers + 4, 0, subscribers, 1, 2, 0, 0, 0)
    ]
