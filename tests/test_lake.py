"""Jobs must return the same results for partitioned and unpartitioned lake tables."""

import pytest

from subscriber_mart import plans, reports, streaming
from subscriber_mart.sources.lake import Lake
from tests.support import rows


@pytest.fixture(scope="module")
def small_lake(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def partitioned_lake(spark, small_lake, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("partitioned")
    for table, partition_col in (
        ("subscriber_snapshots", "dt"),
        ("published_view", "data_dt"),
    ):
        writer = Lake(spark, small_lake).read(table).write.partitionBy(partition_col)
        writer.parquet(f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        plans.fixed_snapshot_intake,
        reports.detect_churn,
        streaming.stream_status_history,
    ],
)
def test_partitioning_does_not_change_results(spark, small_lake, partitioned_lake, job):
    assert rows(job(spark, partitioned_lake)) == rows(job(spark, small_lake))
