from pathlib import Path

import pytest
from pyspark.sql import functions as F

from subscriber_mart import filesystem
from subscriber_mart.sinks.tables import (
    AppendTable,
    PublishedTable,
    Table,
    VersionedTable,
)
from tests.support import SimulatedOutage, raise_outage, create_df, jan, rows

SCHEMA = "market STRING, value BIGINT"


@pytest.fixture
def records(spark):
    return lambda *pairs: create_df(spark, SCHEMA, list(pairs))


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that fails a task after some of its rows have been written."""
    value = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("disk on fire")
    )
    return spark.range(100, numPartitions=4).withColumns(
        {"market": F.lit("A"), "value": value}
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    for table_cls in (Table, AppendTable, VersionedTable, PublishedTable):
        table = table_cls(spark, str(tmp_path / "missing"), SCHEMA, ["market"])
        assert (table.read().columns, table.read().count()) == (["market", "value"], 0)


def test_partition_can_be_overwritten_with_empty_dataframe(spark, tmp_path, records):
    table = Table(spark, str(tmp_path), SCHEMA, ["market"])
    table.replace(records(("A", 1), ("B", 2), ("C", 3)))
    table.replace_partition(records(), market="A")
    table.replace_partitions(records(("B", 4)))
    assert rows(table.read()) == [("B", 4), ("C", 3)]


def test_partition_spec_requires_leading_partition_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path), f"{SCHEMA}, dt DATE", ["market", "dt"])
    with pytest.raises(ValueError, match="do not lead"):
        table.read_partition(dt=jan(1))


def test_rejects_path_traversal_in_partition_value(spark, tmp_path, records):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["market"])
    with pytest.raises(ValueError, match="cannot name a partition"):
        table.replace_partition(records(), market="A/../../other")


def test_replace_partition_does_not_rewrite_other_partitions(spark, tmp_path, records):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["market"])
    table.replace(records(("A", 1), ("B", 2), ("", 3), ("a/b=ñ ", 4)))
    original_files = table.read_partition("B").inputFiles()

    table.replace_partition(
        table.read_partition("A").withColumn("value", F.lit(9)), "A"
    )
    assert rows(table.read()) == [("", 3), ("A", 9), ("B", 2), ("a/b=ñ ", 4)]
    table.replace_partition(records(), "A")
    assert rows(table.read_partition("A")) == []
    assert table.read_partition("B").inputFiles() == original_files
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "market_folder=A"
    ] * 2


def test_full_overwrite_drops_partitions_missing_from_input(spark, tmp_path, records):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["market"])
    table.replace(records(("A", 1), ("a/b", 2)))
    table.replace(records(("C", 3)))
    assert rows(table.read()) == [("C", 3)]


@pytest.mark.parametrize("kind", [Table, VersionedTable, PublishedTable])
def test_supports_arbitrary_strings_as_partition_values(spark, tmp_path, records, kind):
    pairs = [
        (market, 1) for market in ("", "__HIVE_DEFAULT_PARTITION__", "nul\0", "ñ" * 500)
    ]
    table = kind(spark, str(tmp_path / "table"), SCHEMA, ["market"])
    assert rows(table.replace(records(*pairs))) == pairs


def test_recovers_interrupted_partition_swap(spark, tmp_path, records, monkeypatch):
    table = PublishedTable(spark, str(tmp_path / "table"), SCHEMA, ["market"])
    original_move = filesystem.move
    table.replace(records(("A", 1), ("B", 2)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedOutage):
        patch.setattr(
            filesystem, "move", lambda *args: raise_outage(original_move(*args))
        )
        table.replace_partition(records(("A", 3)), "A")
    for _ in range(2):
        table.finish_stopped_swaps()
    assert rows(table.read()) == [("A", 3), ("B", 2)]


@pytest.mark.parametrize("kind", [VersionedTable, PublishedTable])
def test_failed_write_or_audit_leaves_table_unchanged(
    spark, tmp_path, records, failing_rows, kind
):
    table = kind(spark, str(tmp_path / "table"), SCHEMA, ["market"])
    table.replace(records(("A", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace_partition(failing_rows, "A")
    with pytest.raises(SimulatedOutage):
        table.replace(records(("B", 2)), audit=raise_outage)
    assert rows(table.read()) == [("A", 1)]


def test_failed_append_adds_no_rows(spark, tmp_path, records, failing_rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    table.append(records(("A", 1)))
    with pytest.raises(Exception, match="disk on fire"):
        table.append(failing_rows)
    assert rows(table.append(records(("A", 2)))) == [("A", 2)]
    assert rows(table.read()) == [("A", 1), ("A", 2)]
    assert rows(table.read_loads(after_write=1)) == [("A", 2)]
