"""Write backups and verify them against their source."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.errors import DataQualityError
from subscriber_mart.functions.columns import zero_if_null, row_hash
from subscriber_mart.functions.days import as_date
from subscriber_mart.sinks.tables import Table

_SIDES = ("source", "backup")
_MISMATCH_CONDITION = "source_rows != backup_rows OR source_checksum != backup_checksum"


class BackupPair(NamedTuple):
    """A dataset and its stored backup. ``day`` is the fixed date or date column to report by."""

    dataset: str
    source: DataFrame
    backup: DataFrame
    day: date | str


def backup_table(
    dataset: str, df: DataFrame, table: Table, day: date, **partition: str
) -> BackupPair:
    """Write ``df`` as the backup for ``day``, overwriting only that partition."""
    return BackupPair(
        dataset, df, table.replace_partition(df, **partition, backup_dt=day), day
    )


def verify_backups(pairs: Sequence[BackupPair]) -> DataFrame:
    """Return source and backup row counts and checksums, raising on any mismatch.

    The report has one row per dataset and date. All backups are verified in a single pass.
    """
    report = _compare_backups(pairs)
    if (mismatch := report.filter(_MISMATCH_CONDITION).first()) is not None:
        raise DataQualityError(f"A backup differs from its source: {mismatch.asDict()}")
    return report


def inspect_backup(pair: BackupPair) -> tuple[DataFrame, list[date]]:
    """Return the report for matching dates, and the backup's missing, stale or extra dates."""
    report = _compare_backups([pair])
    mismatched_dates = [
        row.data_dt for row in report.filter(_MISMATCH_CONDITION).collect()
    ]
    return report.filter(f"NOT ({_MISMATCH_CONDITION})"), mismatched_dates


def _compare_backups(pairs: Sequence[BackupPair]) -> DataFrame:
    """Compute row counts and checksums. Summing row hashes ignores order but detects duplicates."""
    digests = reduce(
        DataFrame.union, (df for pair in pairs for df in _compute_digests(pair))
    )
    side_digests = {
        side: F.when(F.col("side") == side, F.col("digest")) for side in _SIDES
    }
    checksums = {
        side: zero_if_null(F.sum(side_digests[side].cast("decimal(28,0)")))
        for side in _SIDES
    }
    report = digests.groupBy("dataset", "data_dt").agg(
        *(F.count(side_digests[side]).alias(f"{side}_rows") for side in _SIDES),
        *(checksums[side].cast("string").alias(f"{side}_checksum") for side in _SIDES),
    )
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)


def _compute_digests(pair: BackupPair) -> list[DataFrame]:
    key_columns = [
        F.lit(pair.dataset).alias("dataset"),
        as_date(pair.day).alias("data_dt"),
    ]
    digest = row_hash(pair.source.columns).alias("digest")
    digest_dfs = [
        df.select(*key_columns, F.lit(side).alias("side"), digest)
        for side, df in zip(_SIDES, (pair.source, pair.backup), strict=True)
    ]
    if isinstance(pair.day, date):
        # Add a placeholder row with a null side so an empty dataset still appears in the report.
        digest_dfs.append(
            pair.source.sparkSession.sql("SELECT 1").select(
                *key_columns, *[F.lit(None)] * 2
            )
        )
    return digest_dfs
