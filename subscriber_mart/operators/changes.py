"""Change detection for snapshots added, corrected or deleted since a history table was loaded.

Each history table keeps a manifest with two hashes per snapshot: a fingerprint of its files' paths,
sizes and modification times, and a digest of its tracked columns. Fingerprints only need a scan of
two narrow columns. A digest is recomputed only when the fingerprint changes, and a snapshot counts
as changed only when its digest does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import row_hash
from subscriber_mart.operators.joins import broadcast_if_small, filter_by_keys
from subscriber_mart.operators.rows import filter_new_rows
from subscriber_mart.operators.snapshots import SNAPSHOT_KEY


def with_file_hash(snapshots: DataFrame) -> DataFrame:
    """Add the ``file_hash`` column required for fingerprinting. Rows must come from a file scan."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return snapshots.withColumn("file_hash", F.xxhash64(*metadata_cols))


def compute_file_fingerprints(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*SNAPSHOT_KEY).agg(
        _sum_hashes(F.col("file_hash")).alias("file_stamp")
    )


def build_snapshot_manifest(
    snapshots: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    return snapshots.groupBy(*SNAPSHOT_KEY).agg(
        _sum_hashes(F.col("file_hash")).alias("file_stamp"),
        _sum_hashes(row_hash(["row_id", "subscriber_id", *tracked_cols])).alias(
            "digest"
        ),
    )


def refresh_snapshot_manifest(
    manifest: DataFrame,
    snapshots: DataFrame,
    fingerprints: DataFrame,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Incremental ``build_snapshot_manifest``: read only snapshots with new ``fingerprints``."""
    modified_keys = filter_new_rows(
        fingerprints, manifest, fingerprints.columns
    ).select(*SNAPSHOT_KEY)
    unmodified = manifest.join(fingerprints, fingerprints.columns, "left_semi")
    return unmodified.unionByName(
        build_snapshot_manifest(filter_by_keys(snapshots, modified_keys), tracked_cols)
    )


def with_settled_flag(
    manifest: DataFrame, old_manifest: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Flag a snapshot as ``settled`` if the history's ``ranges`` reflect it and all earlier ones.

    Snapshots on or after a market's last change are never settled, in case a replay of an earlier
    day stopped after truncating the ranges but before updating the manifest.
    """
    diff_cols = [*SNAPSHOT_KEY, "digest"]
    changed = filter_new_rows(manifest, old_manifest, diff_cols).unionByName(
        filter_new_rows(old_manifest, manifest, diff_cols)
    )
    first_changed = changed.groupBy("market").agg(F.min("dt").alias("first_changed"))
    last_range = ranges.groupBy("market").agg(F.max("valid_from").alias("last_range"))
    settled_expr = (
        "last_range IS NOT NULL AND dt < least(last_range, first_changed) AS settled"
    )
    joined = manifest.join(first_changed, "market", "left").join(
        last_range, "market", "left"
    )
    return broadcast_if_small(joined.selectExpr(*SNAPSHOT_KEY, settled_expr))


def _sum_hashes(hash_col: Column) -> Column:
    return F.sum(F.shiftright(hash_col, 32))
