"""SCD Type 2 history tables, updated incrementally from new, late and corrected snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from subscriber_mart.operators import changes
from subscriber_mart.operators.history import (
    range_differences,
    stage_after,
    build_validity_ranges,
)
from subscriber_mart.operators.joins import filter_by_keys
from subscriber_mart.operators.snapshots import LINE_KEY, SNAPSHOT_KEY, stage
from subscriber_mart.session import materialize
from subscriber_mart.sinks.tables import Audit, VersionedTable
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake


@dataclass(frozen=True)
class History:
    """Validity ranges for one ``market`` or all markets, and their snapshot manifest (``notes``)."""

    ranges: VersionedTable
    notes: VersionedTable
    tracked: Sequence[str]
    market: str | None = None

    def update(
        self,
        snapshots: DataFrame,
        fingerprints: DataFrame | None = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Sync the ranges with ``snapshots``, restaging only from the first changed snapshot onward.

        Pass precomputed ``fingerprints`` to avoid a scan. The new manifest is committed only after
        the ranges are written, so a failure in between causes reprocessing but no data loss.
        """
        snapshots = changes.with_file_hash(snapshots)
        existing_ranges = self._read(self.ranges)
        previous_manifest = self._read(self.notes)
        is_first_run = not previous_manifest.inputFiles()

        def write_ranges(manifest: DataFrame) -> None:
            staged = stage(snapshots)
            if not is_first_run:
                snapshot_dates = changes.with_settled_flag(
                    manifest, previous_manifest, existing_ranges
                )
                settled_starts = snapshot_dates.filter("settled").selectExpr(
                    "market", "dt AS valid_from"
                )
                keys_to_restage = snapshot_dates.filter("NOT settled").select(
                    *SNAPSHOT_KEY
                )
                staged = stage_after(
                    filter_by_keys(existing_ranges, settled_starts),
                    filter_by_keys(snapshots, keys_to_restage),
                )
            self._write(self.ranges, build_validity_ranges(staged, self.tracked), audit)

        if is_first_run:
            manifest = changes.build_snapshot_manifest(snapshots, self.tracked)
        else:
            fingerprints = (
                materialize(changes.compute_file_fingerprints(snapshots))
                if fingerprints is None
                else fingerprints
            )
            manifest = changes.refresh_snapshot_manifest(
                previous_manifest, snapshots, fingerprints, self.tracked
            )
        self._write(self.notes, manifest, write_ranges)
        return self._read(self.ranges)

    def _read(self, table: VersionedTable) -> DataFrame:
        return (
            table.read() if self.market is None else table.read_partition(self.market)
        )

    def _write(self, table: VersionedTable, df: DataFrame, audit: Audit | None) -> None:
        if self.market is None:
            table.replace(df, audit)
        else:
            table.replace_partition(df, self.market, audit)


def status_history(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild every subscriber line's status history from all snapshots, as validity ranges."""
    staged = stage(Lake(spark, lake_dir).read("subscriber_snapshots"))
    return Warehouse(spark, warehouse_dir).status_history.replace(
        build_validity_ranges(staged, ["status"])
    )


def restate_history(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restate the status history after late or corrected snapshots, and return the diff.

    The diff lists the REMOVED and ADDED ranges. It is written to a numbered ``repair`` partition
    before the new history is committed, and a failed restatement leaves the old history intact.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history_table = warehouse.status_history
    diff_table = warehouse.restated_ranges
    old_ranges = history_table.read()
    repair_id = history_table.last_write() + 1

    def write_diff(new_ranges: DataFrame) -> None:
        diff_table.replace_partition(
            range_differences(old_ranges, new_ranges), repair=repair_id
        )

    history = History(history_table, warehouse.status_history_notes, ["status"])
    history.update(Lake(spark, lake_dir).read("subscriber_snapshots"), audit=write_diff)
    return diff_table.read_partition(repair=repair_id).select(
        *LINE_KEY, "valid_from", "difference", "valid_to", "status"
    )
