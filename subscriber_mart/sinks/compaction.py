"""Compact the small files that repeated loads leave in a date-partitioned table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.errors import DataQualityError
from subscriber_mart.functions.columns import row_hash
from subscriber_mart.operators.joins import broadcast_if_small, join_null_safe
from subscriber_mart.session import materialize
from subscriber_mart.sinks.tables import AppendTable

TARGET_BYTES = 128 * 2**20


def compact(table: AppendTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite only the ``dt`` partitions that have more files than their size requires.

    New files are committed only if their row count and checksum match the originals. Returns each
    partition's ``files`` and ``checksum`` before and after compaction.
    """
    before = after = latest = _compute_partition_stats(table.read())
    # Compacted files are smaller than their inputs, so another pass may reduce the file count.
    while (latest := _compact_partitions(table, latest, target_bytes)) is not None:
        after = join_null_safe(after, latest, "dt", "left_anti").unionByName(latest)

    def select_metrics(stats: DataFrame, suffix: str) -> DataFrame:
        return stats.selectExpr(
            "dt", f"files AS files_{suffix}", f"checksum AS checksum_{suffix}"
        )

    return join_null_safe(
        select_metrics(before, "before"), select_metrics(after, "after"), "dt"
    )


def _compact_partitions(
    table: AppendTable, stats: DataFrame, target_bytes: int
) -> DataFrame | None:
    """Compact with one task per output file. Return stats for the rewritten partitions, if any."""
    num_files = F.col("pieces")
    to_compact = stats.withColumn(
        "pieces", F.ceil(F.col("bytes") / target_bytes)
    ).filter("pieces < files")
    [(num_tasks,)] = to_compact.agg(F.sum(num_files)).collect()
    if not num_tasks:
        return None

    first_task_id = F.sum(num_files).over(Window.orderBy("dt")) - num_files
    layout = broadcast_if_small(
        to_compact.select("dt", num_files, first_task_id.alias("first_task"))
    )
    task_id = F.col("first_task") + F.pmod(row_hash(table.schema.names), num_files)
    df = join_null_safe(table.read_partitions_of(to_compact), layout, "dt")
    new_stats, compare_columns = None, ["dt", "row_count", "checksum"]

    def verify(written: DataFrame) -> None:
        nonlocal new_stats
        new_stats = _compute_partition_stats(written)
        if (
            mismatch := to_compact.select(compare_columns)
            .exceptAll(new_stats.select(compare_columns))
            .first()
        ):
            raise DataQualityError(f"Compaction would change the rows of {mismatch.dt}")

    table.without_rebalancing().merge(
        df.repartitionById(num_tasks, task_id.cast("int")), verify
    )
    return new_stats


def _compute_partition_stats(df: DataFrame) -> DataFrame:
    """Compute ``files``, ``bytes``, ``row_count`` and ``checksum`` for each ``dt`` partition."""
    metadata = F.col("_metadata")
    if not df.inputFiles():
        metadata = F.lit(None).cast("struct<file_path: string, file_size: bigint>")
    file_stats = df.groupBy(
        "dt", metadata["file_path"], metadata["file_size"].alias("bytes")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash(df.columns).cast("decimal(28,0)")).alias("checksum"),
    )
    return materialize(
        file_stats.groupBy("dt").agg(
            F.count("*").alias("files"),
            F.sum("bytes").alias("bytes"),
            F.sum("row_count").alias("row_count"),
            F.sum("checksum").cast("string").alias("checksum"),
        )
    )
