"""Helpers for running streaming queries and writing their rows exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from subscriber_mart.operators.rows import filter_new_rows
from subscriber_mart.sinks.tables import AppendTable
from subscriber_mart.sinks.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    handle_batch: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the job's checkpoint, then stop.

    Spark replays an uncommitted micro-batch after a restart, so ``handle_batch`` must be
    idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder(f"control/checkpoints/{job}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_new_rows(df: DataFrame, landing: AppendTable, key: str) -> None:
    """Append the rows of a deduplicated ``df`` whose ``key`` is not yet in the landing table.

    Streaming state would have to evict old ids, and so either drop late rows or miss late
    duplicates. The table retains every id. It is partitioned by ``dt`` and duplicates share a
    date, so only the batch's partitions are listed.
    """
    if landing.exists():
        df = filter_new_rows(df, landing.read_partitions_of(df), [key])
    landing.append(df)
