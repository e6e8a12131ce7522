"""Streaming jobs that maintain subscriber tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.operators.history import stage_after, build_validity_ranges
from subscriber_mart.operators.scores import latest_scores
from subscriber_mart.operators.snapshots import LINE_KEY
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake
from subscriber_mart.streaming.batches import run_available_now


def stream_status_history(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each subscriber line's status and plan as snapshots arrive.

    Validity ranges are partitioned by end date, and those that ended before a batch's earliest date
    are unchanged. The rest are rebuilt from all lake snapshots on or after that date: usually just
    the batch, but a late or corrected snapshot also causes subsequent ones to be reprocessed.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.line_history
    tracked_columns = ["status", "plan_id"]

    def apply_snapshots(snapshots: DataFrame, _batch_id: int) -> None:
        ranges = history.read()
        if not history.exists():
            history.replace(
                build_validity_ranges(stage_after(ranges, snapshots), tracked_columns)
            )
            return
        # Collect the date as a string, since Spark supports a wider date range than Python.
        [(min_date_str,)] = snapshots.agg(F.min("dt").cast("string")).collect()
        if min_date_str is None:
            return
        min_date = F.lit(min_date_str).cast("date")
        affected_ranges = ranges.filter(
            F.isnull("valid_to") | (F.col("valid_to") >= min_date)
        )
        replay_snapshots = lake.read("subscriber_snapshots").filter(
            F.col("dt") >= min_date
        )
        staged = stage_after(
            affected_ranges.filter(F.col("valid_from") < min_date), replay_snapshots
        )
        history.rewrite(affected_ranges, build_validity_ranges(staged, tracked_columns))

    stream = lake.stream("subscriber_snapshots").select(
        *LINE_KEY, "dt", "row_id", *tracked_columns
    )
    run_available_now(stream, warehouse, "line_history", apply_snapshots)
    return history.read()


def stream_latest_scores(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    merge_after: int = 24,
) -> DataFrame:
    """Maintain each subscriber's latest model score, even when scores arrive out of order.

    The table is merge-on-read: each batch appends its latest scores and readers deduplicate them.
    After ``merge_after`` batches, the table is compacted to remove superseded scores.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.latest_scores

    def upsert_scores(scores: DataFrame, _batch_id: int) -> None:
        table.append(latest_scores(scores))
        if table.unmerged_loads() > merge_after:
            table.merge(latest_scores(table.read()))

    stream = Lake(spark, lake_dir).stream("model_scores", files_per_batch)
    run_available_now(stream, warehouse, "latest_scores", upsert_scores)
    return latest_scores(table.read())
