"""Exact global ranking without a single-partition sort of the table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.operators.joins import broadcast_if_small

# Buckets are 0.5% wide, so about 10,000 of them cover all positive DECIMAL(22,2) values.
BUCKETS_PER_LOG_UNIT = 200


def rank_by_value(df: DataFrame, value_col: str) -> DataFrame:
    """Rank rows by a positive ``value_col`` in descending order. Ties get the same rank and share.

    Adds ``value_rank``, ``population`` (the total row count) and ``cumulative_share`` (the share of
    the total from rows with this value or higher). Only per-bucket totals are moved to a single
    partition; the distinct values within each bucket are ranked in parallel.
    """
    bucket = F.floor(F.log(value_col) * BUCKETS_PER_LOG_UNIT)
    value_totals = df.groupBy(value_col).agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("total")
    )
    value_totals = value_totals.withColumn("band", bucket)

    global_window = Window.partitionBy()
    bucket_window = global_window.orderBy(F.desc("band"))
    bucket_offsets = (
        value_totals.groupBy("band")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        .select(
            "band",
            (F.sum("rows").over(bucket_window) - F.col("rows")).alias("rows_above"),
            (F.sum("total").over(bucket_window) - F.col("total")).alias("total_above"),
            F.sum("rows").over(global_window).alias("population"),
            F.sum("total").over(global_window).alias("grand_total"),
        )
    )

    value_window = Window.partitionBy("band").orderBy(F.desc(value_col))
    running_count = F.col("rows_above") + F.sum("rows").over(value_window)
    running_total = F.col("total_above") + F.sum("total").over(value_window)
    ranks = value_totals.join(broadcast_if_small(bucket_offsets), "band").select(
        value_col,
        (running_count - F.col("rows") + 1).alias("value_rank"),
        "population",
        (running_total.cast("double") / F.col("grand_total")).alias("cumulative_share"),
    )
    return df.join(ranks, value_col)
