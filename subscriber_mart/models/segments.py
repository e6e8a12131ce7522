"""RFM (recency, frequency, monetary value) segmentation of prepaid subscribers."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.days import in_lookback_window
from subscriber_mart.models.clustering import assign_clusters
from subscriber_mart.operators.recharges import summarize_topups
from subscriber_mart.session import materialize
from subscriber_mart.settings import RUN_DATE
from subscriber_mart.sources.lake import Lake

MEASURES = ("days_since", "topups", "total_amount")


def recharge_segments(
    spark: SparkSession,
    lake_dir: str,
    run_date: date = RUN_DATE,
    days: int = 90,
    segments: int = 5,
    max_iterations: int = 100,
) -> DataFrame:
    """Segment subscribers by recharge recency, frequency and amount over the last ``days`` days."""
    recent_recharges = (
        Lake(spark, lake_dir)
        .read("recharges")
        .filter(in_lookback_window("ts", run_date, days))
    )
    subscribers = materialize(
        summarize_topups(recent_recharges, run_date, [days]).select(
            "subscriber_id",
            "days_since",
            F.col(f"topups_{days}d").alias("topups"),
            F.col(f"amount_{days}d").alias("total_amount"),
        )
    )
    points = subscribers.withColumn("features", _standardize_measures(subscribers))
    clustered = assign_clusters(points, segments, max_iterations)
    return clustered.select(*subscribers.columns, F.col("cluster").alias("segment"))


def _standardize_measures(subscribers: DataFrame) -> Column:
    """Log-transform the measures to dampen dealer outliers, then scale to mean 0 and variance 1."""
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    # Round to mask floating-point noise from Spark's summation order.
    moments = (
        F.array(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
        for col in log_cols
    )
    [statistics] = subscribers.agg(*moments).collect()
    scaled = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, statistics, strict=True)
    )
    return array_to_vector(F.array(*scaled))
