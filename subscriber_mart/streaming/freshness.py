"""Track feed freshness by streaming the load log instead of polling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.days import expected_latest_date
from subscriber_mart.operators.freshness import (
    SOURCE,
    TARGET,
    with_load_date,
    freshness_newer_first,
)
from subscriber_mart.settings import RUN_DATE
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake
from subscriber_mart.streaming.batches import run_available_now


def stream_freshness(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each feed's freshness state up to date as source loads arrive.

    The streaming state holds a running count and latest date per feed. Every batch reclassifies
    all feeds, since a target may have advanced without a new source load.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = (
        with_load_date(
            lake.stream("feed_loads", files_per_batch).filter(F.col("side") == SOURCE)
        )
        .groupBy("feed")
        .agg(F.count("*").alias("loads"), F.max("data_dt").alias("src"))
    )

    def update_states(feeds: DataFrame) -> None:
        targets = (
            with_load_date(lake.read("feed_loads").filter(F.col("side") == TARGET))
            .groupBy("feed")
            .agg(F.max("data_dt").alias("tgt"))
        )
        state = freshness_newer_first(expected_latest_date(run_date, 1))
        states = feeds.join(targets, "feed", "left").withColumn("state", state)
        warehouse.feed_states.replace(states)

    last_write = warehouse.feed_states.last_write()
    run_available_now(
        sources,
        warehouse,
        "feed_states",
        lambda feeds, _: update_states(feeds),
        "complete",
    )
    if warehouse.feed_states.last_write() == last_write:
        # No batch runs when all loads have stalled, but the expected date still advances.
        update_states(warehouse.feed_states.read().select(*sources.columns))
    return warehouse.feed_states.read()
