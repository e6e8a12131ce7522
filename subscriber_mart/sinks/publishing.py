"""Publish the shared subscriber table, where each market partition has its own data date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.operators.rows import require_unique
from subscriber_mart.sinks.tables import PublishedTable


def bootstrap_published_table(table: PublishedTable, legacy_view: DataFrame) -> None:
    """Seed the table from the legacy published view if the table does not exist yet."""
    table.finish_stopped_swaps()
    if not table.exists():
        table.replace(legacy_view)


def with_first_seen(base: DataFrame, published: DataFrame) -> DataFrame:
    """Add ``first_seen``: the earlier of ``data_dt`` and the subscriber's published value."""
    first_seen_dates = published.select("subscriber_id", "first_seen")
    return base.join(first_seen_dates, "subscriber_id", "left").withColumn(
        "first_seen", F.least("first_seen", "data_dt")
    )


def publish(df: DataFrame, table: PublishedTable, market: str) -> None:
    """Atomically replace a market partition after validating that it has one row per subscriber."""
    table.replace_partition(df, market, audit=require_unique)
