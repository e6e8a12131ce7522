"""Reports on received and missing file deliveries from providers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null
from subscriber_mart.functions.days import as_date, timestamp_at
from subscriber_mart.functions.uris import (
    make_uri,
    split_uri,
    uri_file_name,
    uri_directory,
    uri_host,
)
from subscriber_mart.operators.joins import broadcast_if_small, filter_by_keys
from subscriber_mart.operators.rows import with_columns_evaluated_once
from subscriber_mart.settings import DEADLINE, RUN_DATE
from subscriber_mart.sources.depot import (
    DELIVERY_KEY,
    get_latest_deliveries,
    open_depot,
)
from subscriber_mart.sources.feeds import FEEDBACK_FEEDS
from subscriber_mart.sources.parsing import is_csv_data, parse_csv


def list_deliveries(
    spark: SparkSession,
    lake_dir: str,
    prefix: str = "feedback/",
    depot_dir: str | None = None,
) -> DataFrame:
    """Return a manifest of the deliveries whose object key starts with ``prefix``."""
    lines = open_depot(spark, lake_dir, depot_dir).all_lines()
    deliveries = (
        lines.filter(F.col("uri").contains(f"/{prefix}"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line_text") + 1).alias("size_bytes"),
        )
    )
    uri_parts = split_uri("uri")
    is_current = F.col("delivered_at") == F.max("delivered_at").over(
        Window.partitionBy("uri")
    )
    return (
        with_columns_evaluated_once(deliveries, uri_parts)
        .filter(F.col("object_key").startswith(prefix))
        .select(
            *DELIVERY_KEY,
            *uri_parts,
            "line_count",
            "size_bytes",
            is_current.alias("is_current"),
        )
    )


def pick_delivery(
    spark: SparkSession,
    lake_dir: str,
    file_name: str = "offers.csv",
    depot_dir: str | None = None,
) -> DataFrame:
    """Return each directory's last file in URI order and its exact match for ``file_name``.

    These are separate columns so that an unrelated file is never substituted for a missing one.
    """
    matches_name = uri_file_name("uri") == file_name
    return (
        get_latest_deliveries(open_depot(spark, lake_dir, depot_dir).deliveries())
        .groupBy(uri_directory("uri").alias("folder"))
        .agg(
            F.count("*").alias("file_count"),
            F.max("uri").alias("last_uri"),
            F.max_by("delivered_at", "uri").alias("last_delivered_at"),
            F.max(F.when(matches_name, F.col("uri"))).alias("named_uri"),
            F.max(F.when(matches_name, F.col("delivered_at"))).alias(
                "named_delivered_at"
            ),
        )
    )


def missing_deliveries(
    spark: SparkSession,
    lake_dir: str,
    run_date: date = RUN_DATE,
    days: int = 7,
    deadline: str = DEADLINE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Classify each feedback file due in the last ``days`` as on time, late, empty or missing."""
    depot = open_depot(spark, lake_dir, depot_dir)
    files = with_columns_evaluated_once(depot.deliveries(), {"host": uri_host("uri")})
    hosts = files.filter(all_not_null("host")).select("host").distinct()
    file_dates = F.sequence(
        as_date(run_date - timedelta(days=days - 1)), as_date(run_date)
    )
    feed_uris = (
        F.struct(F.lit(name), make_uri("host", feed.key_on("file_dt")))
        for name, feed in FEEDBACK_FEEDS.items()
    )
    expected_files = hosts.withColumn("file_dt", F.explode(file_dates)).select(
        "*", F.inline(F.array(*feed_uris)).alias("feed", "expected_uri")
    )

    delivered_files = (
        depot.narrowed_to(list(FEEDBACK_FEEDS.values()))
        .all_lines()
        .groupBy(*DELIVERY_KEY)
        .agg(F.bool_or(is_csv_data()).alias("has_data"))
        .groupBy(F.col("uri").alias("expected_uri"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max_by("has_data", "delivered_at").alias("has_data"),
        )
    )
    outcome = (
        F.when(F.isnull("deliveries"), "MISSING")
        .when(~F.col("has_data"), "EMPTY")
        .when(F.col("first_delivered_at") > timestamp_at("file_dt", deadline), "LATE")
        .otherwise("ON_TIME")
    )
    return expected_files.join(delivered_files, "expected_uri", "left").select(
        "host",
        "feed",
        "file_dt",
        "expected_uri",
        zero_if_null("deliveries").alias("deliveries"),
        "first_delivered_at",
        outcome.alias("outcome"),
    )


def delivery_quality(
    spark: SparkSession, lake_dir: str, depot_dir: str | None = None
) -> DataFrame:
    """Compute the malformed line rate of each current feedback file, for provider follow-up.

    The rate is null for files with no data lines.
    """
    feeds = list(FEEDBACK_FEEDS.values())
    depot = open_depot(spark, lake_dir, depot_dir).narrowed_to(feeds)
    files = broadcast_if_small(depot.feed_files(feeds))
    return (
        parse_csv(depot.lines_of(files), feeds)
        .unionByName(files, allowMissingColumns=True)
        .groupBy("uri", "feed", "file_dt")
        .agg(
            F.count("line_no").alias("data_lines"),
            F.count("reject_reason").alias("malformed_lines"),
        )
        .withColumn("malformed_share", F.try_divide("malformed_lines", "data_lines"))
    )


def redelivery_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the distinct lines retained, added and removed in each redelivery of a file.

    Loads read only the latest delivery of each URI, so removed lines may indicate data loss.
    """
    depot = open_depot(spark, lake_dir)
    redelivered_uris = (
        depot.deliveries().groupBy("uri").count().filter("count > 1").select("uri")
    )
    lines = (
        filter_by_keys(depot.all_lines(), redelivered_uris)
        .select(*DELIVERY_KEY, "line_text")
        .distinct()
    )
    line_window = Window.partitionBy("uri", "line_text").orderBy("delivered_at")
    counts_by_last_seen = (
        lines.withColumn("last_seen", F.lag("delivered_at").over(line_window))
        .groupBy(*DELIVERY_KEY, "last_seen")
        .count()
    )
    # Lines retained from the previous delivery, if any, have the latest last_seen timestamp.
    deliveries = counts_by_last_seen.groupBy(*DELIVERY_KEY).agg(
        F.sum("count").alias("lines"),
        F.max(F.struct("last_seen", "count")).alias("recent"),
    )

    uri_window = Window.partitionBy("uri").orderBy("delivered_at")
    previous_at = F.lag("delivered_at").over(uri_window)
    retained = F.when(
        F.col("recent.last_seen") == previous_at, F.col("recent.count")
    ).otherwise(0)
    return deliveries.select(
        *DELIVERY_KEY,
        previous_at.alias("previous_delivered_at"),
        retained.alias("kept_lines"),
        (F.col("lines") - retained).alias("added_lines"),
        (F.lag("lines").over(uri_window) - retained).alias("removed_lines"),
    ).filter(all_not_null("previous_delivered_at"))
