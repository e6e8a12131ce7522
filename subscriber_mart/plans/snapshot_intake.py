"""Load a market's lake table into the landing layer through a published CSV extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.errors import DataQualityError
from subscriber_mart.functions.columns import money_sum, zero_if_null
from subscriber_mart.functions.days import start_of_day
from subscriber_mart.operators import freshness
from subscriber_mart.operators.rows import (
    require_matching_row_counts,
    get_row_count_difference,
)
from subscriber_mart.operators.snapshots import filter_market
from subscriber_mart.session import materialize, run_concurrently
from subscriber_mart.settings import FIXED, POSTPAID, RUN_DATE
from subscriber_mart.sinks import extracts
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import SNAPSHOTS, Lake


def fixed_snapshot_intake(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a full fixed-line extract named after the run date and load it into landing.

    Logs a freshness check after the load. Returns the landing table.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = filter_market(lake.read("subscriber_snapshots"), FIXED)
    extract_name = extracts.extract_name("fixed", run_date)
    landed = _land_through_extract(snapshots, warehouse, FIXED, extract_name, run_date)

    watermarks = freshness.join_watermarks(
        freshness.compute_watermark(landed, "dt"),
        _published_watermark(lake, warehouse, FIXED),
    )
    check = freshness.with_market_state(
        watermarks.withColumn("market", F.lit(FIXED)), run_date
    )
    log_entry = {
        "job": "fixed_snapshot_intake",
        "checked_at": start_of_day(run_date),
        "action": None,
    }
    warehouse.check_log.append(
        check.withColumns({name: F.lit(log_entry[name]) for name in log_entry})
    )
    return landed


def postpaid_snapshot_intake(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Extract and land the postpaid table only if its latest snapshot is not yet published.

    The extract is named after that snapshot's date. Returns daily control totals for the landed rows.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = filter_market(lake.read("subscriber_snapshots"), POSTPAID)

    marker_path = warehouse.folder("extracts/markers/postpaid")
    extracts.write_date_marker(
        freshness.compute_watermark(snapshots, "dt"), marker_path
    )
    watermarks = freshness.join_watermarks(
        extracts.read_date_marker(spark, marker_path),
        _published_watermark(lake, warehouse, POSTPAID),
    )
    [(data_date, state)] = watermarks.select(
        "src", freshness.freshness_newer_only()
    ).collect()

    extract_name = extracts.extract_name("postpaid", data_date)
    if state == freshness.NEW:
        landed = _land_through_extract(
            snapshots, warehouse, POSTPAID, extract_name, run_date
        )
    else:
        landed = snapshots.limit(0)
    return landed.groupBy("dt").agg(
        F.lit(extract_name).alias("extract_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("subscriber_id").alias("subscribers"),
        money_sum("balance").alias("total_balance"),
        zero_if_null(F.sum(F.length("remark"))).alias("remark_chars"),
    )


def _published_watermark(lake: Lake, warehouse: Warehouse, market: str) -> DataFrame:
    if warehouse.published.exists():
        published = warehouse.published.read_partition(market)
    else:
        published = filter_market(lake.read("published_view"), market)
    return freshness.compute_watermark(published, "data_dt")


def _land_through_extract(
    snapshots: DataFrame, warehouse: Warehouse, market: str, name: str, run_date: date
) -> DataFrame:
    """Export a CSV extract, retain it as the run's dated backup and land its published copy."""
    spark = warehouse.spark
    published_path = warehouse.folder(f"extracts/published/{name}")
    backup = extracts.export_csv(
        snapshots, warehouse.folder(f"backups/extracts/{run_date}/{name}")
    )
    extracts.publish_extract(
        spark, backup, published_path, warehouse.folder("extracts/writes")
    )

    records = materialize(extracts.read_extract(spark, published_path, SNAPSHOTS))
    valid, malformed = (
        records.filter(f"raw_record IS {state}") for state in ("NULL", "NOT NULL")
    )
    landed, rejected, missing_count = run_concurrently(
        spark,
        lambda: warehouse.landed_extracts.replace_partition(valid, market=market),
        lambda: warehouse.rejected_records.replace_partition(malformed, market=market),
        lambda: get_row_count_difference(snapshots, records),
    )
    if missing_count > 0:
        raise DataQualityError(f"The extract lost {missing_count} rows of the lake")
    require_matching_row_counts(records, landed, rejected)
    return landed
