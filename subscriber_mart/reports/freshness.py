"""Reports on data freshness, load timeliness, replication lag and refresh actions."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import (
    as_date,
    timestamp_at,
    days_behind,
    expected_latest_date,
    micros_between,
    parse_date_key,
    to_utc_date,
)
from subscriber_mart.operators import freshness
from subscriber_mart.operators.freshness import (
    SOURCE,
    TARGET,
    with_load_date,
    value_for_side,
)
from subscriber_mart.operators.rows import get_latest_per_key
from subscriber_mart.settings import DEADLINE, FIXED, MARKETS, RUN_DATE
from subscriber_mart.sources.database import Database, scan_market_watermarks
from subscriber_mart.sources.lake import Lake

# The watermark column for each lake table.
DAY_COLUMNS = {
    "subscriber_snapshots": "dt",
    "published_view": "data_dt",
    "offer_scores": "batch_dt",
    "rate_plans": "valid_from",
}
TIME_COLUMNS = {
    "recharges": "ts",
    "account_events": "ts",
    "mail_events": "ts",
    "response_history": "ts",
    "model_scores": "scored_at",
    "feed_loads": "loaded_at",
    "freshness_checks": "requested_at",
    "delivery_lines": "delivered_at",
}


def lake_watermarks(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lake table's watermark, lag, and undated and future row counts as of the run date.

    Future-dated rows are excluded from the watermark, since even one would make a stale table look
    fresh. Empty tables are included in the result.
    """
    lake = Lake(spark, lake_dir)
    date_cols = DAY_COLUMNS | {
        table: to_utc_date(column) for table, column in TIME_COLUMNS.items()
    }
    placeholders = spark.tvf.explode(F.lit(list(date_cols))).select(
        "col", as_date(None), F.lit(False)
    )
    table_dates = (
        lake.read(name).select(F.lit(name), as_date(date_cols[name]), F.lit(True))
        for name in date_cols
    )
    row_date = F.col("day")
    return (
        reduce(
            DataFrame.union,
            table_dates,
            placeholders.toDF("table_name", "day", "is_row"),
        )
        .groupBy("table_name")
        .agg(
            F.count_if("is_row").alias("row_count"),
            F.count_if(F.col("is_row") & row_date.isNull()).alias("undated_rows"),
            F.count_if(row_date > run_date).alias("future_rows"),
            F.max(F.when(row_date <= run_date, row_date)).alias("watermark"),
        )
        .withColumn("days_behind", days_behind(run_date, "watermark"))
    )


def market_freshness(
    spark: SparkSession,
    lake_dir: str,
    run_date: date = RUN_DATE,
    view_jdbc_url: str | None = None,
) -> DataFrame:
    """Check whether the lake has a newer snapshot than the published view for each market.

    The fixed-line feed uses ``dt`` as its snapshot date, and the mobile feeds use their numeric date
    key. ``published_view`` is read from ``view_jdbc_url`` if set, otherwise from the lake.
    """
    lake = Lake(spark, lake_dir)
    market_dates = (
        lake.read("subscriber_snapshots").select("market", "dt", "snap_key").distinct()
    )
    snapshot_date = F.when(F.col("market") == FIXED, F.col("dt")).otherwise(
        parse_date_key("snap_key")
    )
    delivered = freshness.get_market_watermarks(market_dates, snapshot_date, MARKETS)
    if view_jdbc_url is None:
        published = freshness.get_market_watermarks(
            lake.read("published_view"), "data_dt", MARKETS
        )
    else:
        database = Database.from_session(spark, view_jdbc_url)
        published = scan_market_watermarks(spark, database, markets=MARKETS)
    watermarks = freshness.join_watermarks(delivered, published, by=["market"])
    return freshness.with_market_state(watermarks, run_date)


def feed_freshness(
    spark: SparkSession,
    lake_dir: str,
    run_date: date = RUN_DATE,
    days: int = 7,
    deadline: str = DEADLINE,
) -> DataFrame:
    """Evaluate all three freshness policies per feed at each daily deadline in the last ``days``."""
    run_dates = [run_date - timedelta(days=offset) for offset in range(days)]
    loads = with_load_date(Lake(spark, lake_dir).read("feed_loads")).select(
        "feed",
        "loaded_at",
        value_for_side(SOURCE, "data_dt").alias("src"),
        value_for_side(TARGET, "data_dt").alias("tgt"),
    )

    def get_watermarks_as_of(as_of_date: date) -> Column:
        is_on_time = F.col("loaded_at") <= timestamp_at(as_of_date, deadline)
        watermarks = (
            F.max(F.when(is_on_time, F.col(side))).alias(side)
            for side in ("src", "tgt")
        )
        return F.struct(as_date(as_of_date).alias("run_dt"), *watermarks)

    return (
        loads.groupBy("feed")
        .agg(F.array(*map(get_watermarks_as_of, run_dates)).alias("runs"))
        .select("feed", F.inline("runs"))
        .withColumn("expected", expected_latest_date("run_dt", 1))
        .withColumns(
            {
                "newer_first": freshness.freshness_newer_first("expected"),
                "newer_only": freshness.freshness_newer_only(),
                "expected_first": freshness.freshness_expected_first("expected"),
            }
        )
    )


def replication_lag(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each feed's source-to-target replication lag and number of skipped days."""
    replicated_date = F.when(all_not_null("copied_at"), F.col("data_dt"))
    watermarks = (
        _summarize_feed_days(Lake(spark, lake_dir))
        .withColumn("tgt", F.max(replicated_date).over(Window.partitionBy("feed")))
        .groupBy("feed")
        .agg(
            F.max(F.when(all_not_null("ready_at"), F.col("data_dt"))).alias("src"),
            F.max("tgt").alias("tgt"),
            F.count_if(
                all_not_null("ready_at")
                & F.isnull("copied_at")
                & (F.col("data_dt") < F.col("tgt"))
            ).alias("skipped_days"),
        )
    )
    return freshness.with_replication_lag(
        watermarks, empty_target=expected_latest_date(run_date, 1)
    ).select(
        "feed",
        "src",
        "tgt",
        "caught_up",
        "days_behind",
        "assumed_days_behind",
        "skipped_days",
    )


def load_timeliness(
    spark: SparkSession, lake_dir: str, deadline: str = DEADLINE
) -> DataFrame:
    """Report how often each feed's daily data was ready and replicated by the next day's deadline."""
    due_at = timestamp_at(F.date_add("data_dt", 1), deadline)
    copy_micros = micros_between("ready_at", "copied_at")
    return (
        _summarize_feed_days(Lake(spark, lake_dir))
        .filter(all_not_null("data_dt", "ready_at"))
        .groupBy("feed")
        .agg(
            F.count("*").alias("source_days"),
            F.count_if(F.col("ready_at") > due_at).alias("late_source_days"),
            F.count_if(F.col("copied_at") <= due_at).alias("on_time_days"),
            F.count_if(F.isnull("copied_at")).alias("uncopied_days"),
            (F.median(copy_micros) / 1_000_000).alias("median_copy_seconds"),
        )
    )


def load_volume_anomalies(
    spark: SparkSession, lake_dir: str, baseline_days: int = 7, min_loads: int = 3
) -> DataFrame:
    """Return loads whose row count is under half or over twice the feed's trailing daily median."""
    loads = with_load_date(Lake(spark, lake_dir).read("feed_loads"))
    latest_loads = get_latest_per_key(
        loads.filter(all_not_null("rows_loaded", "data_dt")),
        ["feed", "side", "data_dt"],
        ["loaded_at", "load_id"],
    )
    feed_window = Window.partitionBy("feed", "side").orderBy(F.unix_date("data_dt"))
    baseline_window = feed_window.rangeBetween(-baseline_days, -1)
    row_count = F.col("rows_loaded")
    baseline = F.col("baseline")
    anomaly_type = F.when(row_count < baseline / 2, "LOW").when(
        row_count > baseline * 2, "HIGH"
    )
    return (
        latest_loads.select(
            "feed",
            "side",
            "data_dt",
            "load_id",
            "rows_loaded",
            F.percentile("rows_loaded", 0.5).over(baseline_window).alias("baseline"),
            F.count("*").over(baseline_window).alias("earlier_loads"),
        )
        .withColumn("verdict", anomaly_type)
        .filter((F.col("earlier_loads") >= min_loads) & all_not_null("verdict"))
        .drop("earlier_loads")
    )


def refresh_action(
    spark: SparkSession, lake_dir: str, deadline: str = DEADLINE
) -> DataFrame:
    """Return the required refresh action for each successful freshness check."""
    checks = Lake(spark, lake_dir).read("freshness_checks").filter("succeeded")
    return freshness.with_action(checks, deadline).select(
        "check_id", "feed", "state", "past_deadline", "action"
    )


def latest_check(
    spark: SparkSession, lake_dir: str, deadline: str = DEADLINE
) -> DataFrame:
    """Return the polling attempts and the last successful check's action per feed and day."""
    checks = Lake(spark, lake_dir).read("freshness_checks")
    last_checks = freshness.get_last_successful_checks(
        checks.withColumn("run_dt", to_utc_date("requested_at")), by=["feed", "run_dt"]
    )
    return freshness.with_action(last_checks, deadline).drop(
        "requested_at", "past_deadline"
    )


def _summarize_feed_days(lake: Lake) -> DataFrame:
    """Return the earliest source and target load times per feed and data date.

    Pre-aggregating reduces even high-volume feeds to one row per day.
    """
    return (
        with_load_date(lake.read("feed_loads"))
        .groupBy("feed", "data_dt")
        .agg(
            F.min(value_for_side(SOURCE, "loaded_at")).alias("ready_at"),
            F.min(value_for_side(TARGET, "loaded_at")).alias("copied_at"),
        )
    )
