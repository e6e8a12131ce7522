"""Data quality and reconciliation reports for the lake."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import any_of, all_not_null, money_sum, sum_if
from subscriber_mart.functions.days import (
    format_date,
    in_lookback_window,
    parse_date_key,
    to_date_key,
    to_utc_date,
)
from subscriber_mart.functions.text import normalize_code, clean_text
from subscriber_mart.operators.joins import broadcast_if_small
from subscriber_mart.operators.snapshots import (
    LINE_KEY,
    get_base_as_of,
    count_snapshot_rows,
    stage,
    with_retention_flag,
)
from subscriber_mart.settings import KEEP_DAYS, RUN_DATE, TOPUP
from subscriber_mart.sources.lake import Lake

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

ROWS_PER_TASK = 500_000

SUBSCRIBER_FACTS = (
    "recharges",
    "account_events",
    "mail_events",
    "response_history",
    "model_scores",
    "offer_scores",
)


def snapshot_quality(
    spark: SparkSession, lake_dir: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Count duplicates, corrections, missing keys and statuses, and unknown plans per snapshot.

    The grouping keys are nearly unique, so rows are repartitioned before aggregation, with about
    ``rows_per_task`` per partition. A longer history then adds tasks instead of enlarging them.
    """
    lake = Lake(spark, lake_dir)
    snapshots = lake.read("subscriber_snapshots")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 1 + snapshots.count() // rows_per_task
    )
    catalogue = (
        lake.read("rate_plans")
        .select("plan_id", F.lit(True).alias("listed"))
        .distinct()
    )
    checks = {
        "null_keys": F.isnull("subscriber_id"),
        "missing_statuses": clean_text("status").isNull(),
        "unknown_plans": all_not_null("plan_id") & F.isnull("listed"),
        "wrong_day_keys": ~F.col("snap_key").eqNullSafe(to_date_key("dt")),
    }
    snapshot_keys = [*LINE_KEY, "dt"]
    distinct_rows = (
        snapshots.join(broadcast_if_small(catalogue), "plan_id", "left")
        .withColumns(checks)
        .repartition(num_partitions, "row_id")
        .groupBy(*snapshot_keys, "row_id", *checks)
        .agg(F.count("*").alias("copies"))
    )
    # Rows with a null subscriber ID need not be grouped together, so salt them to avoid skew.
    null_key_salt = F.when(F.isnull("subscriber_id"), F.col("row_id"))
    salted_keys = [*snapshot_keys, "keyless_row"]
    salted = distinct_rows.withColumn("keyless_row", null_key_salt).repartition(
        num_partitions, *salted_keys
    )
    line_stats = salted.groupBy(*salted_keys).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        *(F.count_if(check).alias(check) for check in checks),
    )
    is_corrected = all_not_null("subscriber_id") & (F.col("versions") > 1)
    return line_stats.groupBy("market", "dt").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - F.col("versions")).alias("repeated_rows"),
        F.count("subscriber_id").alias("subscribers"),
        F.count_if(is_corrected).alias("corrected_subscribers"),
        *(F.sum(check).alias(check) for check in checks),
    )


def day_key_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Parse each numeric date key, count its mismatched rows and flag each table's watermark."""
    lake = Lake(spark, lake_dir)

    def count_keys(table: str, key_column: str, record_date: Column) -> DataFrame:
        labelled = lake.read(table).select(
            F.lit(table).alias("table_name"),
            F.col(key_column).alias("day_key"),
            record_date.alias("own_day"),
        )
        return labelled.groupBy(*labelled.columns).count()

    counts = count_keys("subscriber_snapshots", "snap_key", F.col("dt")).union(
        count_keys("recharges", "day_key", to_utc_date("ts"))
    )
    mismatch_count = F.when(F.col("own_day") == F.col("key_dt"), 0).otherwise(
        F.col("count")
    )
    key_stats = (
        counts.withColumn("key_dt", parse_date_key("day_key"))
        .groupBy(
            "table_name", "day_key", "key_dt", format_date("key_dt").alias("iso_day")
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(mismatch_count).alias("mismatched_rows"),
        )
    )
    # Unlike valid dates, invalid keys have unbounded cardinality, so each gets its own partition.
    key_window = Window.partitionBy(
        "table_name", F.when(F.isnull("key_dt"), F.col("day_key"))
    )
    is_latest = F.col("key_dt") == F.max("key_dt").over(key_window)
    return key_stats.withColumn("is_watermark", all_not_null("key_dt") & is_latest)


def orphan_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count each table's rows that views exclude because their subscriber is in no snapshot."""
    lake = Lake(spark, lake_dir)
    subscribers = lake.read("subscriber_snapshots").select(
        "subscriber_id", F.lit(True).alias("known")
    )
    facts = (
        lake.read(table).select(F.lit(table).alias("table_name"), "subscriber_id")
        for table in SUBSCRIBER_FACTS
    )
    table_names = spark.tvf.explode(F.lit(list(SUBSCRIBER_FACTS))).toDF("table_name")
    is_orphan = all_not_null("subscriber_id") & F.isnull("known")
    return (
        reduce(DataFrame.union, facts)
        .groupBy("table_name", "subscriber_id")
        .count()
        .unionByName(
            table_names.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .join(subscribers.distinct(), "subscriber_id", "left")
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if("count", F.isnull("subscriber_id")).alias("keyless_rows"),
            sum_if("count", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_subscribers"),
        )
    )


def snapshot_retention(
    spark: SparkSession,
    lake_dir: str,
    run_date: date = RUN_DATE,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Return the row count and retention flag of each snapshot up to the run date."""
    row_counts = count_snapshot_rows(Lake(spark, lake_dir).read("subscriber_snapshots"))
    return with_retention_flag(row_counts, run_date, keep_days)


def late_recharges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find late-arriving recharges that a nightly watermark-based incremental load would miss."""
    recharges = Lake(spark, lake_dir).read("recharges")
    dated_recharges = recharges.select(
        "recharge_id",
        "subscriber_id",
        "amount",
        parse_date_key("day_key").alias("dt"),
        to_utc_date("arrived_at").alias("arrival_dt"),
    )
    # An unpartitioned window is safe here because its input has one row per day.
    prior_loads_window = Window.orderBy("arrival_dt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        dated_recharges.groupBy("arrival_dt")
        .agg(F.max("dt").alias("newest"))
        .select(
            "arrival_dt", F.max("newest").over(prior_loads_window).alias("watermark")
        )
    )
    return (
        dated_recharges.join(broadcast_if_small(watermarks), "arrival_dt")
        .filter(F.col("dt") <= F.col("watermark"))
        .select(
            *dated_recharges.columns,
            "watermark",
            F.datediff("arrival_dt", "dt").alias("days_late"),
        )
        .distinct()
    )


def view_reconciliation(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the view rows that publishing the latest snapshots would add, remove or change."""
    lake = Lake(spark, lake_dir)
    compare_columns = ("plan_id", "status", "balance")

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        prefixed = (F.col(name).alias(f"{side}_{name}") for name in compare_columns)
        return df.select(*LINE_KEY, *prefixed, F.lit(True).alias(f"in_{side}"))

    old = prefix_columns(
        lake.read("published_view").withColumn("status", normalize_code("status")),
        "old",
    )
    new = prefix_columns(
        get_base_as_of(lake.read("subscriber_snapshots"), run_date), "new"
    )
    is_changed = any_of(
        ~F.equal_null(f"old_{name}", f"new_{name}") for name in compare_columns
    )
    change_type = (
        F.when(F.isnull("in_old"), "ADDED")
        .when(F.isnull("in_new"), "REMOVED")
        .when(is_changed, "CHANGED")
    )
    value_columns = (
        f"{side}_{name}" for name in compare_columns for side in ("old", "new")
    )
    return (
        old.join(new, LINE_KEY, "full")
        .select(*LINE_KEY, change_type.alias("difference"), *value_columns)
        .filter(all_not_null("difference"))
    )


def topup_reconciliation(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE, days: int = 30
) -> DataFrame:
    """Find mismatches between network top-up events and recharges, by subscriber and date."""
    lake = Lake(spark, lake_dir)

    def prepare_topups(df: DataFrame, id_column: str, is_recharge: bool) -> DataFrame:
        recent = df.filter(
            all_not_null("subscriber_id") & in_lookback_window("ts", run_date, days)
        )
        topups = recent.select(
            id_column, "subscriber_id", to_utc_date("ts").alias("dt"), "amount"
        )
        return (
            topups.distinct()
            .drop(id_column)
            .withColumn("is_recharge", F.lit(is_recharge))
        )

    events = lake.read("account_events").filter(F.col("kind") == TOPUP)
    combined = prepare_topups(
        lake.read("recharges"), "recharge_id", is_recharge=True
    ).union(prepare_topups(events, "event_id", is_recharge=False))
    is_recharge = F.col("is_recharge")
    mismatch_type = (
        F.when(F.col("event_count") < F.col("recharge_count"), "MISSING_EVENT")
        .when(F.col("recharge_count") < F.col("event_count"), "MISSING_RECHARGE")
        .when(F.col("recharge_amount") != F.col("event_amount"), "AMOUNT")
    )
    return (
        combined.groupBy("subscriber_id", "dt")
        .agg(
            F.count_if(is_recharge).alias("recharge_count"),
            F.count_if(~is_recharge).alias("event_count"),
            money_sum("amount", is_recharge).alias("recharge_amount"),
            money_sum("amount", ~is_recharge).alias("event_amount"),
        )
        .withColumn("finding", mismatch_type)
        .filter(all_not_null("finding"))
    )


def approx_balance_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute approximate balance quantiles per snapshot to monitor day-over-day drift."""
    staged = stage(Lake(spark, lake_dir).read("subscriber_snapshots")).filter(
        all_not_null("balance")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    # Integer cents lose no precision in the sketch, so every estimate is an actual balance.
    cents = (F.col("balance") * 100).cast("long")
    estimates = F.percentile_approx(cents, list(quantiles.values()), QUANTILE_ACCURACY)
    balance_stats = staged.groupBy("market", "dt").agg(
        F.count("*").alias("balance_count"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        estimates.cast("array<decimal(14,0)>").alias("cents"),
    )
    quantile_columns = {
        name: (F.col("cents")[index] / 100).cast("decimal(12,2)")
        for index, name in enumerate(quantiles)
    }
    return balance_stats.withColumns(quantile_columns).drop("cents")
