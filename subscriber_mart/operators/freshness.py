"""Freshness checks that detect unloaded source data and choose the action for a run.

A watermark is a table's latest date. ``src`` is the source watermark and ``tgt`` the target
watermark; either is null for an empty table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import ColumnOrName, as_column, all_not_null
from subscriber_mart.functions.days import (
    DateLike,
    as_date,
    days_behind,
    watermark_or_default,
    expected_latest_date,
    parse_date,
    parse_date_key,
    is_past_deadline,
    to_date_key,
)
from subscriber_mart.settings import EXPECTED_LAG_DAYS, PREPAID

# Freshness check states.
NO_NEW_DATA = 0
NEW = 1
CURRENT = 2

# Run actions.
FULL = "FULL"
DERIVED_ONLY = "DERIVED_ONLY"
WAIT = "WAIT"
ERROR = "ERROR"

# Values of the load log's side column.
SOURCE = "SOURCE"
TARGET = "TARGET"


def compute_watermark(df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Return one row with the table's latest date, which is null if the table is empty."""
    return df.agg(F.max(date_col).alias("watermark"))


def get_watermark_date(df: DataFrame, date_col: ColumnOrName) -> date | None:
    """Collect the watermark to the driver, for control flow and for filters that prune a scan."""
    [(watermark,)] = compute_watermark(df, date_col).collect()
    return watermark


def rows_after_watermark(
    df: DataFrame, date_key: str, watermark: date | None
) -> DataFrame:
    """Return rows with a valid date key after ``watermark``, or any valid key if it is None."""
    valid_rows = df.filter(parse_date_key(date_key).isNotNull())
    if watermark is None:
        return valid_rows
    # Compare the raw keys so that the scan can prune older dates.
    return valid_rows.filter(F.col(date_key) > to_date_key(watermark))


def get_market_watermarks(
    df: DataFrame, date_col: ColumnOrName, markets: Sequence[str]
) -> DataFrame:
    """Return the watermark for each of ``markets``, including those with no rows."""
    dates = df.filter(F.col("market").isin(*markets)).select(
        "market", as_date(date_col).alias("day")
    )
    placeholders = df.sparkSession.tvf.explode(F.lit(list(markets))).select(
        "col", as_date(None)
    )
    return (
        dates.union(placeholders).groupBy("market").agg(F.max("day").alias("watermark"))
    )


def join_watermarks(
    source: DataFrame, target: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Combine two watermark tables as ``src`` and ``tgt``, keeping keys from either side."""
    combined = source.withColumnRenamed("watermark", "src").unionByName(
        target.withColumnRenamed("watermark", "tgt"), allowMissingColumns=True
    )
    return combined.groupBy(*by).agg(
        F.max("src").alias("src"), F.max("tgt").alias("tgt")
    )


def with_load_date(loads: DataFrame) -> DataFrame:
    """Add ``data_dt``, the date of the loaded data, to the load log. Invalid dates become null."""
    return loads.withColumn("data_dt", parse_date("data_day"))


def value_for_side(side: str, value: ColumnOrName) -> Column:
    """Return ``value`` for load log rows on the given ``side``, and null otherwise."""
    return F.when(F.col("side") == side, as_column(value))


def is_newer() -> Column:
    """True if the source has a date later than every date in the target. Never null."""
    return all_not_null("src") & (F.isnull("tgt") | (F.col("src") > F.col("tgt")))


def freshness_newer_only() -> Column:
    """Return the state for unscheduled feeds, based only on whether the source is ahead."""
    return F.when(is_newer(), NEW).otherwise(NO_NEW_DATA)


def freshness_newer_first(expected_date: DateLike) -> Column:
    """Return the state for feeds that load any newer date and are current at ``expected_date``."""
    is_current = F.col("tgt") == as_date(expected_date)
    return F.when(is_newer(), NEW).when(is_current, CURRENT).otherwise(NO_NEW_DATA)


def freshness_expected_first(expected_date: DateLike) -> Column:
    """Return the state for feeds that load only ``expected_date`` and ignore other dates."""
    expected_date = as_date(expected_date)
    return (
        F.when(F.col("tgt") == expected_date, CURRENT)
        .when(F.col("src") == expected_date, NEW)
        .otherwise(NO_NEW_DATA)
    )


def with_market_state(watermarks: DataFrame, run_date: date) -> DataFrame:
    """Add each market's ``expected`` date and its ``state`` under its own freshness policy."""
    market = F.col("market")
    lag = F.coalesce(
        *(F.when(market == name, days) for name, days in EXPECTED_LAG_DAYS.items())
    )
    state = F.when(market == PREPAID, freshness_expected_first("expected")).otherwise(
        freshness_newer_first("expected")
    )
    return watermarks.withColumn(
        "expected", expected_latest_date(run_date, lag)
    ).withColumn("state", state)


def with_replication_lag(
    watermarks: DataFrame, empty_target: DateLike = None
) -> DataFrame:
    """Add a ``caught_up`` flag and the target's lag in days.

    The lag of an empty target is unknown. ``assumed_days_behind`` uses ``empty_target`` as its
    default watermark instead.
    """
    return watermarks.withColumns(
        {
            "caught_up": ~is_newer(),
            "days_behind": days_behind("src", "tgt"),
            "assumed_days_behind": days_behind(
                "src", watermark_or_default("tgt", empty_target)
            ),
        }
    )


def action_for(state: Column, past_deadline: Column) -> Column:
    """Map ``state`` to a run action. After the deadline the run proceeds with the existing base."""
    return (
        F.when(state == NEW, FULL)
        .when((state == CURRENT) | past_deadline, DERIVED_ONLY)
        .when(state == NO_NEW_DATA, WAIT)
        .otherwise(ERROR)
    )


def with_action(checks: DataFrame, deadline: str) -> DataFrame:
    """Add ``past_deadline`` and the resulting ``action`` to each logged check.

    A check that is not later than its request belongs to an earlier run, and is an error.
    """
    is_after_request = F.col("checked_at") > F.col("requested_at")
    action = F.when(
        is_after_request, action_for(F.col("state"), F.col("past_deadline"))
    ).otherwise(ERROR)
    return checks.withColumn(
        "past_deadline", is_past_deadline("checked_at", deadline)
    ).withColumn("action", action)


def get_last_successful_checks(checks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the number of ``attempts`` and the latest successful check, if any, per group."""
    sort_key = F.when(
        F.col("succeeded") & all_not_null("checked_at"),
        F.struct("checked_at", "check_id"),
    )
    output_cols = ("check_id", "requested_at", "checked_at", "state")
    return checks.groupBy(*by).agg(
        F.count("*").alias("attempts"),
        *(F.max_by(name, sort_key).alias(name) for name in output_cols)
    )
