"""Snapshot selection and cleaning. A snapshot is all rows with the same ``market`` and ``dt``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import as_date
from subscriber_mart.functions.text import normalize_code, clean_text
from subscriber_mart.operators.joins import broadcast_if_small, filter_by_keys
from subscriber_mart.operators.rows import get_latest_per_key

LINE_KEY = ["market", "subscriber_id"]
SNAPSHOT_KEY = ["market", "dt"]

_COLUMN_CLEANERS = {
    "status": normalize_code,
    "district": clean_text,
    "remark": clean_text,
}


def filter_market(df: DataFrame, *markets: str) -> DataFrame:
    return df.filter(F.col("market").isin(*markets))


def stage(snapshots: DataFrame) -> DataFrame:
    """Keep and clean the latest correction per line and day, dropping null subscriber IDs."""
    latest = get_latest_per_key(
        snapshots.filter(all_not_null("subscriber_id")), [*LINE_KEY, "dt"], ["row_id"]
    )
    cleaned_cols = {
        name: clean(name)
        for name, clean in _COLUMN_CLEANERS.items()
        if name in latest.columns
    }
    return latest.withColumns(cleaned_cols).drop("row_id")


def aggregate_presence_days(snapshots: DataFrame) -> DataFrame:
    """Collect the snapshot dates on which each line appears into a sorted ``days`` array.

    The array size is bounded by the number of calendar days, regardless of a line's row count.
    This needs one shuffle, whereas ``distinct`` followed by a window needs two.
    """
    by_line = snapshots.filter(all_not_null(*LINE_KEY)).groupBy(*LINE_KEY)
    return by_line.agg(F.sort_array(F.collect_set("dt")).alias("days"))


def get_daily_presence(snapshots: DataFrame) -> DataFrame:
    """Return one row for each line and snapshot ``dt`` on which it appears."""
    return aggregate_presence_days(snapshots).select(
        *LINE_KEY, F.explode("days").alias("dt")
    )


def explode_presence_days(lines: DataFrame) -> DataFrame:
    """Explode ``aggregate_presence_days`` output into one row per line and ``dt``.

    ``last_seen`` and ``next_seen`` are the previous and next dates on which the line appears.
    """
    return lines.select("*", F.posexplode("days").alias("position", "dt")).select(
        *LINE_KEY,
        "dt",
        F.get("days", F.col("position") - 1).alias("last_seen"),
        F.get("days", F.col("position") + 1).alias("next_seen"),
    )


def build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each ``market`` and ``dt`` with that market's ``previous_dt`` and ``next_dt``."""
    window = Window.partitionBy("market").orderBy("dt")
    adjacent_dates = {
        "previous_dt": F.lag("dt").over(window),
        "next_dt": F.lead("dt").over(window),
    }
    return snapshots.select("market", "dt").distinct().withColumns(adjacent_dates)


def count_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("market", "dt").agg(F.count("*").alias("row_count"))


def get_latest_snapshot_dates(
    snapshots: DataFrame, markets: Sequence[str], as_of: date
) -> dict[str, date | None]:
    """Map each market to its latest snapshot date up to ``as_of``, regardless of age, or None."""
    latest_dates = _max_date_by_market(
        filter_market(snapshots, *markets), as_of
    ).collect()
    return dict.fromkeys(markets) | dict(latest_dates)


def get_snapshot(snapshots: DataFrame, market: str, day: date | None) -> DataFrame:
    """Return the snapshot for ``market`` and ``day``, or an empty DataFrame if there is none."""
    return snapshots.filter((F.col("market") == market) & (F.col("dt") == as_date(day)))


def get_latest_snapshots(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return each market's latest snapshot on or before ``as_of``.

    A market with a missing delivery falls back to an entire earlier snapshot, so lines that had
    already churned do not reappear.
    """
    return filter_by_keys(snapshots, _max_date_by_market(snapshots, as_of))


def to_subscriber_base(snapshot: DataFrame) -> DataFrame:
    """Stage snapshot rows as a subscriber base, renaming ``dt`` to ``data_dt``."""
    return stage(snapshot).withColumnRenamed("dt", "data_dt")


def get_base_as_of(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return each market's subscriber base as it was known on ``as_of``, one row per line."""
    return to_subscriber_base(get_latest_snapshots(snapshots, as_of))


def get_base_with_churn(
    snapshots: DataFrame, as_of: date, label_date: date
) -> DataFrame:
    """Return the ``as_of`` base, flagging lines that are absent on ``label_date`` as ``churned``."""
    retained = get_base_as_of(snapshots, label_date).select(
        *LINE_KEY, F.lit(False).alias("churned")
    )
    return (
        get_base_as_of(snapshots, as_of)
        .join(retained, LINE_KEY, "left")
        .fillna({"churned": True})
    )


def with_retention_flag(
    snapshot_dates: DataFrame, as_of: date, keep_days: int
) -> DataFrame:
    """Filter ``snapshot_dates`` (one row per snapshot) up to ``as_of`` and add a ``kept`` flag.

    Retention covers the last ``keep_days`` days and each market's last snapshot of every month.
    """
    month_end = F.max("dt").over(Window.partitionBy("market", F.trunc("dt", "month")))
    is_retained = (F.col("dt") == month_end) | (
        F.col("dt") > as_of - timedelta(days=keep_days)
    )
    return snapshot_dates.filter(F.col("dt") <= as_of).withColumn("kept", is_retained)


def find_churn_events(presence: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the presence rows whose ``next_seen`` is not their market's next snapshot date.

    ``churn_dt`` is the date of that snapshot, so a day without a snapshot never counts as churn.
    """
    next_snapshots = calendar.select("market", "dt", F.col("next_dt").alias("churn_dt"))
    return (
        presence.join(
            broadcast_if_small(next_snapshots.filter(all_not_null("churn_dt"))),
            ["market", "dt"],
        )
        .filter(~F.equal_null("next_seen", "churn_dt"))
        .withColumnRenamed("dt", "last_seen_dt")
    )


def _max_date_by_market(snapshots: DataFrame, as_of: date) -> DataFrame:
    return (
        snapshots.filter(F.col("dt") <= as_of)
        .groupBy("market")
        .agg(F.max("dt").alias("dt"))
    )
