"""Jobs that turn snapshots into staged subscriber bases."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import as_date, parse_date_key, to_date_key
from subscriber_mart.functions.text import normalize_code
from subscriber_mart.operators.rows import with_columns_evaluated_once, filter_new_rows
from subscriber_mart.operators.snapshots import (
    to_subscriber_base,
    filter_market,
    get_latest_snapshot_dates,
    stage,
)
from subscriber_mart.plans.run import Run
from subscriber_mart.session import cached, run_concurrently
from subscriber_mart.settings import FIXED, MOBILE_MARKETS, RUN_DATE
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake

BASE_COLUMNS = [
    "subscriber_id",
    "account_id",
    "plan_id",
    "status",
    "balance",
    "data_dt",
]


@dataclass(frozen=True)
class MarketBase:
    """A market's base (one row of ``BASE_COLUMNS`` per subscriber) and its latest snapshot date.

    ``is_new`` is false when the published base is reused because there is no newer snapshot.
    """

    market: str
    rows: DataFrame
    day: date | None
    is_new: bool = True


def read_latest_base(run: Run, market: str) -> MarketBase:
    """Read a market's base from its latest snapshot without persisting it, for one-time use."""
    day = run.served_day(market)
    return MarketBase(
        market, to_subscriber_base(run.snapshot(market, day)).select(BASE_COLUMNS), day
    )


def stage_base(run: Run, market: str, day: date | None) -> MarketBase:
    """Write the lake snapshot for ``day`` as the market's staged base."""
    return _write_staged_base(run, market, day, run.snapshot(market, day))


def land_and_stage_base(run: Run, market: str, day: date | None) -> MarketBase:
    """Copy a full snapshot to the landing table, and stage the base from that copy."""
    landed = run.warehouse.landed_snapshot.replace_partition(
        run.snapshot(market, day), market
    )
    return _write_staged_base(run, market, day, landed)


def read_published_base(run: Run, market: str, day: date | None) -> MarketBase:
    """Read the market's published subscribers and normalize their status codes."""
    published = run.warehouse.published.read_partition(market)
    normalized = published.withColumn("status", normalize_code("status")).select(
        BASE_COLUMNS
    )
    return MarketBase(market, normalized, day, is_new=False)


def stage_churned_lines(run: Run, base: MarketBase) -> DataFrame:
    """Write the lines that are in the previous snapshot but missing from ``base``."""
    previous_day = run.served_day(base.market, before=base.day or date.min)
    previous = stage(run.snapshot(base.market, previous_day))
    churned = filter_new_rows(previous, base.rows, ["subscriber_id"]).withColumn(
        "data_dt", as_date(base.day)
    )
    return run.warehouse.churned_lines.replace_partition(churned, market=base.market)


def fixed_base_refresh(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Stage the latest fixed-line snapshot and the lines that churned since the previous one.

    Returns the union of both. Churned lines keep their last known values.
    """
    run = Run.on(spark, lake_dir, warehouse_dir, run_date)
    churned = stage_churned_lines(run, stage_base(run, FIXED, run.served_day(FIXED)))
    staged = run.warehouse.staged_bases.read_partition(market=FIXED)
    all_lines = staged.withColumn("churned", F.lit(False)).union(
        churned.withColumn("churned", F.lit(True))
    )
    return all_lines.select(
        "subscriber_id",
        "account_id",
        "plan_id",
        "status",
        "balance",
        "churned",
        "data_dt",
        F.datediff(as_date(run_date), "data_dt").alias("stale_days"),
    )


def mobile_base_refresh(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    markets: Sequence[str] = MOBILE_MARKETS,
) -> DataFrame:
    """Stage each mobile market's latest snapshot, selected by its numeric date key."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = filter_market(
        Lake(spark, lake_dir).read("subscriber_snapshots"), *markets
    )
    snapshot_date = parse_date_key("snap_key")

    def stage_market(market: str, day: date | None) -> DataFrame:
        latest = filter_market(snapshots, market).filter(
            F.col("snap_key") == to_date_key(day)
        )
        base = to_subscriber_base(latest.withColumn("dt", as_date(day)))
        return warehouse.staged_bases.replace_partition(base, market=market)

    def stage_markets() -> list[DataFrame]:
        keys = (
            snapshots.filter(all_not_null("subscriber_id"))
            .select("market", "snap_key")
            .distinct()
        )
        latest_dates = get_latest_snapshot_dates(
            with_columns_evaluated_once(keys, {"dt": snapshot_date}), markets, run_date
        )
        return run_concurrently(
            spark,
            *(
                partial(stage_market, *market_date)
                for market_date in latest_dates.items()
            )
        )

    def write_rejected_rows() -> None:
        reason = (
            F.when(F.isnull("snap_key"), "missing snap_key")
            .when(snapshot_date.isNull(), "invalid snap_key")
            .when(F.isnull("subscriber_id"), "missing subscriber_id")
        )
        with cached(
            snapshots.filter(reason.isNotNull()).withColumn("reject_reason", reason)
        ) as rejects:
            for market in markets:
                market_rejects = filter_market(rejects, market)
                warehouse.rejected_snapshot_rows.replace_partition(
                    market_rejects, market=market
                )

    staged, _ = run_concurrently(spark, stage_markets, write_rejected_rows)
    return reduce(DataFrame.union, staged)


def stage_subscribers(
    spark: SparkSession, lake_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean and stage the full snapshot history, with one row per line and day."""
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    return Warehouse(spark, warehouse_dir).staged_snapshots.replace(stage(snapshots))


def _write_staged_base(
    run: Run, market: str, day: date | None, snapshot: DataFrame
) -> MarketBase:
    staged = run.warehouse.staged_bases.replace_partition(
        to_subscriber_base(snapshot), market=market
    )
    return MarketBase(market, staged.select(BASE_COLUMNS), day)
