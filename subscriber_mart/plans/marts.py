"""Mart jobs that build subscriber profiles, dimensions and histories, and publish each market.

Each mobile mart backs up its market as a final step. Every step overwrites or upserts, so the
jobs are idempotent and safe to rerun or restart.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null
from subscriber_mart.functions.days import as_date
from subscriber_mart.functions.text import normalize_code
from subscriber_mart.operators.history import merge_adjacent_ranges, upsert
from subscriber_mart.operators.offers import filter_known_subscribers
from subscriber_mart.operators.profiles import (
    build_postpaid_profile,
    build_prepaid_profile,
    build_subscriber_view,
)
from subscriber_mart.operators.rate_plans import (
    plan_changes,
    build_plan_table,
    get_effective_plans,
)
from subscriber_mart.operators.snapshots import LINE_KEY, filter_market
from subscriber_mart.plans.backups import back_up_postpaid, back_up_prepaid
from subscriber_mart.plans.bases import MarketBase, stage_base
from subscriber_mart.plans.histories import History
from subscriber_mart.plans.run import Run
from subscriber_mart.plans.views import build_fixed_view
from subscriber_mart.session import run_concurrently
from subscriber_mart.settings import POSTPAID, PREPAID, RUN_DATE
from subscriber_mart.sinks.publishing import publish, with_first_seen
from subscriber_mart.sinks.tables import VersionedTable
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake


class _SubscriberTable:
    """A market's subscriber table, seeded from its partition of the published table.

    Unlike the published table, it retains subscribers missing from the latest snapshot, which
    preserves their ``first_seen``.
    """

    def __init__(self, run: Run, table: VersionedTable, base: MarketBase):
        self._published = run.warehouse.published
        self._table = table
        self._base = base
        self._known = table.read()
        if not table.exists():
            seed_subscribers = self._published.read_partition(base.market).drop(
                "market"
            )
            self._known = self._known.unionByName(
                seed_subscribers, allowMissingColumns=True
            )

    def dated_base(self) -> DataFrame:
        """Return the base with ``first_seen``, which only a new snapshot can change."""
        if self._base.is_new:
            return with_first_seen(self._base.rows, self._known)
        return build_subscriber_view(
            self._base.rows, self._known.select("subscriber_id", "first_seen")
        )

    def update(self, profiles: DataFrame) -> None:
        """Upsert the profiles, and publish them only if the base comes from a new snapshot."""
        self._table.replace(upsert(self._known, profiles, ["subscriber_id"]))
        if self._base.is_new:
            publish(profiles, self._published, self._base.market)


def build_fixed_mart(run: Run, base: MarketBase, postpaid_base: MarketBase) -> None:
    """Write the fixed-line view and publish its subscribers to the shared table."""
    build_fixed_view(run, base, postpaid_base)
    subscriber_table = _SubscriberTable(run, run.warehouse.fixed_subscribers, base)
    subscriber_table.update(subscriber_table.dated_base())


def prepaid_mart(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build prepaid profiles from recharges, plans and events, then update and publish the mart."""
    run = Run.on(spark, lake_dir, warehouse_dir, run_date).prepare_to_publish()
    base = stage_base(run, PREPAID, run.served_day(PREPAID))
    return build_prepaid_mart(run, base).drop("account_id")


def build_prepaid_mart(run: Run, base: MarketBase) -> DataFrame:
    """Build the prepaid mart from the given subscriber base and return the profiles."""
    warehouse = run.warehouse
    history = History(
        warehouse.status_history, warehouse.status_history_notes, ["status"], PREPAID
    )
    subscriber_table = _SubscriberTable(run, warehouse.prepaid_subscribers, base)

    def stage_profiles() -> DataFrame:
        plans = get_effective_plans(run.lake.read("rate_plans"), run.day)
        subscribers = subscriber_table.dated_base()
        profiles = build_prepaid_profile(
            subscribers, run.recharges(), run.events(), plans, run.day
        )
        return warehouse.prepaid_profiles.replace(profiles)

    def stage_offers() -> None:
        warehouse.prepaid_offers.replace(
            filter_known_subscribers(run.ranked_offers(), base.rows)
        )

    profiles, *_ = run_concurrently(
        run.spark,
        stage_profiles,
        stage_offers,
        lambda: _update_history(run, history, base),
    )
    subscriber_table.update(profiles)
    back_up_prepaid(run)
    return profiles


def postpaid_mart(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build postpaid profiles from plans and history, then update and publish the mart."""
    run = Run.on(spark, lake_dir, warehouse_dir, run_date).prepare_to_publish()
    return build_postpaid_mart(run, stage_base(run, POSTPAID, run.served_day(POSTPAID)))


def build_postpaid_mart(run: Run, base: MarketBase) -> DataFrame:
    """Build the postpaid mart from the given subscriber base and return the profiles."""
    warehouse = run.warehouse
    plan_versions = run.lake.read("rate_plans")
    plans = get_effective_plans(plan_versions, run.day)
    manifest_table = warehouse.postpaid_history_notes
    history = History(
        warehouse.postpaid_history, manifest_table, ["status", "plan_id"], POSTPAID
    )
    subscriber_table = _SubscriberTable(run, warehouse.postpaid_subscribers, base)
    ranges, base_profiles, _ = run_concurrently(
        run.spark,
        lambda: _update_history(run, history, base),
        lambda: build_postpaid_profile(subscriber_table.dated_base(), plans),
        lambda: warehouse.postpaid_plans.replace(build_plan_table(base.rows, plans)),
    )

    status_ranges = merge_adjacent_ranges(ranges, ["status"])
    plan_ranges = merge_adjacent_ranges(
        ranges.filter(all_not_null("plan_id")), ["plan_id"]
    )
    status_history, plan_change_history = run_concurrently(
        run.spark,
        lambda: warehouse.status_history.replace_partition(status_ranges, POSTPAID),
        lambda: warehouse.plan_changes.replace(
            plan_changes(plan_ranges, plan_versions)
        ),
    )
    current_statuses = status_history.filter("valid_to IS NULL")
    enriched_profiles = build_subscriber_view(
        base_profiles,
        current_statuses.selectExpr("subscriber_id", "valid_from AS status_since"),
        plan_change_history.groupBy("subscriber_id").agg(
            F.count("*").alias("plan_changes")
        ),
    ).withColumn("plan_changes", zero_if_null("plan_changes"))

    profiles = warehouse.postpaid_profiles.replace(enriched_profiles)
    subscriber_table.update(profiles)
    back_up_postpaid(run)
    return profiles


def upsert_subscribers(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert all snapshots up to the run date into the cross-market subscriber table.

    In a new warehouse, the table is seeded from the published view.
    """
    lake = Lake(spark, lake_dir)
    table = Warehouse(spark, warehouse_dir).subscribers
    existing = table.read() if table.exists() else lake.read("published_view")
    incoming = (
        lake.read("subscriber_snapshots")
        .filter(all_not_null("subscriber_id") & (F.col("dt") <= run_date))
        .withColumns(
            {
                "status": normalize_code("status"),
                "data_dt": F.col("dt"),
                "first_seen": F.col("dt"),
            }
        )
    )
    return table.replace(upsert(existing, incoming, LINE_KEY, tie_break=["row_id"]))


def _update_history(run: Run, history: History, base: MarketBase) -> DataFrame:
    """Update a market's validity ranges through the snapshot date of its base."""
    if base.day is None:
        return history.ranges.read_partition(base.market)
    through_base_date = F.col("dt") <= as_date(base.day)
    snapshots = filter_market(run.snapshots, base.market)
    return history.update(
        snapshots.filter(through_base_date),
        run.stamps(base.market).filter(through_base_date),
    )
