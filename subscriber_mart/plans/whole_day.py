"""End-to-end daily pipeline: ingest all feeds, then build all views and marts."""

from datetime import UTC, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.days import to_utc
from subscriber_mart.operators.profiles import build_subscriber_view
from subscriber_mart.operators.snapshots import LINE_KEY, filter_market
from subscriber_mart.plans import feedback, file_loads, replication
from subscriber_mart.plans.bases import (
    MarketBase,
    land_and_stage_base,
    stage_churned_lines,
)
from subscriber_mart.plans.daily import RefreshJob, refresh_markets
from subscriber_mart.plans.run import Run
from subscriber_mart.plans.views import build_postpaid_view
from subscriber_mart.session import run_concurrently
from subscriber_mart.settings import (
    DEADLINE,
    FIXED,
    MARKETS,
    POSTPAID,
    PREPAID,
    RUN_DATE,
)
from subscriber_mart.sinks.warehouse import Warehouse

_RESPONSE_COLUMNS = ("response_count", "last_code")
_ACTIVITY_COLUMNS = (
    "topups_28d",
    "amount_28d",
    "low_balance_28d",
    "adjustments_28d",
    "best_offer_id",
)


def whole_day_run(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = datetime.combine(RUN_DATE, time(16), UTC),
    deadline: str = DEADLINE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Ingest the day's feedback, scores, offers, recharges and events, then build downstream tables.

    Markets are checked, refreshed, published and backed up as in ``daily_refresh``. This job also
    lands new snapshots, stages churned fixed lines, and writes the postpaid view and its history.
    Any failed step fails the run. Loads are idempotent, so a retry completes the run without
    duplicating data.

    Returns every published subscriber with the key metrics for their market.
    """
    run = Run.on(spark, lake_dir, warehouse_dir, to_utc(run_time).date())
    _ingest_feeds(run, depot_dir)
    refresh_job = RefreshJob(
        "whole_day_run", land_and_stage_base, _build_additional_outputs
    )
    refresh_markets(run, run_time, deadline, routine=refresh_job)
    return _read_published_measures(run.warehouse)


def _ingest_feeds(run: Run, depot_dir: str | None) -> None:
    job_args = run.spark, run.lake.root, run.warehouse.root

    def load_feedback() -> None:
        feedback.bootstrap_response_history(run.lake, run.warehouse)
        jobs = feedback.fixed_feedback_history, feedback.postpaid_feedback_history
        run_concurrently(
            run.spark, *(partial(job, *job_args, run.day, depot_dir) for job in jobs)
        )

    run_concurrently(
        run.spark,
        load_feedback,
        lambda: file_loads.score_intake(*job_args, run.day, depot_dir),
        lambda: file_loads.ingest_offers(run, depot_dir),
        lambda: replication.recharge_catch_up(*job_args),
        lambda: replication.copy_events(*job_args, run.day),
    )


def _build_additional_outputs(run: Run, base: MarketBase) -> None:
    if base.market == POSTPAID:
        build_postpaid_view(run, base)
    elif base.market == FIXED and base.is_new:
        stage_churned_lines(run, base)


def _read_published_measures(warehouse: Warehouse) -> DataFrame:
    top_offers = warehouse.prepaid_offers.read().filter("offer_rank = 1")
    top_offers = top_offers.selectExpr("subscriber_id", "offer_id AS best_offer_id")
    sources = {
        FIXED: (warehouse.fixed_view.read(), (*_RESPONSE_COLUMNS, "score")),
        POSTPAID: (warehouse.postpaid_view.read(), _RESPONSE_COLUMNS),
        PREPAID: (
            build_subscriber_view(warehouse.prepaid_profiles.read(), top_offers),
            _ACTIVITY_COLUMNS,
        ),
    }
    market_measures = (
        df.select(F.lit(market).alias("market"), "subscriber_id", *columns)
        for market, (df, columns) in sources.items()
    )
    measures = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), market_measures
    )
    published = filter_market(warehouse.published.read(), *MARKETS).select(
        *LINE_KEY, "data_dt"
    )
    return published.join(measures, LINE_KEY, "left")
