"""Jobs that publish one-row-per-subscriber views."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.days import as_date
from subscriber_mart.operators.freshness import get_watermark_date
from subscriber_mart.operators.joins import broadcast_if_small, filter_by_keys
from subscriber_mart.operators.profiles import (
    attach_postpaid,
    attach_responses,
    build_subscriber_view,
)
from subscriber_mart.operators.responses import (
    FIXED_PRODUCT,
    POSTPAID_PRODUCT,
    attach_responses_by_run,
    summarize_responses,
)
from subscriber_mart.operators.rows import require_unique
from subscriber_mart.operators.scores import (
    get_scores_as_of_data_date,
    get_scores_as_of,
)
from subscriber_mart.operators.snapshots import (
    to_subscriber_base,
    get_base_as_of,
    filter_market,
    build_snapshot_calendar,
    stage,
)
from subscriber_mart.plans.bases import BASE_COLUMNS, MarketBase, read_latest_base
from subscriber_mart.plans.campaigns import stage_market_mail
from subscriber_mart.plans.run import Run
from subscriber_mart.session import run_concurrently
from subscriber_mart.settings import FIXED, POSTPAID, RUN_DATE
from subscriber_mart.sinks.publishing import (
    bootstrap_published_table,
    publish,
    with_first_seen,
)


def fixed_view(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the fixed-line view, enriched with postpaid lines, model scores and feedback."""
    run = Run.on(spark, lake_dir, warehouse_dir, run_date)
    return build_fixed_view(
        run, read_latest_base(run, FIXED), read_latest_base(run, POSTPAID)
    )


def build_fixed_view(run: Run, fixed: MarketBase, postpaid: MarketBase) -> DataFrame:
    """Build and publish the fixed-line view from the given subscriber bases."""

    def stage_scores() -> DataFrame:
        if fixed.is_new:
            return run.warehouse.fixed_scores.replace(
                get_scores_as_of(run.scores(), fixed.day)
            )
        return run.warehouse.fixed_scores.replace(
            get_scores_as_of_data_date(fixed.rows, run.scores())
        )

    def publish_view() -> DataFrame:
        scores, enriched_base = run_concurrently(
            run.spark, stage_scores, lambda: attach_postpaid(fixed.rows, postpaid.rows)
        )
        view = attach_responses(
            build_subscriber_view(
                enriched_base, scores.select("subscriber_id", "score")
            ),
            summarize_responses(run.responses(FIXED_PRODUCT), run.day),
        )
        return run.warehouse.fixed_view.replace(view, audit=require_unique)

    view, _ = run_concurrently(
        run.spark, publish_view, lambda: stage_market_mail(run, FIXED)
    )
    return view


def postpaid_view(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the postpaid view with collections feedback and copy it to the history table."""
    run = Run.on(spark, lake_dir, warehouse_dir, run_date)
    return build_postpaid_view(run, _land_if_newer(run, POSTPAID))


def build_postpaid_view(run: Run, base: MarketBase) -> DataFrame:
    """Build and publish the postpaid view from the given subscriber base."""

    def publish_view() -> DataFrame:
        responses = summarize_responses(run.responses(POSTPAID_PRODUCT), run.day)
        view = attach_responses(base.rows, responses)
        view = run.warehouse.postpaid_view.replace(view, audit=require_unique)
        if base.day is not None:
            history_rows = view.withColumn("run_dt", as_date(run.day))
            run.warehouse.postpaid_view_history.replace_partition(
                history_rows, base.day
            )
        return view

    view, _ = run_concurrently(
        run.spark, publish_view, lambda: stage_market_mail(run, POSTPAID)
    )
    return view


def view_history_backfill(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    first_run: date = RUN_DATE - timedelta(days=9),
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill the postpaid view history as if the job had run daily over a date range.

    Runs that use the same snapshot overwrite the same partition, so only the last one is computed.
    All partitions are built in one pass and each is published atomically. Returns the full history.
    """
    if first_run > last_run:
        raise ValueError(
            f"The first run date {first_run} is after the last, {last_run}"
        )
    run = Run.on(spark, lake_dir, warehouse_dir, last_run)
    postpaid = filter_market(run.snapshots, POSTPAID)
    history = run.warehouse.postpaid_view_history

    effective_to = F.coalesce(F.date_sub("next_dt", 1), as_date(last_run))
    runs = broadcast_if_small(
        build_snapshot_calendar(postpaid)
        .select("dt", effective_to.alias("run_dt"))
        .filter(F.col("run_dt") >= first_run)
    )
    bases = stage(filter_by_keys(postpaid, runs.select("dt"))).join(runs, "dt")
    history_rows = attach_responses_by_run(
        bases.withColumnRenamed("dt", "data_dt").select(*BASE_COLUMNS, "run_dt"),
        run.responses(POSTPAID_PRODUCT),
        first_run,
        last_run,
    )
    history.replace_partitions(history_rows)
    return history.read().select(
        "data_dt",
        "subscriber_id",
        "run_dt",
        "plan_id",
        "status",
        "balance",
        "response_count",
    )


def publish_market(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    market: str = POSTPAID,
) -> DataFrame:
    """Overwrite a market's partition with its latest snapshot and return the full published table."""
    run = Run.on(spark, lake_dir, warehouse_dir, run_date)
    published = run.warehouse.published
    snapshots = filter_market(run.lake.read("subscriber_snapshots"), market)
    base, _ = run_concurrently(
        spark,
        lambda: get_base_as_of(snapshots, run_date),
        lambda: bootstrap_published_table(published, run.lake.read("published_view")),
    )
    publish(with_first_seen(base, published.read_partition(market)), published, market)
    return published.read()


def _land_if_newer(run: Run, market: str) -> MarketBase:
    """Refresh the market's landed snapshot if the lake has a newer one, then return its base."""
    landing_table = run.warehouse.landed_snapshot
    landed = landing_table.read_partition(market)
    landed_date = get_watermark_date(landed, "dt")
    if landed_date is not None and landed_date > run.day:
        raise ValueError(
            f"{landed_date} is landed already; use the backfill to replay {run.day}"
        )

    lake_date = run.served_day(market)
    if (lake_date or date.min) > (landed_date or date.min):
        landed = landing_table.replace_partition(
            run.snapshot(market, lake_date), market
        )
        landed_date = lake_date
    return MarketBase(
        market, to_subscriber_base(landed).select(BASE_COLUMNS), landed_date
    )
