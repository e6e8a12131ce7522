"""Daily orchestration: check freshness, then refresh, publish and back up the markets that are due."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart import filesystem
from subscriber_mart.functions.columns import all_not_null, zero_if_null
from subscriber_mart.functions.days import as_date, to_utc, is_past_deadline
from subscriber_mart.operators import freshness
from subscriber_mart.operators.snapshots import filter_market
from subscriber_mart.plans.bases import (
    MarketBase,
    read_published_base,
    read_latest_base,
    stage_base,
)
from subscriber_mart.plans.marts import (
    build_fixed_mart,
    build_postpaid_mart,
    build_prepaid_mart,
)
from subscriber_mart.plans.run import Run
from subscriber_mart.session import run_once, run_concurrently
from subscriber_mart.settings import DEADLINE, MARKETS, POSTPAID, PREPAID, RUN_DATE
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import PointInTimeLake

RUN_TIME = datetime.combine(RUN_DATE, time(14), UTC)


class RefreshJob(NamedTuple):
    """A job's name in the check log, its base staging function and a hook for additional outputs."""

    job: str = "daily_refresh"
    stage: Callable[[Run, str, date | None], MarketBase] = stage_base
    build_more: Callable[[Run, MarketBase], None] = lambda run, base: None


class _RefreshTask(NamedTuple):
    """A logged decision to refresh a market from the snapshot dated ``day``."""

    market: str
    checked_at: datetime
    action: str
    day: date | None

    def finished_marker(self, warehouse: Warehouse) -> str:
        marker_name = (
            f"{self.checked_at:%Y%m%dT%H%M%S}_{self.market}_{self.action}_{self.day}"
        )
        return warehouse.folder(f"control/finished/{marker_name}")


def daily_refresh(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    deadline: str = DEADLINE,
    markets: Sequence[str] = MARKETS,
) -> DataFrame:
    """Check each market's freshness, then refresh, publish and back up those that are due.

    ``FULL`` stages the new snapshot and rebuilds everything from it. ``DERIVED_ONLY`` keeps the
    published subscribers and recomputes their features. ``WAIT`` is a no-op: the scheduler should
    retry later. Markets run concurrently. A failure in one fails the run without blocking the
    others, and the next run resumes pending refreshes first, regardless of its date.

    Returns each market's freshness check and action, with its published date and row count after
    the refresh. A naive ``run_time`` is treated as UTC.
    """
    if not markets or not set(markets) <= set(MARKETS):
        raise ValueError(f"Markets must be among {MARKETS}, not {markets}")
    run = Run.on(spark, lake_dir, warehouse_dir, to_utc(run_time).date())
    checks = refresh_markets(run, run_time, deadline, sorted(set(markets)))

    published_stats = (
        filter_market(run.warehouse.published.read(), *markets)
        .groupBy("market")
        .agg(F.max("data_dt").alias("data_dt"), F.count("*").alias("subscribers"))
    )
    return (
        checks.select("market", "src", "tgt", "state", "action")
        .join(published_stats, "market", "left")
        .withColumn("subscribers", zero_if_null("subscribers"))
    )


def next_day_refresh(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    first_run_time: datetime = RUN_TIME - timedelta(days=1),
    days: int = 2,
    deadline: str = DEADLINE,
) -> DataFrame:
    """Replay the daily refresh on consecutive days, recording the published table after each run.

    Each run sees only snapshots dated before its run date, and the warehouse is the only state
    shared between runs. An interrupted replay resumes from the first incomplete day.
    Returns the three markets' published rows after every run.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    replay_table = warehouse.replayed_days
    run_times = [
        to_utc(first_run_time) + timedelta(days=offset) for offset in range(days)
    ]
    for run_time in run_times:
        run_date = run_time.date()
        if run_date.isoformat() in replay_table.partitions():
            continue
        refresh_markets(
            Run(PointInTimeLake(spark, lake_dir, run_date), warehouse, run_date),
            run_time,
            deadline,
        )
        # Prefer FULL: a retry logs a market as current if the interrupted attempt fully refreshed it.
        checks = warehouse.check_log.read().filter(F.col("checked_at") == run_time)
        action = F.max_by("action", F.col("action") == freshness.FULL).alias("action")
        market_actions = F.broadcast(checks.groupBy("market").agg(action))
        replay_table.replace_partition(
            warehouse.published.read().join(market_actions, "market"), run_date
        )
    return replay_table.read().filter(
        F.col("run_dt").isin([ts.date() for ts in run_times])
    )


def refresh_markets(
    run: Run,
    run_time: datetime,
    deadline: str,
    markets: Sequence[str] = MARKETS,
    routine: RefreshJob = RefreshJob(),
) -> DataFrame:
    """Resume pending refreshes, then log a freshness check per market and refresh those due."""
    run.prepare_to_publish()
    failures = _run_refreshes(
        run, _get_pending_refreshes(run.warehouse, markets), routine
    )
    if markets := [market for market in markets if market not in failures]:
        checks = _check_freshness(run, markets, to_utc(run_time), deadline)
        checks = run.warehouse.check_log.append(
            checks.withColumn("job", F.lit(routine.job))
        )
        failures |= _run_refreshes(run, _get_due_refreshes(checks), routine)
    if failures:
        raise next(iter(failures.values()))
    return checks


def _check_freshness(
    run: Run, markets: Sequence[str], run_time: datetime, deadline: str
) -> DataFrame:
    source_dates = (
        F.when(F.col("market") == market, as_date(run.served_day(market)))
        for market in markets
    )
    watermarks = freshness.get_market_watermarks(
        run.warehouse.published.read(), "data_dt", markets
    ).select(
        "market",
        F.coalesce(*source_dates).alias("src"),
        F.col("watermark").alias("tgt"),
    )
    checked_at = F.lit(run_time)
    action = freshness.action_for(
        F.col("state"), is_past_deadline(checked_at, deadline)
    )
    states = freshness.with_market_state(watermarks, run.day)
    return states.withColumns({"checked_at": checked_at, "action": action})


def _get_due_refreshes(checks: DataFrame) -> list[_RefreshTask]:
    base_date_col = F.when(F.col("action") == freshness.FULL, F.col("src")).otherwise(
        F.col("tgt")
    )
    due_refreshes = checks.filter(F.col("action") != freshness.WAIT).select(
        "market", F.unix_seconds("checked_at"), "action", base_date_col
    )
    return [
        _RefreshTask(
            market, datetime.fromtimestamp(epoch_seconds, UTC), action, base_date
        )
        for market, epoch_seconds, action, base_date in set(due_refreshes.collect())
    ]


def _get_pending_refreshes(
    warehouse: Warehouse, markets: Sequence[str]
) -> list[_RefreshTask]:
    """Return the logged refreshes that have no completion marker.

    Every run resumes pending work first, so only a market's latest check can be incomplete.
    """
    if not warehouse.check_log.exists():
        return []
    checks = filter_market(warehouse.check_log.read(), *markets).filter(
        all_not_null("action")
    )
    latest_check_times = checks.groupBy("market").agg(
        F.max("checked_at").alias("checked_at")
    )
    return [
        task
        for task in _get_due_refreshes(
            checks.join(latest_check_times, ["market", "checked_at"])
        )
        if not filesystem.exists(warehouse.spark, task.finished_marker(warehouse))
    ]


def _run_refreshes(
    current_run: Run, tasks: Sequence[_RefreshTask], routine: RefreshJob
) -> dict[str, Exception]:
    """Refresh markets concurrently, each as of its check date, and return failures by market."""
    check_dates = {task.checked_at.date() for task in tasks}
    runs_by_date = {
        day: Run(current_run.lake, current_run.warehouse, day) for day in check_dates
    } | {current_run.day: current_run}
    failures = {}

    def load_base(task: _RefreshTask) -> MarketBase:
        loader = routine.stage if task.action == freshness.FULL else read_published_base
        return loader(runs_by_date[task.checked_at.date()], task.market, task.day)

    base_loaders = {task: run_once(partial(load_base, task)) for task in tasks}

    def build_mart(run: Run, task: _RefreshTask, base: MarketBase) -> None:
        if base.market == PREPAID:
            build_prepaid_mart(run, base)
        elif base.market == POSTPAID:
            build_postpaid_mart(run, base)
        else:
            # The fixed-line mart needs the latest postpaid base; reuse it if this run stages it.
            postpaid_date = run.served_day(POSTPAID)
            postpaid_task = _RefreshTask(
                POSTPAID, task.checked_at, freshness.FULL, postpaid_date
            )
            postpaid_base = (
                base_loaders[postpaid_task]()
                if postpaid_task in base_loaders
                else read_latest_base(run, POSTPAID)
            )
            build_fixed_mart(run, base, postpaid_base)

    def run_task(task: _RefreshTask) -> None:
        run = runs_by_date[task.checked_at.date()]
        try:
            base = base_loaders[task]()
            steps = partial(build_mart, run, task, base), partial(
                routine.build_more, run, base
            )
            run_concurrently(run.spark, *steps)
            filesystem.touch(run.spark, task.finished_marker(run.warehouse))
        except Exception as exc:
            failures[task.market] = exc

    run_concurrently(current_run.spark, *(partial(run_task, task) for task in tasks))
    return failures
