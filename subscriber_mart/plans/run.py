"""Context shared by the steps of a run: the run date, available snapshots and latest inputs."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.days import as_date
from subscriber_mart.operators.changes import compute_file_fingerprints, with_file_hash
from subscriber_mart.operators.offers import get_top_offers, get_latest_batch
from subscriber_mart.operators.responses import filter_responses_by_product
from subscriber_mart.operators.snapshots import filter_market, get_snapshot
from subscriber_mart.session import run_once, run_concurrently
from subscriber_mart.settings import MARKETS
from subscriber_mart.sinks.publishing import bootstrap_published_table
from subscriber_mart.sinks.tables import AppendTable
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake


class Run:
    """Shared context for a pipeline run.

    The full snapshot history is scanned once to index its dates; steps then request specific dates.
    Tables populated by the ingestion jobs are read from the warehouse, falling back to the lake
    until their first load.
    """

    def __init__(self, lake: Lake, warehouse: Warehouse, day: date):
        self.spark = lake.spark
        self.lake = lake
        self.warehouse = warehouse
        self.day = day
        self._calendar = run_once(
            lambda: compute_file_fingerprints(with_file_hash(self.snapshots)).toArrow()
        )

    @classmethod
    def on(
        cls, spark: SparkSession, lake_dir: str, warehouse_dir: str | None, day: date
    ) -> "Run":
        return cls(Lake(spark, lake_dir), Warehouse(spark, warehouse_dir), day)

    def prepare_to_publish(self) -> "Run":
        """Ensure the published table is fully bootstrapped, and index the snapshots concurrently."""
        published_table = self.warehouse.published
        published_view = self.lake.read("published_view")
        run_concurrently(
            self.spark,
            self._calendar,
            lambda: bootstrap_published_table(published_table, published_view),
        )
        return self

    @cached_property
    def snapshots(self) -> DataFrame:
        """The three markets' snapshots up to the run date, as of first access."""
        through_run_date = F.col("dt").between(as_date(date.min), as_date(self.day))
        return filter_market(self.lake.read("subscriber_snapshots"), *MARKETS).filter(
            through_run_date
        )

    def snapshot(self, market: str, day: date | None) -> DataFrame:
        return get_snapshot(self.snapshots, market, day)

    def stamps(self, market: str) -> DataFrame:
        """Return one row per snapshot of the market, with its file fingerprint."""
        return filter_market(self.spark.createDataFrame(self._calendar()), market)

    def served_day(self, market: str, before: date = date.max) -> date | None:
        """Return the market's latest snapshot date prior to ``before``, however stale, or None."""
        snapshot_dates = (
            row["dt"] for row in self._calendar().to_pylist() if row["market"] == market
        )
        return max((day for day in snapshot_dates if day < before), default=None)

    def recharges(self) -> DataFrame:
        return self._loaded(self.warehouse.landed_recharges, "recharges")

    def events(self) -> DataFrame:
        return self._loaded(self.warehouse.events, "account_events")

    def responses(self, product: str) -> DataFrame:
        history = self._loaded(self.warehouse.response_history, "response_history")
        return filter_responses_by_product(history, product)

    def scores(self) -> DataFrame:
        """Return the union of the lake's model scores and those ingested from files."""
        lake_scores = self.lake.read("model_scores")
        return lake_scores.union(
            self.warehouse.landed_scores.read().select(lake_scores.columns)
        )

    def ranked_offers(self) -> DataFrame:
        if self.warehouse.staged_offers.exists():
            return self.warehouse.staged_offers.read()
        return get_top_offers(
            get_latest_batch(self.lake.read("offer_scores"), self.day)
        )

    def _loaded(self, table: AppendTable, lake_table_name: str) -> DataFrame:
        return table.read() if table.exists() else self.lake.read(lake_table_name)
