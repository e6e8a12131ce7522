"""File ingestion jobs and their shared backup, quarantine and landing steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.days import before
from subscriber_mart.functions.uris import uri_file_name
from subscriber_mart.operators.offers import get_top_offers, filter_known_subscribers
from subscriber_mart.operators.rows import require_matching_row_counts
from subscriber_mart.operators.scores import latest_scores
from subscriber_mart.plans.run import Run
from subscriber_mart.session import cached, run_concurrently
from subscriber_mart.settings import PREPAID, RUN_DATE
from subscriber_mart.sinks.raw_files import read_raw_files, write_raw_files
from subscriber_mart.sinks.tables import Table
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources import feeds, parsing
from subscriber_mart.sources.depot import DELIVERY_KEY, Depot, open_depot


@dataclass(frozen=True)
class FileLoad:
    """One load of a job, identified by run date or sequence number. A rerun overwrites its output."""

    warehouse: Warehouse
    job: str
    name: date | int

    def fetch(
        self, depot: Depot, selected_feeds: Sequence[feeds.Feed], **filters
    ) -> DataFrame:
        """Back up the files selected by ``Depot.feed_lines`` and return the lines from the backup."""
        backup_dir = self.warehouse.folder(f"backups/files/{self.job}/{self.name}")
        write_raw_files(depot.feed_lines(selected_feeds, **filters), backup_dir)
        return read_raw_files(self.warehouse.spark, backup_dir, selected_feeds)

    def set_aside(self, parsed: DataFrame) -> DataFrame:
        """Quarantine and return the rejected lines, with their source file and reject reason."""
        return self.warehouse.rejected_lines.replace_partition(
            parsing.filter_rejected(parsed), job=self.job, load=self.name
        )

    def rejected_earlier(self) -> DataFrame:
        """Return the delivery keys of lines rejected by this job's lower-numbered loads."""
        rejects = self.warehouse.rejected_lines.read_partition(job=self.job)
        return rejects.filter(F.col("load").cast("int") < self.name).select(
            *DELIVERY_KEY
        )

    def land(
        self, data_lines: DataFrame, parsed: DataFrame, landing_table: Table
    ) -> tuple[DataFrame, DataFrame]:
        """Write the accepted and rejected rows, and reconcile their counts with the input."""
        with cached(parsed):
            landed, rejects = run_concurrently(
                self.warehouse.spark,
                lambda: landing_table.replace(parsing.filter_accepted(parsed)),
                lambda: self.set_aside(parsed),
            )
        require_matching_row_counts(data_lines, landed, rejects)
        return landed, rejects


def read_date_markers(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Read the snapshot date from each single-value marker file."""
    load = FileLoad(Warehouse(spark, warehouse_dir), "date_markers", run_date)
    lines = load.fetch(open_depot(spark, lake_dir, depot_dir), [feeds.DATE_MARKERS])
    marker_name = F.regexp_replace(uri_file_name("uri"), r"\.csv\z", "")
    return parsing.parse_date_markers(lines).select(
        "uri", marker_name.alias("marker"), "delivered_at", "marker_dt"
    )


def scan_dated_feed(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    feed_names: Sequence[str] = tuple(feed.name for feed in feeds.CALL_RECORD_FEEDS),
    first_day: date = RUN_DATE - timedelta(days=5),
    last_day: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Read the well-formed records of the given feedback feeds over a range of file dates."""
    if not feed_names or not set(feed_names) <= set(feeds.FEEDBACK_FEEDS):
        raise ValueError(
            f"Feeds must be among {list(feeds.FEEDBACK_FEEDS)}, not {feed_names}"
        )
    selected_feeds = [feeds.FEEDBACK_FEEDS[name] for name in feed_names]
    load = FileLoad(Warehouse(spark, warehouse_dir), "dated_feeds", last_day)
    lines = load.fetch(
        open_depot(spark, lake_dir, depot_dir),
        selected_feeds,
        days=(first_day, last_day),
    )
    fields = dict.fromkeys(field for feed in selected_feeds for field in feed.fields)
    records = parsing.filter_accepted(parsing.parse_csv(lines, selected_feeds))
    return records.select("uri", "feed", "file_dt", *fields)


def land_snapshot(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Load the delivered snapshot extracts into the landing table.

    Returns every data line, either as typed fields or, if it is ``rejected``, as its raw text.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed = feeds.SNAPSHOT_EXTRACTS
    load = FileLoad(warehouse, feed.name, run_date)
    lines = load.fetch(open_depot(spark, lake_dir, depot_dir), [feed]).filter(
        parsing.is_csv_data()
    )
    landed, rejects = load.land(
        lines, parsing.parse_csv(lines, [feed]), warehouse.delivered_snapshots
    )
    return landed.select(
        "uri", F.lit(False).alias("rejected"), *feed.fields
    ).unionByName(
        rejects.select(
            "uri", F.lit(True).alias("rejected"), F.col("line_text").alias("raw_line")
        ),
        allowMissingColumns=True,
    )


def land_scores(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Incrementally load new deliveries of model score files into the landing table.

    A redelivered file is appended alongside its earlier deliveries. Returns all landed scores.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    landing_table = warehouse.landed_scores
    load = FileLoad(warehouse, feeds.SCORES.name, landing_table.last_write() + 1)
    lines = load.fetch(
        open_depot(spark, lake_dir, depot_dir),
        [feeds.SCORES],
        superseded=True,
        except_for=landing_table.read()
        .select(*DELIVERY_KEY)
        .union(load.rejected_earlier())
        .distinct(),
    ).filter(parsing.is_json_data())

    with cached(parsing.parse_scores(lines)) as parsed:
        rejects = load.set_aside(parsed)
        landing_table.append(
            parsing.filter_accepted(parsed),
            partial(require_matching_row_counts, lines, rejects),
        )
    return landing_table.read().drop("delivered_at")


def score_intake(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Ingest model scores and stage each subscriber's latest scores before the run date."""
    warehouse = Warehouse(spark, warehouse_dir)
    landed_scores = land_scores(spark, lake_dir, warehouse.root, run_date, depot_dir)
    prior_scores = landed_scores.filter(before("scored_at", run_date))
    return warehouse.staged_scores.replace(latest_scores(prior_scores))


def land_offers(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Load the recommender's current offer file from each host into the landing table."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed = feeds.OFFERS
    load = FileLoad(warehouse, feed.name, run_date)
    lines = load.fetch(open_depot(spark, lake_dir, depot_dir), [feed]).filter(
        parsing.is_csv_data()
    )
    parsed = parsing.parse_csv(lines, [feed], required=feed.fields)
    landed, _ = load.land(lines, parsed, warehouse.landed_offers)
    return landed


def offer_intake(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    depot_dir: str | None = None,
) -> DataFrame:
    """Ingest the current offer file and stage the top offers for each known prepaid subscriber."""
    return ingest_offers(Run.on(spark, lake_dir, warehouse_dir, run_date), depot_dir)


def ingest_offers(run: Run, depot_dir: str | None) -> DataFrame:
    landed_offers, prepaid_snapshot = run_concurrently(
        run.spark,
        lambda: land_offers(
            run.spark, run.lake.root, run.warehouse.root, run.day, depot_dir
        ),
        lambda: run.snapshot(PREPAID, run.served_day(PREPAID)),
    )
    return run.warehouse.staged_offers.replace(
        filter_known_subscribers(get_top_offers(landed_offers), prepaid_snapshot)
    )
