"""Data lake reader. Each table is a Parquet file or directory, read with an explicit schema."""

from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from subscriber_mart import filesystem

SNAPSHOTS = """
    row_id BIGINT, subscriber_id BIGINT, account_id BIGINT, contact_id BIGINT, market STRING,
    dt DATE, snap_key INT, plan_id BIGINT, status STRING, balance DECIMAL(12,2), usage_mb INT,
    district STRING, activated_on DATE, remark STRING"""
PUBLISHED_VIEW = """
    market STRING, subscriber_id BIGINT, account_id BIGINT, data_dt DATE, plan_id BIGINT,
    status STRING, balance DECIMAL(12,2), first_seen DATE"""
RATE_PLANS = """
    version_id BIGINT, plan_id BIGINT, valid_from DATE, market STRING, plan_name STRING,
    family STRING, fee DECIMAL(12,2)"""
RECHARGES = """
    recharge_id BIGINT, subscriber_id BIGINT, day_key INT, ts TIMESTAMP, amount DECIMAL(12,2),
    channel STRING, offer_id BIGINT, arrived_at TIMESTAMP"""
ACCOUNT_EVENTS = """
    event_id BIGINT, subscriber_id BIGINT, kind STRING, amount DECIMAL(12,2), ts TIMESTAMP,
    arrived_at TIMESTAMP"""
MAIL_EVENTS = """
    event_id BIGINT, subscriber_id BIGINT, market STRING, campaign_id BIGINT, kind STRING,
    ts TIMESTAMP, link_url STRING"""
RESPONSE_HISTORY = """
    feed STRING, response_id BIGINT, subscriber_id BIGINT, campaign_id BIGINT, code STRING,
    ts TIMESTAMP"""
MODEL_SCORES = (
    "subscriber_id BIGINT, score_id BIGINT, score DECIMAL(3,2), scored_at TIMESTAMP"
)
OFFER_SCORES = (
    "subscriber_id BIGINT, offer_id BIGINT, score DECIMAL(3,2), batch_dt DATE"
)
FEED_LOADS = """
    load_id BIGINT, feed STRING, side STRING, data_day STRING, loaded_at TIMESTAMP,
    rows_loaded BIGINT"""
FRESHNESS_CHECKS = """
    check_id BIGINT, feed STRING, requested_at TIMESTAMP, checked_at TIMESTAMP,
    succeeded BOOLEAN, state INT"""
DELIVERY_LINES = "uri STRING, delivered_at TIMESTAMP, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "subscriber_snapshots": SNAPSHOTS,
    "published_view": PUBLISHED_VIEW,
    "rate_plans": RATE_PLANS,
    "recharges": RECHARGES,
    "account_events": ACCOUNT_EVENTS,
    "mail_events": MAIL_EVENTS,
    "response_history": RESPONSE_HISTORY,
    "model_scores": MODEL_SCORES,
    "offer_scores": OFFER_SCORES,
    "feed_loads": FEED_LOADS,
    "freshness_checks": FRESHNESS_CHECKS,
    "delivery_lines": DELIVERY_LINES,
}


class Lake:
    """Read-only access to the input tables under ``root``, each stored at ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return _load_table(self.spark.read, table, f"{self.root}/{table}.parquet")

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        # By default Spark skips files over a week old, which can include moved or restored files.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.root}/{table}.parquet"
        if not filesystem.is_directory(self.spark, path):
            # A file stream requires a directory or a glob, so pass a single file as a glob.
            path = f"{self.root}/{{{table}}}.parquet"
        return _load_table(reader, table, path)


class PointInTimeLake(Lake):
    """The lake as of ``day``, with snapshots and published rows limited to earlier dates."""

    _DATED_BY = {"subscriber_snapshots": "dt", "published_view": "data_dt"}

    def __init__(self, spark: SparkSession, root: str, day: date):
        super().__init__(spark, root)
        self._day = day

    def read(self, table: str) -> DataFrame:
        df = super().read(table)
        date_column = self._DATED_BY.get(table)
        return df if date_column is None else df.filter(F.col(date_column) < self._day)


def _load_table(
    reader: DataFrameReader | DataStreamReader, table: str, path: str
) -> DataFrame:
    """Load a table and restore the schema's column order, as Spark puts partition columns last."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return reader.schema(schema).parquet(path).selectExpr(*schema.names)
