"""JDBC readers for relational databases."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.settings import MOBILE_MARKETS

OPTIONS_PREFIX = "spark.subscriberMart.jdbc."
VIEW_TABLE = "published_view"

_VIEW_COLUMNS = (
    "market",
    "subscriber_id",
    "data_dt",
    "account_id",
    "plan_id",
    "status",
    "balance",
    "first_seen",
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` holds Spark JDBC options such as user and password."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession, url: str) -> "Database":
        """Read options from the session config so that passwords can stay off the command line."""
        options = {
            name.removeprefix(OPTIONS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(OPTIONS_PREFIX)
        }
        return cls(url, options)


def scan_jdbc(
    spark: SparkSession, database: Database, query: str, split_by: str | None = None
) -> DataFrame:
    """Push ``query`` down to the database and return its result with lowercase column names.

    If ``split_by`` names an integer result column, the read is range-partitioned on it and runs in
    parallel. The first and last ranges are open-ended, so every row is read exactly once.
    """
    options = {"fetchsize": "10000", **database.options}
    if split_by is not None:
        bounds_query = f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM ({query}) bounded"
        [(lower_bound, upper_bound)] = scan_jdbc(
            spark, database, bounds_query
        ).collect()
        if lower_bound is not None:
            options |= {
                "partitionColumn": split_by,
                "lowerBound": int(lower_bound),
                "upperBound": int(upper_bound),
                "numPartitions": database.max_connections,
            }
    df = spark.read.load(
        format="jdbc", url=database.url, dbtable=f"({query}) scanned", **options
    )
    return df.toDF(*(name.lower() for name in df.columns))


def scan_market_watermarks(
    spark: SparkSession,
    database: Database,
    *,
    markets: Sequence[str],
    table: str = VIEW_TABLE,
) -> DataFrame:
    """Return each market's latest ``data_dt`` in a published view, fetching one row per market."""
    watermarks_df = scan_jdbc(spark, database, _build_watermark_query(table, markets))
    return watermarks_df.select(
        "market", F.col("last_dt").cast("date").alias("watermark")
    )


def scan_current_view(
    spark: SparkSession,
    database: Database,
    *,
    markets: Sequence[str] = MOBILE_MARKETS,
    table: str = VIEW_TABLE,
) -> DataFrame:
    """Read the rows for each market's latest ``data_dt`` from a published view in a database.

    The market filter and latest-date lookup are pushed down, so only matching rows are transferred.
    """
    columns = ", ".join(f"v.{column}" for column in _VIEW_COLUMNS)
    query = f"""
        SELECT {columns}
        FROM {_validate_sql_identifier(table)} v
        JOIN ({_build_watermark_query(table, markets)}) newest
            ON v.market = newest.market AND v.data_dt = newest.last_dt
        WHERE {_build_market_predicate(markets)}"""
    return scan_jdbc(spark, database, query, split_by="subscriber_id")


def _build_watermark_query(table: str, markets: Sequence[str]) -> str:
    return f"""
        SELECT v.market, MAX(v.data_dt) AS last_dt
        FROM {_validate_sql_identifier(table)} v
        WHERE {_build_market_predicate(markets)}
        GROUP BY v.market"""


def _build_market_predicate(markets: Sequence[str]) -> str:
    """Build a SQL predicate that matches ``markets`` exactly.

    Lengths are compared because many databases ignore trailing spaces in string comparisons. The
    market column must therefore not be padded to a fixed width.
    """
    return " OR ".join(
        f"(v.market = '{_validate_sql_identifier(name)}' AND LENGTH(v.market) = {len(name)})"
        for name in markets
    )


def _validate_sql_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL, as Spark JDBC has no bind parameters."""
    if not re.fullmatch(r"[\w.]+", name):
        raise ValueError(f"{name!r} is not a plain table or market name")
    return name
