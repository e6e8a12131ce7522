"""Helpers for building small test data lakes and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Callable
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from subscriber_mart.sources.lake import SCHEMAS

HOST = "store://depot.example"

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
    "DECIMAL(3,2)": pa.decimal128(3, 2),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def jan(day: int | None) -> date | None:
    return None if day is None else date(2024, 1, day)


def jan_timestamp(day: int, time_of_day: str = "00:00") -> datetime:
    """Return a UTC timestamp for the given day and time in January 2024."""
    return datetime.fromisoformat(f"{jan(day)}T{time_of_day}").replace(tzinfo=UTC)


def money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def arrow_schema(ddl: str) -> pa.Schema:
    fields = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl)
    return pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])


def create_df(spark: SparkSession, ddl: str, records: list[tuple]) -> DataFrame:
    schema = arrow_schema(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


class LakeBuilder:
    """Build an initially empty lake. Each append writes a new file to simulate streaming input."""

    def __init__(self, root_dir: Path):
        self.root = str(root_dir)
        self._numbers = count(1)
        for table in SCHEMAS:
            (root_dir / f"{table}.parquet").mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, records: list[dict]) -> None:
        """Append rows to a table. Omitted columns are set to null."""
        arrow_table = pa.Table.from_pylist(records, arrow_schema(SCHEMAS[table]))
        pq.write_table(
            arrow_table,
            f"{self.root}/{table}.parquet/{next(self._numbers):06d}.parquet",
        )

    def add_snapshot(
        self, market: str, day: date, subscribers: dict[int, dict]
    ) -> None:
        """Add a snapshot of the given subscribers and their attributes."""
        defaults = {
            "market": market,
            "dt": day,
            "snap_key": int(f"{day:%Y%m%d}"),
            "status": "ACTIVE",
        }
        self.add(
            "subscriber_snapshots",
            [
                defaults
                | {"row_id": next(self._numbers), "subscriber_id": subscriber_id}
                | attributes
                for subscriber_id, attributes in subscribers.items()
            ],
        )

    def deliver(self, key: str, delivered_at: datetime, lines: list[str]) -> None:
        delivery = {"uri": f"{HOST}/{key}", "delivered_at": delivered_at}
        self.add(
            "delivery_lines",
            [
                delivery | {"line_no": line_no, "line_text": text}
                for line_no, text in enumerate(lines, 1)
            ],
        )


def make_published_line(market: str, subscriber_id: int, day: int) -> dict:
    record = {"market": market, "subscriber_id": subscriber_id}
    return record | {"data_dt": jan(day), "first_seen": jan(2)}


def run_sql(lake_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the lake's tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(lake_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def sql_rows(lake_dir: str, sql: str) -> list[tuple]:
    return _sorted_rows(run_sql(lake_dir, sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if not any(pa.types.is_floating(dtype) for dtype in expected.schema.types):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (extra.most_common(3), missing.most_common(3)) == ([], [])
        return
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        approx_values = (
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def capture_executed_plans(
    spark: SparkSession, log_dir: Path, action: Callable[[], DataFrame]
) -> list[str]:
    """Run ``action``, evaluate its result, and return all physical plans from Spark's event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        jvm.org.apache.spark.SparkConf(False)
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action().write.format("noop").mode("overwrite").save()
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as events:
        start_events = (
            json.loads(line) for line in events if "SQLExecutionStart" in line[:100]
        )
        return [event["physicalPlanDescription"] for event in start_events]


class SimulatedOutage(Exception):
    """Injected failure that interrupts a running job."""


def raise_outage(*_args, **_kwargs):
    raise SimulatedOutage("simulated outage")
