"""CSV extracts for exchange with other systems. An extract is a directory of files with headers."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from subscriber_mart import filesystem
from subscriber_mart.functions.days import format_date, parse_iso_date
from subscriber_mart.sources.parsing import QUOTE_ESCAPE_OPTIONS

# Preserve leading and trailing whitespace, quotes, backslashes and newlines on a round trip.
_CSV_OPTIONS = {
    **QUOTE_ESCAPE_OPTIONS,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
RECORDS_PER_FILE = 1_000_000


def write_extract(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a CSV extract, overwriting ``folder``."""
    writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    writer.mode("overwrite").csv(folder)


def export_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` to a unique directory under ``root`` and return its path."""
    folder = f"{root}/{uuid.uuid4().hex}"
    write_extract(df, folder)
    return folder


def extract_name(name: str, day: date | None = None) -> str:
    return name if day is None else f"{name}_{day.isoformat()}"


def publish_extract(
    spark: SparkSession, extract: str, target: str, workspace: str
) -> None:
    """Stage a byte-for-byte copy of an extract, then swap it into ``target``.

    Each task copies one file. The previously published extract is retained under ``workspace``,
    or left in place on failure.
    """
    staging_dir = f"{workspace}/{uuid.uuid4().hex}"
    lines = _create_file_per_task_session(spark).read.text(extract, lineSep="\n")
    lines.write.option("maxRecordsPerFile", 0).text(f"{staging_dir}/new", lineSep="\n")
    filesystem.replace_directory(
        spark, f"{staging_dir}/new", target, keep_old_at=f"{staging_dir}/old"
    )


def read_extract(spark: SparkSession, extract: str, schema: str) -> DataFrame:
    """Read an extract with ``schema``. ``raw_record`` is null unless a record is malformed.

    Spark only validates the types of fields that a query uses, so materialize all of them.
    """
    return _read(spark, extract, f"{schema}, raw_record STRING")


def write_date_marker(watermark: DataFrame, folder: str) -> None:
    """Write a table's ``watermark`` as a single-value CSV file for downstream systems."""
    write_extract(watermark.select(format_date("watermark").alias("last_day")), folder)


def read_date_marker(spark: SparkSession, folder: str) -> DataFrame:
    marker = _read(spark, folder, "last_day STRING")
    return marker.select(parse_iso_date("last_day").alias("watermark"))


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    # Disable column pruning so Spark detects records with the wrong number of fields.
    reader = spark.read.options(**_CSV_OPTIONS, columnPruning=False).schema(schema)
    return reader.csv(folder, multiLine=True, columnNameOfCorruptRecord="raw_record")


def _create_file_per_task_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark`` that reads each file as its own partition."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    for name in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{name}", 2**40)
    return session
