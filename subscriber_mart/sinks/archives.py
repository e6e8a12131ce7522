"""Archive of the raw lines of delivered files, partitioned by delivery date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.errors import DataQualityError
from subscriber_mart.filesystem import OwnedDirectory
from subscriber_mart.functions.days import to_utc_date
from subscriber_mart.operators.joins import broadcast_if_small
from subscriber_mart.operators.rows import filter_new_rows
from subscriber_mart.sinks.tables import AppendTable
from subscriber_mart.sources.depot import DELIVERY_KEY, TableDepot


def list_archived_deliveries(archive: AppendTable) -> DataFrame:
    return TableDepot(archive.read()).deliveries()


def archive_lines(
    lines: DataFrame, archive: AppendTable, consume: OwnedDirectory | None = None
) -> None:
    """Append deliveries that are not yet archived, validating each written copy before commit.

    ``consume`` is the job-owned inbox directory that the lines were read from. It is deleted after
    validation succeeds and retained on any failure. Providers' files are never deleted.
    """
    if archive.exists():
        lines = filter_new_rows(
            lines, broadcast_if_small(list_archived_deliveries(archive)), DELIVERY_KEY
        )
    new_lines = lines.withColumn("delivery_dt", to_utc_date("delivered_at"))
    archive.append(
        new_lines, audit=lambda written: _require_same_size(new_lines, written)
    )
    if consume is not None:
        consume.remove()


def _require_same_size(source: DataFrame, archived: DataFrame) -> None:
    def compute_signed_sizes(lines: DataFrame, sign: int) -> DataFrame:
        size = F.octet_length("line_text") * sign
        return lines.select(
            *DELIVERY_KEY, F.lit(sign).alias("lines"), size.alias("bytes")
        )

    mismatches = (
        compute_signed_sizes(source, 1)
        .union(compute_signed_sizes(archived, -1))
        .groupBy(*DELIVERY_KEY)
        .agg(((F.sum("lines") != 0) | (F.sum("bytes") != 0)).alias("differs"))
        .filter("differs")
    )
    [(count, example_uri)] = mismatches.agg(F.count("*"), F.min("uri")).collect()
    if count:
        raise DataQualityError(
            f"{count} archived deliveries differ in size, such as {example_uri}"
        )
