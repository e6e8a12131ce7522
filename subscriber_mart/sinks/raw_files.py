"""Job-owned raw copies of delivered files.

Providers can overwrite their files at any time, so a load copies pending files first and reads from
the copy, which also serves as an audit trail. Large files are split into bounded chunks that are
written and read in parallel. Each chunk is stored at ``piece=<digest>/part-*.txt`` and holds a
header (delivery time, first line number and URI) followed by the unmodified lines. Deliveries with
the same name therefore never collide, and providers' file names need not be valid paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subscriber_mart import filesystem
from subscriber_mart.operators.rows import create_empty_df
from subscriber_mart.sources.depot import DELIVERY_KEY
from subscriber_mart.sources.feeds import Feed, match_feed_files

LINES_PER_CHUNK = 100_000
BYTES_PER_CHUNK = 16 * 2**20

_CHUNK_SCHEMA = "value STRING, piece STRING"


def write_raw_files(
    lines: DataFrame,
    root: str,
    lines_per_piece: int = LINES_PER_CHUNK,
    bytes_per_piece: int = BYTES_PER_CHUNK,
) -> None:
    """Write delivered lines as chunked text files, overwriting ``root``.

    A chunk may exceed ``bytes_per_piece`` by at most its last line.
    """
    block = F.floor((F.col("line_no") - 1) / lines_per_piece)
    line_bytes = F.octet_length("line_text") + 1
    offset = (
        F.sum(line_bytes).over(
            Window.partitionBy(*DELIVERY_KEY, "block").orderBy("line_no")
        )
        - line_bytes
    )
    first_line = F.min("line_no").over(
        Window.partitionBy(*DELIVERY_KEY, "block", "part")
    )
    header = F.concat_ws(
        " ", F.unix_micros("delivered_at"), "first_line", _encode_uri(F.col("uri"))
    )
    first_line_header = F.when(F.col("line_no") == F.col("first_line"), F.col("label"))
    (
        lines.withColumn("block", block)
        .withColumn("part", F.floor(offset / bytes_per_piece))
        .withColumn("first_line", first_line)
        .withColumn("label", header)
        .withColumn("piece", F.md5("label"))
        .sortWithinPartitions("piece", "line_no")
        .select("piece", F.concat_ws("\n", first_line_header, "line_text"))
        .write.partitionBy("piece")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=0)
        .mode("overwrite")
        .text(root)
    )


def has_raw_files(spark: SparkSession, root: str) -> bool:
    return bool(filesystem.glob(spark, f"{root}/piece=*"))


def read_raw_files(spark: SparkSession, root: str, feeds: Sequence[Feed]) -> DataFrame:
    """Read the raw lines for ``feeds`` under ``root``, with their ``feed`` and ``file_dt``."""
    if has_raw_files(spark, root):
        chunks = spark.read.schema(_CHUNK_SCHEMA).text(root, wholetext=True)
    else:
        chunks = create_empty_df(spark, StructType.fromDDL(_CHUNK_SCHEMA))
    return _split_into_lines(chunks, feeds)


def stream_raw_files(
    spark: SparkSession, root: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Like ``read_raw_files``, but stream files as they arrive in partitions of ``root``."""
    return _split_into_lines(
        spark.readStream.schema(_CHUNK_SCHEMA).text(root, wholetext=True), feeds
    )


def _split_into_lines(chunks: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    header_fields = F.split(F.substring_index("value", "\n", 1), " ")
    parsed_chunks = chunks.withColumn("label", header_fields).select(
        "value",
        _decode_uri(F.col("label")[2]).alias("uri"),
        F.timestamp_micros(F.col("label")[0].cast("long")).alias("delivered_at"),
        F.col("label")[1].cast("long").alias("line_no"),
    )
    # Strip the trailing newline so the split does not produce an extra empty line.
    text = F.left("value", F.length("value") - 1)
    return (
        match_feed_files(parsed_chunks, feeds)
        .select("*", F.posexplode(F.split(text, "\n")).alias("position", "line_text"))
        .filter("position > 0")
        .withColumn("line_no", F.col("line_no") + F.col("position") - 1)
        .drop("value", "position")
    )


def _encode_uri(uri: Column) -> Column:
    """Base64-encode a URI only if it contains special characters such as spaces or newlines."""
    encoded = F.concat(F.lit("~"), F.translate(F.base64(uri), "\r\n", ""))
    return F.when(uri.rlike(r"\A[\w.:/=-]*\z"), uri).otherwise(encoded)


def _decode_uri(encoded: Column) -> Column:
    decoded = F.unbase64(F.substr(encoded, F.lit(2))).cast("string")
    return F.when(encoded.startswith("~"), decoded).otherwise(encoded)
