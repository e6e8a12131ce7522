"""Readers for the depot, the drop zone where providers deliver their files.

A delivery is identified by its ``uri`` and ``delivered_at`` timestamp. Jobs read deliveries as
numbered lines, either from the lake's ``delivery_lines`` table or from a directory of files.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart import filesystem
from subscriber_mart.functions.columns import any_of
from subscriber_mart.functions.uris import SCHEME
from subscriber_mart.operators.joins import broadcast_if_small, filter_by_keys
from subscriber_mart.operators.rows import filter_new_rows
from subscriber_mart.session import materialize
from subscriber_mart.sources.feeds import Feed, match_feed_files
from subscriber_mart.sources.lake import Lake

DELIVERY_KEY = ["uri", "delivered_at"]

DayRange = tuple[date, date]


class Depot(ABC):
    @abstractmethod
    def deliveries(self) -> DataFrame:
        """Return ``uri`` and ``delivered_at`` for every delivery, even if it matches no feed."""

    @abstractmethod
    def all_lines(self) -> DataFrame:
        """Return ``line_no`` and ``line_text`` for every line of every delivery."""

    @abstractmethod
    def lines_of(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the lines of the given deliveries, joined with all ``deliveries_df`` columns."""

    @abstractmethod
    def narrowed_to(
        self, feeds: Sequence[Feed], days: DayRange | None = None
    ) -> "Depot":
        """Return a pruned, cheaper-to-scan depot covering at least these feeds and file dates."""

    def feed_files(
        self,
        feeds: Sequence[Feed],
        days: DayRange | None = None,
        superseded: bool = False,
        except_for: DataFrame | None = None,
    ) -> DataFrame:
        """Return the deliveries for ``feeds``, with ``feed`` and ``file_dt`` columns.

        ``days`` is an inclusive range of file dates. Only the latest delivery per URI is returned
        unless ``superseded`` is true. Deliveries in ``except_for`` are excluded.
        """
        deliveries_df = self.narrowed_to(feeds, days).deliveries()
        if not superseded:
            deliveries_df = get_latest_deliveries(deliveries_df)
        deliveries_df = match_feed_files(deliveries_df, feeds)
        if days is not None:
            deliveries_df = deliveries_df.filter(F.col("file_dt").between(*days))
        return (
            deliveries_df
            if except_for is None
            else filter_new_rows(deliveries_df, except_for, DELIVERY_KEY)
        )

    def feed_lines(
        self, feeds: Sequence[Feed], days: DayRange | None = None, **filters
    ) -> DataFrame:
        """Return the lines of the deliveries selected by ``feed_files``, with all its columns."""
        deliveries_df = broadcast_if_small(self.feed_files(feeds, days, **filters))
        return self.narrowed_to(feeds, days).lines_of(deliveries_df)


class TableDepot(Depot):
    """A depot backed by a table of lines, such as ``delivery_lines`` or the delivery archive."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df.select(*DELIVERY_KEY, "line_no", "line_text")

    def deliveries(self) -> DataFrame:
        return self._lines.select(*DELIVERY_KEY).distinct()

    def all_lines(self) -> DataFrame:
        return self._lines

    def lines_of(self, deliveries_df: DataFrame) -> DataFrame:
        return self._lines.join(deliveries_df, DELIVERY_KEY)

    def narrowed_to(self, feeds: Sequence[Feed], days: DayRange | None = None) -> Depot:
        folders = sorted({feed.folder for feed in feeds})
        in_folders = any_of(F.col("uri").contains(f"/{folder}/") for folder in folders)
        return TableDepot(self._lines.filter(in_folders))


class FolderDepot(Depot):
    """A depot of files at ``<root>/<host>/<key>``, using modification time as ``delivered_at``.

    A directory holds only the latest delivery of each file. Files whose key does not match the
    regex ``key_pattern`` are pruned from the listing and never opened.
    """

    def __init__(self, spark: SparkSession, root: str, key_pattern: str | None = None):
        self._spark = spark
        self._root = root
        self._is_wanted = F.lit(True)
        if key_pattern is not None:
            self._is_wanted = F.col("uri").rlike(rf"\A{SCHEME}[^/]+/({key_pattern})\z")

    def deliveries(self) -> DataFrame:
        files_df = self._spark.read.load(
            self._root, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(*self._delivery_columns()).filter(self._is_wanted)

    def all_lines(self) -> DataFrame:
        return _with_line_numbers(self._scan())

    def lines_of(self, deliveries_df: DataFrame) -> DataFrame:
        lines_df = filter_by_keys(self._scan(), deliveries_df.select("uri"))
        return _with_line_numbers(lines_df).join(
            deliveries_df.drop("delivered_at"), "uri"
        )

    def narrowed_to(self, feeds: Sequence[Feed], days: DayRange | None = None) -> Depot:
        file_dates = [None]
        if days is not None and days[0] <= days[1]:
            file_dates = [
                days[0] + timedelta(n) for n in range((days[1] - days[0]).days + 1)
            ]
        key_patterns = {
            feed.key_pattern(file_date) for feed in feeds for file_date in file_dates
        }
        return FolderDepot(self._spark, self._root, "|".join(sorted(key_patterns)))

    def _scan(self) -> DataFrame:
        lines_df = self._spark.read.text(self._root, recursiveFileLookup=True).select(
            *self._delivery_columns(),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("line_text"),
        )
        return lines_df.filter(self._is_wanted)

    def _delivery_columns(self) -> list[Column]:
        encoded_path = F.parse_url("_metadata.file_path", F.lit("PATH"))
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        root = filesystem.absolute_path(self._spark, self._root).rstrip("/") + "/"
        return [
            F.concat(F.lit(SCHEME), F.substr(path, F.lit(len(root) + 1))).alias("uri"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
        ]


def open_depot(
    spark: SparkSession, lake_dir: str, depot_dir: str | None = None
) -> Depot:
    """Return a depot backed by ``depot_dir`` if given, or by the lake's ``delivery_lines``."""
    if depot_dir is not None:
        return FolderDepot(spark, depot_dir)
    return TableDepot(Lake(spark, lake_dir).read("delivery_lines"))


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("uri").agg(F.max("delivered_at").alias("delivered_at"))


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to files read in blocks, without shuffling a whole file into one task.

    Lines within a block get consecutive IDs, so each block's first ID and preceding line count
    determine its offset. The IDs are materialized first because they can differ between scans.
    """
    lines_df = materialize(lines_df.withColumn("_id", F.monotonically_increasing_id()))
    blocks_df = lines_df.groupBy("uri", "_block").agg(
        F.min("_id").alias("first_id"), F.count("*").alias("lines")
    )
    preceding_count = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("_block")
    ) - F.col("lines")
    offsets_df = blocks_df.select(
        "uri", "_block", (preceding_count + 1 - F.col("first_id")).alias("_shift")
    )
    return (
        lines_df.join(broadcast_if_small(offsets_df), ["uri", "_block"])
        .withColumn("line_no", F.col("_id") + F.col("_shift"))
        .drop("_block", "_id", "_shift")
    )
