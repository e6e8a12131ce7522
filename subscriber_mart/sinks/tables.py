"""Parquet tables with declared schemas and four write strategies.

``Table`` is overwritten in place and suits data that a rerun can rebuild. ``VersionedTable`` and
``AppendTable`` hold state that later runs depend on: each write goes to a new directory that
becomes visible only once it has a commit marker. Failed writes are therefore never visible, on
object stores or HDFS, and a job can read the table it is writing. ``PublishedTable`` serves
external consumers.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from subscriber_mart import filesystem
from subscriber_mart.operators.rows import create_empty_df

Audit = Callable[[DataFrame], object]
PartitionValue = str | int | date

COMMIT_MARKER = "_COMPLETE"

_SAFE_PARTITION_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,63}"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGED_SUFFIX = "-merged"


def _format_partition_value(value: PartitionValue) -> str:
    """Format a partition value for a directory name, validating it to prevent path traversal."""
    if not re.fullmatch(_SAFE_PARTITION_PATTERN, str(value)):
        raise ValueError(f"{value!r} cannot name a partition")
    return str(value)


class _ParquetFolder:
    """Base class for a Parquet directory with a declared schema.

    Not every string is a valid directory name, so string partition columns are also stored in the
    data files. Their directories are named ``<column>_folder=<value if path-safe, else MD5 hash>``.

    ``rebalance`` is for tables whose writes span many dates. It shuffles rows by partition first,
    as otherwise every task would write a file for every date. Adaptive query execution splits
    partitions that are too large for one task. ``sort_by`` sorts each file to enable data skipping
    for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        rebalance: bool = False,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._ddl = schema
        self._rebalance = rebalance
        self._sort_by = sort_by

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def folder_value(self, column: str) -> Column:
        """Return an expression that formats a partition column as it appears in directory names."""
        value = F.col(column)
        if self._is_text(column):
            value = F.when(
                value.rlike(rf"\A{_SAFE_PARTITION_PATTERN}\z"), value
            ).otherwise(F.md5(value))
        return F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))

    def _is_text(self, column: str) -> bool:
        return self.schema[column].dataType == StringType()

    def _folder_key(self, column: str) -> str:
        return f"{column}_folder" if self._is_text(column) else column

    def _folder(self, root: str, partition: Mapping[str, PartitionValue]) -> str:
        leading_columns = self.partition_by[: len(partition)]
        if set(leading_columns) != set(partition):
            raise ValueError(
                f"{list(partition)} do not lead the partitions {self.partition_by}"
            )
        segments = (
            f"{self._folder_key(name)}={_format_partition_value(partition[name])}"
            for name in leading_columns
        )
        return "/".join([root, *segments])

    def _writer(self, df: DataFrame, **partition: PartitionValue) -> DataFrameWriter:
        """Build a writer for the declared columns. The target path must include ``partition``."""
        literals = {
            name: F.lit(str(partition[name]))
            for name in partition
            if self._is_text(name)
        }
        write_schema = StructType(
            [f for f in self.schema if f.name in literals or f.name not in partition]
        )
        df = df.withColumns(literals).selectExpr(*write_schema.names).to(write_schema)
        partition_keys = {
            self._folder_key(name): name
            for name in self.partition_by
            if name not in partition
        }
        for key, name in partition_keys.items():
            if key != name:
                df = df.withColumn(key, self.folder_value(name))
        if self._rebalance:
            df = df.hint("rebalance", *partition_keys)
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_keys, self._sort_by)
        return df.write.partitionBy(*partition_keys)

    def _scan(self, folders: Sequence[str], base_path: str | None = None) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", base_path or self.path
        )
        return reader.parquet(*folders).selectExpr(*self.schema.names)


class _UnversionedFolder(_ParquetFolder):
    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._read({})

    def _read(self, partition: Mapping[str, PartitionValue]) -> DataFrame:
        folder = self._folder(self.path, partition)
        return self._scan([folder] if filesystem.exists(self.spark, folder) else [])


class Table(_UnversionedFolder):
    """A plain Parquet table."""

    def read_partition(self, **partition: PartitionValue) -> DataFrame:
        """Read one partition without listing files in the others."""
        return self._read(partition)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return its new contents."""
        return self.replace_partition(df)

    def replace_partition(
        self, df: DataFrame, **partition: PartitionValue
    ) -> DataFrame:
        """Overwrite the given partition, even if ``df`` is empty, and return its new contents."""
        writer = self._writer(df, **partition).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self._folder(self.path, partition))
        return self._read(partition)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)


class PublishedTable(_UnversionedFolder):
    """A plain Parquet table that exposes exactly the current rows to external consumers.

    Uses write-audit-publish: data is staged and audited under ``<path>-writes``, then swapped with
    the previous data, which is retained there. On filesystems with atomic directory renames, such
    as HDFS, readers never see a partial partition. A failed write or ``audit`` changes nothing.
    """

    def read_partition(self, value: PartitionValue) -> DataFrame:
        return self._read({self.partition_by[0]: value})

    def replace(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Overwrite the whole table and return its new contents."""
        return self._replace(df, {}, audit)

    def replace_partition(
        self, df: DataFrame, value: PartitionValue, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite one partition, even if ``df`` is empty, leaving the others unchanged."""
        return self._replace(df, {self.partition_by[0]: value}, audit)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, with one directory swap per partition."""
        write_dir = self._new_write()
        self._writer(df).parquet(f"{write_dir}/new")
        for folder in filesystem.glob(self.spark, f"{write_dir}/new/*=*"):
            name = folder.rpartition("/")[2]
            filesystem.replace_directory(
                self.spark, folder, f"{self.path}/{name}", f"{write_dir}/old/{name}"
            )

    def finish_stopped_swaps(self) -> None:
        """Complete swaps that were interrupted after the old partition was moved to its backup."""
        backup_dirs = set(filesystem.glob(self.spark, f"{self.path}-writes/*/old/*=*"))
        for folder in filesystem.glob(self.spark, f"{self.path}-writes/*/new/*=*"):
            write_dir, _, name = folder.rpartition("/new/")
            if f"{write_dir}/old/{name}" in backup_dirs:
                filesystem.move(self.spark, folder, f"{self.path}/{name}")

    def _new_write(self) -> str:
        return f"{self.path}-writes/{uuid.uuid4().hex}"

    def _replace(
        self,
        df: DataFrame,
        partition: Mapping[str, PartitionValue],
        audit: Audit | None,
    ) -> DataFrame:
        write_dir = self._new_write()
        staging_dir, target_dir, backup_dir = (
            self._folder(root, partition)
            for root in (f"{write_dir}/new", self.path, f"{write_dir}/old")
        )
        self._writer(df, **partition).parquet(staging_dir)
        if audit is not None:
            audit(self._scan([staging_dir], f"{write_dir}/new"))
        filesystem.replace_directory(self.spark, staging_dir, target_dir, backup_dir)
        return self._read(partition)


class _VersionedFolder(_ParquetFolder):
    """Base class for tables that store each write in a ``write=<number>-<suffix>`` directory."""

    def exists(self) -> bool:
        return self.last_write() > 0

    def last_write(self) -> int:
        """Return the latest committed write number, or 0 if there is none."""
        return max(map(_parse_write_number, self._complete_folders()), default=0)

    def read(self) -> DataFrame:
        return self._read_current("*")

    def read_partition(self, value: PartitionValue) -> DataFrame:
        return self._read_current(_format_partition_value(value))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``df`` without listing files in the others."""
        [column] = self.partition_by
        values = df.select(self.folder_value(column)).distinct().collect()
        return self._read_current("{" + ",".join(value for (value,) in values) + "}")

    def superseded_folders(self) -> list[str]:
        """Return the superseded directories, which retention cleanup can expire."""
        current_dirs = {
            folder for folders in self._current("*").values() for folder in folders
        }
        return [
            folder for _, _, folder in self._versions("*") if folder not in current_dirs
        ]

    def _supersedes(self, write_dir: str) -> bool:
        """Return whether a write supersedes all earlier writes to the partitions it contains."""
        return True

    def _read_current(self, pattern: str) -> DataFrame:
        return self._scan(
            [
                folder
                for folders in self._current(pattern).values()
                for folder in folders
            ]
        )

    def _current(self, pattern: str) -> dict[str, list[str]]:
        dirs_by_partition = defaultdict(list)
        for write_dir, value, folder in self._versions(pattern):
            if self._supersedes(write_dir):
                dirs_by_partition[value].clear()
            dirs_by_partition[value].append(folder)
        return dirs_by_partition

    def _versions(self, pattern: str) -> list[tuple[str, str, str]]:
        """List matching committed partitions as ``(write_dir, value, folder)``, oldest first."""
        if not self.partition_by:
            return [(folder, "", folder) for folder in self._complete_folders()]
        [key] = map(self._folder_key, self.partition_by)
        committed_dirs = set(self._complete_folders())
        versions = []
        for folder in filesystem.glob(
            self.spark, f"{self.path}/write=*/{key}={pattern}"
        ):
            write_dir, _, value = folder.rpartition(f"/{key}=")
            if write_dir in committed_dirs:
                versions.append((write_dir, value, folder))
        return versions

    def _complete_folders(self) -> list[str]:
        markers = filesystem.glob(self.spark, f"{self.path}/write=*/{COMMIT_MARKER}")
        return [marker.rpartition("/")[0] for marker in markers]

    def _new_folder(self, number: int | None = None) -> str:
        # The random suffix avoids collisions with failed attempts and writers of other partitions.
        number = self.last_write() + 1 if number is None else number
        return f"{self.path}/write={number:08d}-{uuid.uuid4().hex[:8]}"

    def _complete(self, folder: str, audit: Audit | None) -> DataFrame:
        written_df = self._scan([folder])
        if audit is not None:
            audit(written_df)
        filesystem.touch(self.spark, f"{folder}/{COMMIT_MARKER}")
        return written_df


def _parse_write_number(folder: str) -> int:
    return int(folder.rpartition("write=")[2].partition("-")[0])


class AppendTable(_VersionedFolder):
    """A table of atomically appended loads that can be compacted later."""

    def read_loads(self, after_write: int) -> DataFrame:
        """Read the rows appended after ``after_write``, even if they have since been compacted."""
        load_dirs = (
            folder
            for folder in self._complete_folders()
            if not self._supersedes(folder)
        )
        return self._scan(
            [
                folder
                for folder in load_dirs
                if _parse_write_number(folder) > after_write
            ]
        )

    def unmerged_loads(self) -> int:
        """Return the maximum number of writes that any partition's current rows span."""
        return max(map(len, self._current("*").values()), default=0)

    def without_rebalancing(self) -> "AppendTable":
        """Return a copy with rebalancing disabled, for callers that control the file layout."""
        table = copy(self)
        table._rebalance = False
        return table

    def append(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Append ``df`` and return the stored rows. A failed write or ``audit`` commits nothing."""
        folder = self._new_folder()
        self._writer(df).parquet(folder)
        return self._complete(folder, audit)

    def merge(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Like ``append``, but replace all existing rows in the partitions present in ``df``."""
        folder = self._new_folder() + _MERGED_SUFFIX
        self._writer(df).parquet(folder)
        return self._complete(folder, audit)

    def _supersedes(self, write_dir: str) -> bool:
        return write_dir.endswith(_MERGED_SUFFIX)


class VersionedTable(_VersionedFolder):
    """A versioned table that is overwritten in full or, if partitioned, by partition.

    Readers see the latest committed write of each partition. Every write method returns the rows
    as stored, and leaves the table unchanged if the write or its ``audit`` fails.
    """

    def partitions(self) -> list[str]:
        """Return the partition values as they appear in directory names."""
        return sorted(self._current("*")) if self.partition_by else []

    def replace(
        self, df: DataFrame, audit: Audit | None = None, number: int | None = None
    ) -> DataFrame:
        return self.replace_partitions(df, self.partitions(), audit, number)

    def replace_partition(
        self, df: DataFrame, value: PartitionValue, audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite one partition, even if ``df`` is empty, without rewriting the others."""
        folder = self._new_folder()
        partition = {self.partition_by[0]: value}
        self._writer(df, **partition).parquet(self._folder(folder, partition))
        return self._complete(folder, audit)

    def replace_partitions(
        self,
        df: DataFrame,
        emptied: Iterable[PartitionValue] = (),
        audit: Audit | None = None,
        number: int | None = None,
    ) -> DataFrame:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``emptied``.

        For a table derived from an ``AppendTable``, set ``number`` to the last load processed so
        that the high-water mark is committed atomically with the data.
        """
        folder = self._new_folder(number)
        self._writer(df).parquet(folder)
        for value in emptied:
            key = self._folder_key(self.partition_by[0])
            filesystem.make_directory(self.spark, f"{folder}/{key}={value}")
        return self._complete(folder, audit)

    def rewrite(
        self, old_df: DataFrame, new_df: DataFrame, number: int | None = None
    ) -> DataFrame:
        """Replace ``old_df``, which must consist of whole table partitions, with ``new_df``."""
        [column] = self.partition_by
        values = (
            old_df.select(self.folder_value(column)).distinct().collect()
            if self.exists()
            else []
        )
        return self.replace_partitions(
            new_df, [value for (value,) in values], number=number
        )
