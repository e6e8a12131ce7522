"""Exactly-once stream processing of delivered files.

A file stream ignores paths it has already seen, but providers reuse the same file names. Each job
therefore copies new deliveries to unique paths in its own inbox directory, and streams from that
inbox.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart import filesystem
from subscriber_mart.session import cached
from subscriber_mart.sinks.archives import archive_lines, list_archived_deliveries
from subscriber_mart.sinks.raw_files import (
    has_raw_files,
    stream_raw_files,
    write_raw_files,
)
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.depot import Depot
from subscriber_mart.sources.feeds import Feed
from subscriber_mart.streaming.batches import BatchHandler, run_available_now

DELIVERIES_PER_BATCH = 200

_FETCHED = "_FETCHED"


class Inbox:
    """A job's staging area, with a ``fetch=<id>`` directory for the current batch of deliveries."""

    def __init__(self, warehouse: Warehouse, job: str, feeds: Sequence[Feed]):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._job = job
        self._feeds = feeds
        self.path = warehouse.folder(f"inbox/{job}")
        self.backup = warehouse.consumed_deliveries(job)

    def consume(
        self, depot: Depot, handle_batch: BatchHandler, deliveries_per_batch: int
    ) -> None:
        """Fetch, process and archive every unarchived delivery, then delete the inbox copies.

        A backlog is processed in batches, oldest first. ``handle_batch`` receives the lines of
        complete deliveries, each tagged with its ``feed``.
        """
        self._finish_stopped_runs(handle_batch)
        depot = depot.narrowed_to(self._feeds)
        for batch in self._waiting(depot, deliveries_per_batch):
            fetch_dir = filesystem.OwnedDirectory(
                self._spark, self.path, prefix="fetch=run-"
            )
            write_raw_files(depot.lines_of(F.broadcast(batch)), fetch_dir.path)
            if has_raw_files(self._spark, fetch_dir.path):
                filesystem.touch(self._spark, f"{fetch_dir.path}/{_FETCHED}")
                self._stream(handle_batch)
            fetch_dir.remove()

    def _waiting(self, depot: Depot, batch_size: int) -> Iterator[DataFrame]:
        """Yield unarchived deliveries, oldest first, in batches of at most ``batch_size``."""
        archived = list_archived_deliveries(self.backup)
        pending = depot.feed_files(self._feeds, superseded=True, except_for=archived)
        remaining = pending = pending.withColumn(
            "micros", F.unix_micros("delivered_at")
        )
        while batch := remaining.sort("micros", "uri").limit(batch_size).toArrow():
            yield self._spark.createDataFrame(batch, pending.schema).drop("micros")
            if len(batch) < batch_size:
                break
            last_key = (
                F.lit(batch[name][-1].as_py()).alias(name) for name in ("micros", "uri")
            )
            remaining = pending.filter(F.struct("micros", "uri") > F.struct(*last_key))

    def _finish_stopped_runs(self, handle_batch: BatchHandler) -> None:
        """Recover interrupted runs and back up their files, as a run deletes only its own."""

        def move_to_backup(fetch_dir: str) -> None:
            backup_path = f"backups/files/{self._job}/{fetch_dir.rpartition('=')[2]}"
            filesystem.move(self._spark, fetch_dir, self._warehouse.folder(backup_path))

        complete_dirs = []
        for fetch_dir in filesystem.glob(self._spark, f"{self.path}/fetch=*"):
            if filesystem.exists(self._spark, f"{fetch_dir}/{_FETCHED}"):
                complete_dirs.append(fetch_dir)
            else:
                # An interrupted fetch may contain a partial delivery, which will be fetched again.
                move_to_backup(fetch_dir)
        if complete_dirs:
            self._stream(handle_batch)
        for fetch_dir in complete_dirs:
            move_to_backup(fetch_dir)

    def _stream(self, handle_batch: BatchHandler) -> None:
        """Process all files in the inbox, blocking until they are archived and verified."""

        def process_and_archive(lines: DataFrame, batch_id: int) -> None:
            with cached(lines):
                handle_batch(lines, batch_id)
                archive_lines(lines, self.backup)

        lines = stream_raw_files(self._spark, self.path, self._feeds)
        run_available_now(lines, self._warehouse, self._job, process_and_archive)
