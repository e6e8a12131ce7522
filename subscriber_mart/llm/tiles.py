"""Tiled pairwise comparison within each cell (bucket), with bounded task size for any cell size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.frames import materialize_lookup, store

TileComparator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]
BatchTileComparator = Callable[[pa.Table], Iterator[pa.RecordBatch]]

TILE_KEY_COLS = ("cell", "left_block", "right_block")


def compare_in_tiles(
    members: DataFrame, compare: TileComparator, schema: str, block_rows: int
) -> DataFrame:
    """Apply ``compare(table, is_left, is_right)`` to each tile of each cell and union the results.

    ``members`` must have the columns ``cell``, ``node`` (unique within a cell) and ``is_guest``
    (true for reference rows, false for primary rows). A cell's primary and reference rows are hashed
    separately into blocks of about ``block_rows`` rows. A tile pairs a primary block with itself, a
    later primary block or a reference block, so each pair of rows is compared in exactly one tile
    unless both are reference rows.
    """
    block_counts = store(
        _count_blocks(members, block_rows).filter("resident_blocks > 0")
    )

    def compare_tile(table: pa.Table) -> pa.Table:
        block, left, right = (
            table[n].to_numpy() for n in ("block", "left_block", "right_block")
        )
        return compare(table, block == left, block == right)

    return (
        _replicate_to_tiles(members.join(block_counts, "cell"))
        .groupBy(*TILE_KEY_COLS)
        .applyInArrow(compare_tile, schema)
    )


def compare_tile_batches(
    members: DataFrame,
    compare: BatchTileComparator,
    schema: str,
    block_rows: int,
    sort_cols: Sequence[str],
) -> DataFrame:
    """Compare tiles like `compare_in_tiles`, but in batches to cut call overhead for small cells.

    ``compare(table)`` receives a batch of complete tiles, sorted by `TILE_KEY_COLS` and then by
    ``sort_cols``. Block counts are joined only for the few oversized cells; all others default to
    one primary block and one reference block.
    """
    block_counts = _count_blocks(members, block_rows)
    oversized_cells = materialize_lookup(
        block_counts.filter("greatest(resident_blocks, guest_blocks) > 1")
    )
    tiled = _replicate_to_tiles(
        members.join(oversized_cells, "cell", "left").fillna(
            1, block_counts.columns[1:]
        )
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            tile_starts, block = (
                group_start_indices(table, TILE_KEY_COLS),
                table["block"].to_numpy(),
            )
            has_left, has_right = (
                np.isin(tile_starts, tile_starts[block == table[n].to_numpy()])
                for n in TILE_KEY_COLS[1:]
            )
            if len(table := table.filter(has_left & has_right)):
                yield from compare(table)

    # Co-locate tiles in pairs so both copies of a small cell's primary row compress to about one.
    partitioned = tiled.repartition(
        "cell", "left_block", F.shiftright("right_block", 1)
    )
    return partitioned.sortWithinPartitions(*TILE_KEY_COLS, *sort_cols).mapInArrow(
        compare_partition, schema
    )


def group_start_indices(table: pa.Table, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start index of each row's group in a table sorted by the integer ``key_cols``."""
    is_group_start = np.zeros(len(table), bool)
    for name in key_cols:
        is_group_start[1:] |= np.diff(table[name].to_numpy()) != 0
    return np.maximum.accumulate(np.arange(len(table)) * is_group_start)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        table = pa.concat_tables([*pending, pa.table(batch)])
        last_tile_start = group_start_indices(table, TILE_KEY_COLS)[-1]
        if last_tile_start:
            yield table[:last_tile_start]
        pending = [table[last_tile_start:]]
    yield from pending


def _count_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    def count_blocks_where(condition):
        return F.ceil(F.count_if(condition) / block_rows).cast("int")

    is_reference = F.col("is_guest")
    return members.groupBy("cell").agg(
        count_blocks_where(~is_reference).alias("resident_blocks"),
        count_blocks_where(is_reference).alias("guest_blocks"),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each row to all of its tiles. Rows must include their cell's block counts."""
    is_reference = F.col("is_guest")
    block = F.col("block")
    other_block = F.col("other")
    primary_blocks = F.col("resident_blocks")
    reference_blocks = F.col("guest_blocks")
    node_hash = F.hash("node")
    block_id = F.when(
        is_reference, primary_blocks + F.pmod(node_hash, reference_blocks)
    ).otherwise(F.pmod(node_hash, primary_blocks))
    num_tiles = F.when(is_reference, primary_blocks).otherwise(
        primary_blocks + reference_blocks
    )
    return (
        members.withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumns(
            {
                "left_block": F.least(block, other_block),
                "right_block": F.greatest(block, other_block),
            }
        )
        .drop("is_guest", "other", "resident_blocks", "guest_blocks")
    )
