"""Test how cell members are partitioned into tiles, batched into calls and assigned to tasks."""

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark import TaskContext

from subscriber_mart.llm.tiles import TILE_KEY_COLS, compare_tile_batches


def collect_tile_calls(members_df, block_rows: int) -> list:
    """Return one row per callback invocation with its partition ID and the nodes in each tile."""

    def summarize_batch(batch: pa.Table):
        nodes_by_tile = defaultdict(list)
        for row in batch.to_pylist():
            nodes_by_tile[tuple(row[name] for name in TILE_KEY_COLS)].append(
                row["node"]
            )
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch(
            {"task": [partition_id], "tiles": [list(nodes_by_tile.values())]}
        )

    schema = "task long, tiles array<array<long>>"
    return compare_tile_batches(
        members_df, summarize_batch, schema, block_rows, ["node"]
    ).collect()


def test_batches_small_cells_without_splitting_them(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 101)
    members_df = session.range(900).selectExpr(
        "id DIV 3 AS cell", "id AS node", "false AS is_guest"
    )
    calls = collect_tile_calls(members_df, 10)
    tiles = sorted(tile for call in calls for tile in call.tiles)
    assert tiles == [[node, node + 1, node + 2] for node in range(0, 900, 3)]
    assert len(calls) < len(tiles) / 5


def test_splits_skewed_cell_across_tasks_without_missing_pairs(uncoalesced):
    members_df = uncoalesced.range(80).selectExpr(
        "7L AS cell", "id AS node", "id >= 40 AS is_guest"
    )
    calls = collect_tile_calls(members_df, 8)
    covered_pairs = {
        pair for call in calls for tile in call.tiles for pair in combinations(tile, 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(80), 2) if min(pair) < 40
    }
    assert len({call.task for call in calls}) > 3
