"""Find near-duplicate embeddings with an exact metric range join.

A cosine threshold corresponds to a radius on the unit sphere. Each vector is assigned to the
Voronoi cell of its nearest pivot. By the triangle inequality, another cell can contain a neighbour
only if its pivot is at most two radii further away than the nearest pivot, and the boundary between
the cells is within one radius. Only then is the vector replicated to that cell (``is_guest``).
Cells are joined independently, and each pair is compared once.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are
roughly equidistant from all pivots, in which case any exact join compares nearly all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.arrays import UnionFind
from subscriber_mart.llm.frames import store
from subscriber_mart.llm.tiles import compare_in_tiles
from subscriber_mart.llm.union_find import min_per_component

BLOCK_ROWS = 4_096
MIN_PIVOTS, MAX_PIVOTS = 8, 4_096
STRIP_ROWS = 256

# Added to the radius so that rounding errors can only cause extra replicas, never missed pairs.
EPSILON = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``. Each
    connected component is identified by its smallest id, and that row is marked as kept.
    ``block_rows`` affects performance only.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different lengths are never linked. Duplicate rows are preserved and link to each other. A
    null id never identifies a component and is never kept. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    vector = F.col(vector_col)
    hashed_df = vectors.select(
        F.col(id_col).alias("vec_id"),
        vector.alias("vector"),
        F.when(_is_valid_vector(vector), _hash_vector(vector)).alias("digest"),
    )
    nodes_df = store(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.min("vec_id").alias("component_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    payload_df = nodes_df.select("node", "copies", "vector")
    schema = payload_df.withColumns(
        {"cell": F.lit(0).cast("long"), "is_guest": F.lit(False)}
    ).schema
    radius = math.sqrt(max(2 - 2 * min_cosine, 0)) + EPSILON
    assigned_df = payload_df.mapInArrow(
        partial(_assign_cells, _sample_pivots(nodes_df, block_rows), radius), schema
    )
    edges_df = store(
        compare_in_tiles(
            assigned_df,
            partial(_find_tile_edges, min_cosine),
            "a long, b long, links long",
            block_rows,
        )
    )

    link_counts_df = edges_df.groupBy(F.col("b").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats_df = nodes_df.drop("vector").join(link_counts_df, "node", "left")
    components_df = min_per_component(
        node_stats_df, edges_df.select("a", "b"), "component_id"
    )
    return (
        hashed_df.join(components_df, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit digest used to deduplicate identical vectors before pairwise comparison."""
    return F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))


def _sample_pivots(nodes_df: DataFrame, block_rows: int) -> dict[int, np.ndarray]:
    """Sample one pivot per block by hash, up to `MAX_PIVOTS`, as unit vectors keyed by dimension."""
    num_pivots = min(max(nodes_df.count() // block_rows, MIN_PIVOTS), MAX_PIVOTS)
    sample = nodes_df.orderBy("digest").limit(num_pivots).select("vector").toArrow()
    return {dim: _unit_vectors(rows) for dim, rows in _group_by_length(sample)}


def _assign_cells(
    pivots: dict[int, np.ndarray], radius: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its primary cell and replicate it to cells that may contain neighbours."""
    for batch in batches:
        for dim, rows in _group_by_length(batch):
            centres = pivots.get(dim, np.eye(1, dim))
            for start in range(0, len(rows), STRIP_ROWS):
                chunk = rows.slice(start, STRIP_ROWS)
                primary_cells, is_member = _cell_memberships(
                    _unit_vectors(chunk), centres, radius
                )
                members, cells = np.nonzero(is_member)
                for offset in range(0, len(members), BLOCK_ROWS):
                    row_idx = members[offset : offset + BLOCK_ROWS]
                    cell_idx = cells[offset : offset + BLOCK_ROWS]
                    assigned = chunk.take(row_idx).append_column(
                        "cell", dim * MAX_PIVOTS + cell_idx
                    )
                    yield assigned.append_column(
                        "is_guest", cell_idx != primary_cells[row_idx]
                    )


def _cell_memberships(
    unit_vectors: np.ndarray, centres: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    distances = _pairwise_distances(unit_vectors, centres)
    primary_cells = distances.argmin(axis=1)
    min_dists = distances.min(axis=1, keepdims=True)
    pivot_dists = _pairwise_distances(centres[primary_cells], centres) + EPSILON
    is_near = (distances - min_dists <= 2 * radius) & (
        distances**2 - min_dists**2 <= 2 * radius * pivot_dists
    )
    # Replicate in only one direction per pair of cells, chosen by parity to balance the load.
    cell_offsets = np.arange(len(centres)) - primary_cells[:, None]
    is_target = (cell_offsets > 0) == (cell_offsets % 2 == 1)
    return primary_cells, is_near & is_target


def _pairwise_distances(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ centres.T, 0))


def _find_tile_edges(
    min_cosine: float, rows: pa.Table, is_left: np.ndarray, is_right: np.ndarray
) -> pa.Table:
    """Return each linked node ``b`` in a tile with its union-find root ``a`` and linked row count."""
    node_ids = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    matrix = _scaled_vectors(rows)
    norms = np.linalg.norm(matrix, axis=1)
    left_indices = np.flatnonzero(is_left)
    right_indices = np.flatnonzero(is_right)
    right_matrix = matrix[right_indices].T
    right_norms = norms[right_indices]
    link_counts = np.zeros(len(node_ids), np.int64)
    union_find = UnionFind(len(node_ids))

    for start in range(0, len(left_indices), STRIP_ROWS):
        chunk = left_indices[start : start + STRIP_ROWS]
        cosines = matrix[chunk] @ right_matrix
        cosines /= np.outer(norms[chunk], right_norms)
        left, right = np.divmod(
            np.flatnonzero(cosines >= min_cosine), len(right_indices)
        )
        left, right = chunk[left], right_indices[right]
        dedup_mask = ~is_left[right] | (left < right)
        left, right = left[dedup_mask], right[dedup_mask]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        union_find.join(left, right)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "a": node_ids[union_find.roots[linked]],
            "b": node_ids[linked],
            "links": link_counts[linked],
        }
    )


def _group_by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = pc.list_value_length(rows["vector"])
    for length in pc.unique(lengths).to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def _scaled_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Scale vectors by powers of two, which is exact and avoids overflow or underflow in their norms."""
    matrix = np.asarray(pc.list_flatten(rows["vector"]), np.float64).reshape(
        len(rows), -1
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    matrix = _scaled_vectors(rows)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
