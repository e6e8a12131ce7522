"""Near-duplicate document detection using SimHash and pivot distance tables.

Each distinct fingerprint is represented by its Hamming distances to 64 reference fingerprints, the
pivots. By the triangle inequality, the largest difference between two fingerprints' pivot distances
is a lower bound on their distance. Candidate pairs are pruned on that bound and the rest verified.

The table is also used to generate candidates. Thirty-two pivots each differ from a base pivot in a
disjoint pair of bits, so flipping one bit changes only one of their distances relative to the base.
Similar fingerprints therefore match in most bands of these relative distances, and the bands are
used as shuffle keys.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.arrays import UnionFind, combine_hashes
from subscriber_mart.llm.frames import (
    DOC_KEY_COLS,
    document_key,
    alias_columns,
    store,
    unique_column_name,
)
from subscriber_mart.llm.tiles import compare_in_tiles
from subscriber_mart.llm.union_find import min_per_component
from subscriber_mart.llm.words import make_text_udf

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15
BLOCK_ROWS = 4_096

GRID_PIVOTS = 32
# Probability that unrelated fingerprints match on one relative distance, and the cost of
# replicating a fingerprint, measured in candidate comparisons.
CHANCE_AGREEMENT, MEETINGS_PER_COPY = 3 / 8, 40
_RANDOM_PIVOTS = combine_hashes(0, np.arange(32))
PIVOTS = np.concatenate(
    [
        _RANDOM_PIVOTS[0] ^ (np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64)),
        _RANDOM_PIVOTS,
    ]
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash, the bitwise majority of its word shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: list[str]) -> list[int]:
        return [
            _compute_simhash(text.encode().lower().split(), shingle_words)
            for text in texts
        ]

    return make_text_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    **search_options: int,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Edges come from `find_fingerprint_edges`, which receives ``search_options``. All null and blank
    texts have fingerprint 0 and so share a component. Duplicate rows are preserved. Rows with null
    ids are connected as usual, but ``component_id`` is null only if every id in the component is
    null. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = store(
        docs.select(
            F.col(id_col).alias("doc_id"),
            fingerprint(text_col, shingle_words).alias("node"),
        )
    )
    components = _with_component_min(fingerprints, F.col("doc_id"), search_options)
    return fingerprints.join(components, "node").selectExpr(
        "doc_id", "node AS fingerprint", "smallest AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    **search_options: int,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per `find_near_duplicate_groups` group, keeping all columns.

    Keeps the row with the smallest id, nulls last. Ties on both id and text are broken arbitrarily.
    """
    key = F.struct(*alias_columns(document_key(id_col, text_col)))
    fingerprints = store(
        docs.select(
            key.alias("key"), fingerprint(text_col, shingle_words).alias("node")
        )
    )
    canonical_keys = (
        _with_component_min(fingerprints, F.col("key"), search_options)
        .select("smallest.*")
        .distinct()
    )
    key_cols = [unique_column_name(docs, name) for name in DOC_KEY_COLS]
    keyed = docs.withColumns(
        {name: key[field] for name, field in zip(key_cols, DOC_KEY_COLS, strict=True)}
    )
    return (
        keyed.dropDuplicates(key_cols)
        .join(canonical_keys.toDF(*key_cols), key_cols, "left_semi")
        .drop(*key_cols)
    )


def find_fingerprint_edges(
    nodes: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    agreeing_bands: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all distinct ``node`` fingerprints within ``max_distance``.

    The other options only affect performance. Raising ``agreeing_bands`` gives smaller buckets but
    replicates each fingerprint more. By default it grows with the number of fingerprints.
    """
    num_nodes = nodes.count()
    agreeing_bands = agreeing_bands or choose_agreeing_bands(num_nodes, max_distance)
    bands = np.array_split(np.arange(GRID_PIVOTS), max_distance + agreeing_bands)
    band_combinations = [
        np.concatenate(selected) for selected in combinations(bands, agreeing_bands)
    ]

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(batch["node"].to_numpy())
            relative_distances = (
                distances[:, :GRID_PIVOTS] - distances[:, [GRID_PIVOTS]]
            ).T
            for index, pivot_indices in enumerate(band_combinations):
                buckets = combine_hashes(
                    index, *relative_distances[pivot_indices]
                ).view(np.int64)
                yield pa.record_batch({"node": batch["node"], "bucket": buckets})

    # Most buckets have only one or two rows, so pack enough into each cell to fill half a block.
    num_cells = 1 + 2 * num_nodes * len(band_combinations) // block_rows
    bucketed = nodes.select("node").mapInArrow(assign_buckets, "node long, bucket long")
    bucketed = bucketed.withColumns(
        {"cell": F.pmod("bucket", num_cells), "is_guest": F.lit(False)}
    )
    return compare_in_tiles(
        bucketed, partial(_find_tile_edges, max_distance), "a long, b long", block_rows
    )


def choose_agreeing_bands(num_fingerprints: int, max_distance: int) -> int:
    """Choose the number of agreeing bands that best trades off replication and random collisions."""

    def estimate_cost(num_agreeing: int) -> float:
        num_bands = max_distance + num_agreeing
        collisions = num_fingerprints * CHANCE_AGREEMENT ** (
            GRID_PIVOTS * num_agreeing / num_bands
        )
        return math.comb(num_bands, num_agreeing) * (MEETINGS_PER_COPY + collisions)

    return min(range(2, 9), key=estimate_cost)


def pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def _with_component_min(
    fingerprints: DataFrame, value: Column, search_options: dict[str, int]
) -> DataFrame:
    """Return the minimum ``value`` in each fingerprint's connected component.

    Identical fingerprints are deduplicated into one node before any comparisons.
    """
    nodes = store(fingerprints.groupBy("node").agg(F.min(value).alias("smallest")))
    return min_per_component(
        nodes, find_fingerprint_edges(nodes, **search_options), "smallest"
    )


def _find_tile_edges(
    max_distance: int, rows: pa.Table, is_left: np.ndarray, is_right: np.ndarray
) -> pa.Table:
    """Return a spanning forest of a tile's edges, comparing each bucket's rows at increasing offsets."""
    order = np.argsort(rows["bucket"].to_numpy())
    buckets = rows["bucket"].to_numpy()[order]
    nodes = rows["node"].to_numpy()[order]
    is_left = is_left[order]
    is_right = is_right[order]
    distances = pivot_distances(nodes)
    forest = UnionFind(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, "right")

    active, offset = np.arange(len(nodes)), 1
    while len(active := active[active + offset < bucket_ends[active]]):
        is_cross_pair = is_left[active] == is_right[active + offset]
        pairs = active[
            is_cross_pair & (forest.roots[active] != forest.roots[active + offset])
        ]
        pairs = pairs[
            np.abs(distances[pairs] - distances[pairs + offset]).max(axis=1)
            <= max_distance
        ]
        differing_bits = (nodes[pairs] ^ nodes[pairs + offset]).view(np.uint64)
        pairs = pairs[np.bitwise_count(differing_bits) <= max_distance]
        forest.join(pairs, pairs + offset)
        offset += 1
    is_child = forest.roots != np.arange(len(nodes))
    return pa.table({"a": nodes[forest.roots[is_child]], "b": nodes[is_child]})


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, np.uint64, min(SHINGLE_BATCH_SIZE, num_shingles - start)
        ).astype(">u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
