"""Test the metric range join against a brute-force pairwise comparison."""

import numpy as np
import pytest

from subscriber_mart.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    reference_connected_components,
    with_ids,
    create_df_with_extra_columns,
)
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.995), (24, 0.9)])
def test_tiled_join_counts_each_edge_exactly_once(spark, dimensions, min_cosine):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, dimensions))
    dense_cluster = centres[0] + 0.05 * rng.normal(size=(150, dimensions))
    neighbours = centres[:100] + 0.4 * rng.normal(size=(100, dimensions))
    embeddings = np.vstack([centres, dense_cluster, neighbours, *[centres[1:3]] * 20])

    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), min(component), i == min(component))
        for i, component in components.items()
    ]

    vectors_df = create_df_with_extra_columns(
        spark, VECTORS_SCHEMA, with_ids(embeddings.tolist())
    )
    assert (
        rows(
            find_near_duplicate_vectors(
                vectors_df, min_cosine=min_cosine, block_rows=32
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    valid_records = [
        (7, [1e-200, 0.0]),
        (8, [1e200, 0.0]),
        (8, [1e200, 0.0]),
        (None, [2.0, 0.1]),
    ]
    vectors_df = create_df_with_extra_columns(
        spark,
        VECTORS_SCHEMA,
        [*with_ids(invalid_vectors), *valid_records, (9, [1.0, 0.0, 0.0])],
    )
    assert rows(find_near_duplicate_vectors(vectors_df)) == [
        (None, 3, 7, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(7)),
        (7, 3, 7, True),
        *[(8, 3, 7, False)] * 2,
        (9, 0, 9, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            find_near_duplicate_vectors(
                create_df_with_extra_columns(spark, VECTORS_SCHEMA, [])
            )
        )
        == []
    )
