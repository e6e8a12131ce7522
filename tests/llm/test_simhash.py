"""Test SimHash against Spark's built-in XXH64 and a pairwise comparison on synthetic documents."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import queries, simhash
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    reference_connected_components,
    create_documents_df,
    with_ids,
)
from tests.support import create_df, rows, values


def reference_near_duplicate_groups(fingerprints: set[int]) -> dict[int, set[int]]:
    pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    )
    return reference_connected_components(fingerprints, pairs)


def test_fingerprint_bits_are_strict_majority_of_shingle_hashes(spark):
    shingles_by_text = {
        "One\x0bTWO": ["one two"],
        "É a\u00a0b C\r\n d": ["É a\u00a0b c", "a\u00a0b c d"],
        "x y " * 40_000 + "x": ["x y x"],
        " \t": [],
        None: [],
    }

    def compute_reference_fingerprint(shingles: list[str]) -> int:
        hashes = (
            spark.range(1)
            .select(F.lit(0), *(F.xxhash64(F.lit(s)) for s in shingles))
            .first()
        )
        votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
        return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(shingles))

    actual = rows(
        create_documents_df(spark, with_ids(shingles_by_text)).select(
            "doc_id", simhash.fingerprint("text")
        )
    )
    assert [value % 2**64 for _, value in actual] == [
        compute_reference_fingerprint(shingles)
        for shingles in shingles_by_text.values()
    ]


@pytest.mark.parametrize("agreeing_bands", [None, 3])
def test_fingerprint_edges_produce_reference_components(spark, agreeing_bands):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    signed_fingerprints = {value - 2**63 for value in fingerprints}

    nodes_df = create_df(
        spark, "node BIGINT", [(value,) for value in signed_fingerprints]
    )
    edges_df = simhash.find_fingerprint_edges(
        nodes_df, agreeing_bands=agreeing_bands, block_rows=48
    )
    assert reference_connected_components(
        signed_fingerprints, rows(edges_df)
    ) == reference_near_duplicate_groups(signed_fingerprints)


def test_required_band_matches_increase_with_fingerprint_count():
    assert [simhash.choose_agreeing_bands(10**power, 3) for power in (3, 6, 10)] == [
        2,
        2,
        5,
    ]


def test_keeps_one_row_per_duplicate_group_for_edge_cases(spark):
    long_text = TextGenerator().words(50_000)
    short_text = "a b c"
    docs = [
        (5, None),
        (6, ""),
        (7, long_text),
        (7, long_text),
        (8, f"{long_text} more"),
        (None, long_text),
    ]
    deduped_df = simhash.drop_near_duplicates(
        create_documents_df(spark, [*docs, (7, short_text), (None, "only")])
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "only"),
        (5, None),
        (7, short_text),
        (7, long_text),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(simhash.find_near_duplicate_groups(create_documents_df(spark, []))) == []
    )


def test_sample_corpus_components_match_pairwise_reference(spark, sample_lake):
    result_df = queries.simhash_dedup(spark, sample_lake)
    actual = [
        (doc_id, int(hex_digits, 16), component)
        for doc_id, hex_digits, component in rows(result_df)
    ]
    groups = reference_near_duplicate_groups(
        {fingerprint for _, fingerprint, _ in actual}
    )
    for _, fingerprint, component in actual:
        assert component == min(
            doc_id for doc_id, other, _ in actual if other in groups[fingerprint]
        )
    assert {len(hex_digits) for hex_digits in values(result_df, "fingerprint")} == {16}
