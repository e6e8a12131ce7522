"""Test line deduplication against a brute-force pairwise comparison of synthetic lines."""

from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import frames, line_dedup, shingles
from subscriber_mart.llm.line_dedup import drop_duplicate_lines
from subscriber_mart.llm.shingles import LineSimilarity
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    reference_connected_components,
    create_documents_df,
    with_ids,
)
from tests.support import create_df, rows

LINES_SCHEMA = "node BIGINT, line STRING"


@cache
def shingle_set(line: str) -> frozenset[str]:
    return frozenset(line[i : i + 8] for i in range(max(len(line) - 7, 1)))


def jaccard(left: str, right: str) -> float:
    return len(shingle_set(left) & shingle_set(right)) / len(
        shingle_set(left) | shingle_set(right)
    )


def collect_lsh_buckets(spark, lines: list[str]) -> list[set[int]]:
    band_keys_df = shingles.compute_band_keys(
        create_df(spark, LINES_SCHEMA, with_ids(lines)), LineSimilarity()
    )
    line_buckets_df = band_keys_df.groupBy("node").agg(
        F.flatten(F.collect_list(F.array(*shingles.BUCKET_COLS)))
    )
    return [set(buckets) for _, buckets in rows(line_buckets_df)]


@pytest.mark.parametrize(
    ("shingle_count", "repeats"), [(10, 1), (60, 1), (600, 1), (40, 30)]
)
def test_lsh_meets_expected_recall_at_similarity_threshold(
    spark, shingle_count, repeats
):
    text_gen, lines = TextGenerator(), []
    for _ in range(500):
        full_line = text_gen.words(shingle_count)[: shingle_count + 7]
        prefix_len = shingle_count * 4 // 5 + 7
        lines += [
            full_line[:prefix_len] * repeats,
            full_line[:prefix_len] * repeats + full_line[prefix_len:],
        ]
    buckets = collect_lsh_buckets(spark, lines)
    assert jaccard(*lines[:2]) == pytest.approx(0.8, abs=0.03)
    num_collisions = sum(bool(a & b) for a, b in zip(buckets[::2], buckets[1::2]))
    assert num_collisions / 500 >= LineSimilarity().recall(0.8) - 0.015


def test_jaccard_is_exact_and_sketch_filter_has_no_false_negatives(spark):
    text_gen = TextGenerator()
    originals = [text_gen.words(length) for length in (1, 5, 40, 400)] * 25 + [
        "ab" * 50
    ]
    pairs = [
        (text, text_gen.edited(text, text_gen.draw.randrange(2)) + "." * 12)
        for text in originals
    ]
    pairs += [(originals[2], text_gen.edited(originals[2], 9))]
    records = [(pair_id, *pair) for pair_id, pair in with_ids(pairs)]
    pairs_df = create_df(spark, "n BIGINT, line_a STRING, line_b STRING", records)
    assert rows(shingles.with_jaccard(pairs_df, 8)) == with_ids(
        jaccard(*pair) for pair in pairs
    )

    left_df, right_df = (
        shingles.compute_parity_sketches(
            pairs_df.selectExpr("n AS node", f"{side} AS line"), 8
        ).alias(side)
        for side in ("line_a", "line_b")
    )
    is_candidate = shingles.may_meet_threshold(0.8, "line_a", "line_b")
    candidate_flags = [
        flag
        for _, flag in rows(left_df.join(right_df, "node").select("node", is_candidate))
    ]
    assert all(
        flag for flag, pair in zip(candidate_flags, pairs) if jaccard(*pair) >= 0.8
    )
    assert not candidate_flags[-1]


def test_keeps_first_line_per_connected_component_of_lsh_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 16)
    monkeypatch.setattr(frames, "MAX_BROADCAST_NUMBERS", 0)
    text_gen = TextGenerator()
    variants = [text_gen.words(50)]
    for _ in range(150):
        variants.append(
            text_gen.edited(text_gen.draw.choice(variants), text_gen.draw.randint(1, 4))
        )
    lines = variants + variants[:1] * 100 + [text_gen.words(8) for _ in range(49)]
    text_gen.draw.shuffle(lines)

    buckets = collect_lsh_buckets(spark, lines)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if jaccard(lines[a], lines[b]) >= 0.8
    ]
    lsh_matches = [(a, b) for a, b in similar_pairs if buckets[a] & buckets[b]]
    representative_ids = {
        min(component)
        for component in reference_connected_components(
            range(300), lsh_matches
        ).values()
    }

    def build_documents(included_ids) -> list[tuple]:
        line_ids_per_doc = (range(start, start + 5) for start in range(0, 300, 5))
        return with_ids(
            "\n".join(lines[i] for i in line_ids if i in included_ids)
            for line_ids in line_ids_per_doc
        )

    deduped_df = drop_duplicate_lines(
        create_documents_df(spark, build_documents(range(300)))
    )
    assert rows(deduped_df, "doc_id", "text") == build_documents(representative_ids)
    assert len(lsh_matches) >= 0.98 * len(similar_pairs)


def test_preserves_edge_case_rows(spark):
    long_line = TextGenerator().words(30_000)
    docs = [
        (0, None),
        (1, ""),
        *[(2, f"hi\n\n \n{long_line}\nhi")] * 2,
        (3, f"\nho\n{long_line}!\n "),
    ]
    deduped_df = drop_duplicate_lines(create_documents_df(spark, [*docs, (None, "ho")]))
    assert rows(deduped_df, "doc_id", "text", "removed_lines") == [
        (None, "", [0]),
        (0, None, []),
        (1, "", []),
        *[(2, f"hi\n\n \n{long_line}", [4])] * 2,
        (3, "\nho\n ", [2]),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(create_documents_df(spark, [])).collect() == []
