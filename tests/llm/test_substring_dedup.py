"""Test passage deduplication against brute-force searches on synthetic documents."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm.arrays import RollingHash, combine_hashes
from subscriber_mart.llm.passages import (
    CandidateTiles,
    PassageSimilarity,
    ShingledTexts,
    cartesian_tree_nodes,
)
from subscriber_mart.llm.substring_dedup import drop_duplicate_passages
from subscriber_mart.llm.words import TokenizedTexts
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
    with_ids,
)
from tests.support import capture_executed_plans, rows


def stretches(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 50]) for i in range(len(words) - 49)}


def test_compact_windows_yield_each_sliding_window_minimum_once():
    hashes = np.random.default_rng(0).integers(
        40, size=500, dtype=np.uint64
    ) << np.uint64(32)
    lower_bounds = np.array([0, 200, 205])
    upper_bounds = np.array([196, 205, 500])
    width = 12
    actual = [
        (start, hashes[root])
        for root, first, last in cartesian_tree_nodes(
            hashes, lower_bounds, upper_bounds, width
        ).T
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for low, high in zip(lower_bounds, upper_bounds)
        for start in range(low, high - width + 1)
    ]
    assert actual == [(start, hashes[start : start + width].min()) for start in starts]


def test_removes_cross_document_duplicates_and_preserves_unique_text(spark):
    text_gen = TextGenerator()
    source_words = text_gen.words(1_500).split()

    def generate_text_with_excerpt() -> str:
        start = text_gen.draw.randrange(len(source_words))
        length = text_gen.draw.choice([30, 49, 50, 51, 90, 200])
        return " ".join(
            [
                text_gen.words(20),
                *source_words[start : start + length],
                text_gen.words(20),
            ]
        )

    texts = [generate_text_with_excerpt() for _ in range(120)]
    docs_df = create_documents_df(spark, with_ids(texts))
    deduped_texts = dict(rows(drop_duplicate_passages(docs_df), "doc_id", "text"))

    seen_windows = set()
    for doc_id, text in with_ids(texts):
        assert (deduped_texts[doc_id] != text) == bool(stretches(text) & seen_windows)
        words = text.split()
        assert (
            deduped_texts[doc_id].split()[:20] + deduped_texts[doc_id].split()[-20:]
            == words[:20] + words[-20:]
        )
        seen_windows |= stretches(text)
    assert (
        max(
            Counter(
                window for text in deduped_texts.values() for window in stretches(text)
            ).values()
        )
        == 1
    )


def test_removes_near_duplicate_passages_and_keeps_low_similarity_variants(spark):
    text_gen = TextGenerator()

    def replace_every_nth_word(text: str, step: int) -> str:
        words = text.split()
        words[step - 1 :: step] = [text_gen.word() for _ in words[step - 1 :: step]]
        return " ".join(words)

    originals = [text_gen.words(140) for _ in range(40)]
    texts = originals + [
        replace_every_nth_word(text, step) for step in (48, 8) for text in originals
    ]
    result_rows = (
        drop_duplicate_passages(create_documents_df(spark, with_ids(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.source_ids for row in result_rows] == [[]] * 40 + [
        [doc_id] for doc_id in range(40)
    ] + [[]] * 40
    assert [row.is_source for row in result_rows] == [True] * 40 + [False] * 80
    assert sum(len(row.text.split()) for row in result_rows[40:80]) < 0.05 * 40 * 140


def test_detects_near_duplicate_when_all_source_shingles_appear_in_earlier_documents(
    spark,
):
    text_gen = TextGenerator()
    words = text_gen.words(190).split()
    shingles = (" ".join(words[start : start + 5]) for start in range(len(words) - 4))
    earlier_texts = [
        f"{shingle} {text_gen.word()} " * 9 for shingle in shingles for _ in range(8)
    ]
    near_duplicate = [
        text_gen.word() if i % 48 == 47 else word for i, word in enumerate(words)
    ]
    docs_df = create_documents_df(
        spark, with_ids([*earlier_texts, " ".join(words), " ".join(near_duplicate)])
    )

    modified_df = drop_duplicate_passages(docs_df).filter("size(source_ids) > 0")
    assert rows(modified_df, "doc_id", "source_ids", "text") == [
        (len(earlier_texts) + 1, [len(earlier_texts)], "")
    ]


def test_detects_near_duplicate_preceded_by_low_similarity_variants(spark):
    text_gen = TextGenerator()

    def replace_words(words: list[str], positions) -> list[str]:
        return [
            text_gen.word() if i in positions else word for i, word in enumerate(words)
        ]

    def compute_window_signatures(words: list[str]) -> list[tuple[set, set]]:
        """Return the shingle set and four MinHash values for each 50-word window."""
        shingles = RollingHash(TokenizedTexts([" ".join(words)]).hashes).runs(5)
        windows = [shingles[i : i + 46] for i in range(len(words) - 49)]
        return [
            (
                set(window.tolist()),
                {combine_hashes(seed, window).min() for seed in range(4)},
            )
            for window in windows
        ]

    def is_near_duplicate(left: tuple[set, set], right: tuple[set, set]) -> bool:
        is_candidate = len(left[1] & right[1]) >= 2
        return is_candidate and len(left[0] & right[0]) >= 0.8 * len(left[0] | right[0])

    # Each synthetic group has 20 low-similarity variants, the original passage, and a
    # near-duplicate that shares no exact 50-word window with it.
    texts, expected = [], {}
    for _ in range(12):
        passage, seen_signatures = text_gen.words(90).split(), []
        variants = [
            replace_words(passage, range(offset, 90, 20)) for offset in range(20)
        ]
        for words in (*variants, passage, replace_words(passage, [45])):
            signatures = compute_window_signatures(words)
            if any(
                is_near_duplicate(current, previous)
                for current in signatures
                for previous in seen_signatures
            ):
                expected[len(texts)] = [len(texts) - 1]
            seen_signatures += signatures
            texts.append(" ".join(words))
    # By chance, one near-duplicate never shares more than one MinHash value with its original.
    assert len(expected) == 11

    docs_df = create_documents_df(spark, with_ids(texts))
    deduped_df = drop_duplicate_passages(docs_df)
    modified_rows = deduped_df.filter("size(removed_spans) > 0").collect()
    assert {row.doc_id: row.source_ids for row in modified_rows} == expected
    assert (
        sum(len(row.text.split()) for row in modified_rows) < 0.05 * len(expected) * 90
    )
    small_blocks_df = drop_duplicate_passages(docs_df, block_rows=4)
    assert rows(small_blocks_df, "doc_id", "text") == rows(deduped_df, "doc_id", "text")


def test_batched_tile_comparison_matches_pairwise_comparison():
    text_gen = TextGenerator()
    similarity = PassageSimilarity()
    tile_size = 25
    # The first two tiles share a synthetic passage but must not be matched against each other.
    passages = [text_gen.words(80)] * 2 + [f"{text_gen.words(7)} " * 11]
    texts = [
        text_gen.edited(passage, text_gen.draw.randrange(7))
        for passage in passages
        for _ in range(tile_size)
    ]
    row_indices = np.arange(len(texts))
    tile_starts = row_indices // tile_size * tile_size
    is_query = row_indices % 4 > 0

    expected = set()
    for row in row_indices[is_query]:
        for source_row in range(tile_starts[row], row):
            pair = ShingledTexts([texts[row], texts[source_row]], similarity)
            _, *word_ranges = pair.alike_passages(
                *(pair.stretches_of(np.array([i])) for i in (0, 1))
            )
            for _, start, end in zip(*pair.spans(*word_ranges)):
                expected |= {
                    (row, pos) for pos in range(start, end) if texts[row][pos] != " "
                }

    candidate_tiles, actual = (
        CandidateTiles(texts, tile_starts, row_indices - tile_starts, similarity),
        set(),
    )
    for row, start, end, source_row in zip(
        *candidate_tiles.repeats(is_query, np.empty((3, 0), int))
    ):
        assert tile_starts[row] <= source_row < row
        actual |= {(row, pos) for pos in range(start, end) if texts[row][pos] != " "}
    assert actual == expected and {tile_starts[row] for row, _ in actual} == set(
        tile_starts
    )


@pytest.mark.parametrize("agreeing_hashes", [1, 2])
def test_plan_prefilters_with_semi_join_and_avoids_per_cell_udf_calls(
    spark, tmp_path, agreeing_hashes
):
    text_gen = TextGenerator()
    similarity = PassageSimilarity(agreeing_hashes=agreeing_hashes)
    actual = []
    passage = text_gen.words(60)
    unique_passage = text_gen.words(60)
    docs_df = create_documents_df(spark, with_ids([passage, passage, unique_passage]))

    def run_dedup():
        deduped_df = drop_duplicate_passages(docs_df, similarity)
        actual.extend(rows(deduped_df, "doc_id", "text"))
        return deduped_df

    executed_plans = "".join(capture_executed_plans(spark, tmp_path, run_dedup))
    assert "LeftSemi" in executed_plans and "FlatMapGroupsInArrow" not in executed_plans
    assert actual == with_ids([passage, "", unique_passage])


def test_preserves_edge_case_rows(spark):
    text_gen = TextGenerator()
    passage = text_gen.words(60)
    long_text = text_gen.words(60_000)
    repetitive_text = "la " * 200
    docs = [
        (0, None),
        (1, ""),
        (2, f"{long_text} {passage}"),
        (2, f"{long_text} {passage}"),
        (3, repetitive_text),
    ]
    docs += [
        (4, f"\U0001f600 {passage.upper()}!"),
        (5, repetitive_text),
        (None, passage),
    ]
    deduped_df = drop_duplicate_passages(
        create_documents_df(spark, docs).withColumn("source_ids", F.lit("old"))
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, ""),
        *docs[:5],
        (4, "\U0001f600 !"),
        (5, " "),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_passages(create_documents_df(spark, [])).collect() == []
