"""Test benchmark decontamination against a brute-force edit distance search on synthetic data."""

from subscriber_mart.llm.decontamination import (
    drop_contaminated,
    with_benchmark_matches,
)
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
    with_ids,
    create_df_with_extra_columns,
)
from tests.support import values

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(item_words: list[str], text_words: list[str]) -> int:
    row = [0] * (len(text_words) + 1)
    for item_word in item_words:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text_words):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def collect_contamination_matches(docs_df, benchmark_df, **options) -> set[tuple]:
    matched_df = with_benchmark_matches(docs_df, benchmark_df, **options)
    exploded_df = matched_df.selectExpr("doc_id", "inline(matches)")
    return set(exploded_df.select("doc_id", "item_id", "edit_distance").collect())


def test_matches_edited_items_at_target_recall_with_exact_distances(spark):
    text_gen = TextGenerator()
    items = [text_gen.words(length) for length in (10, 20, 35, 60) * 5]
    texts, expected = [], set()
    for item_id, item in with_ids(items) * 15:
        max_edits = len(item.split()) // 5
        leaked_item = text_gen.edited(
            item,
            text_gen.draw.choice([max_edits, max_edits, max_edits // 2, 3 * max_edits]),
        )
        texts.append(
            f"{text_gen.words(text_gen.draw.randrange(20))} {leaked_item} {text_gen.words(9)}"
        )
        if (
            distance := min_substring_edit_distance(item.split(), texts[-1].split())
        ) <= max_edits:
            expected.add((len(texts) - 1, item_id, distance))

    actual = collect_contamination_matches(
        create_documents_df(spark, with_ids(texts)),
        create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, with_ids(items)),
    )
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected) > 200


def test_matches_item_missing_first_fifth_at_document_start(spark):
    text_gen = TextGenerator()
    items = [text_gen.words(length) for length in (20, 40, 59) * 50]
    offsets = [len(item.split()) // 5 for item in items]
    texts = [
        " ".join([*item.split()[offset:], text_gen.words(30)])
        for item, offset in zip(items, offsets)
    ]
    expected = {(item_id, item_id, offset) for item_id, offset in with_ids(offsets)}

    actual = collect_contamination_matches(
        create_documents_df(spark, with_ids(texts)),
        create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, with_ids(items)),
    )
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)


def test_edge_case_matches_are_independent_of_block_size(spark):
    text_gen = TextGenerator()
    item = text_gen.words(20)
    long_item = text_gen.words(300)
    items = [
        (1, item),
        (1, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "two words"),
    ]
    texts = [None, "", "two words", item.upper().replace(" ", ",\n")]
    texts += [f"{text_gen.words(60_000)} {item}", " ".join(long_item.split()[90:210])]
    docs_df = create_documents_df(
        spark, [*with_ids(texts), (3, texts[3]), (None, item)]
    )
    benchmark_df = create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, items)

    expected = {(3, 1, 0), (4, 1, 0), (5, None, 0), (None, 1, 0)}
    assert (
        collect_contamination_matches(docs_df, benchmark_df)
        == collect_contamination_matches(docs_df, benchmark_df, block_chars=1_500)
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert values(clean_df, "doc_id") == [0, 1, 2]
    assert_extra_columns_preserved(clean_df)


def test_empty_inputs_produce_no_matches(spark):
    docs_df = create_documents_df(spark, [(1, "one two three")])
    items = [(1, "one two three")]
    assert (
        drop_contaminated(
            docs_df, create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        collect_contamination_matches(
            create_documents_df(spark, []),
            create_df_with_extra_columns(spark, BENCHMARK_SCHEMA, items),
        )
        == set()
    )
