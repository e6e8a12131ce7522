"""Test source mixing against hand-computed targets on synthetic documents."""

from collections import Counter

import pytest

from subscriber_mart.llm import mixing, queries
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
)
from tests.support import create_df, rows

WEIGHTS_SCHEMA = "source STRING, weight INT"


@pytest.fixture(scope="module")
def docs(spark):
    """Create sources of 10,000, 1,000, 100 and 900 words (code point order), plus an empty one."""
    text_gen = TextGenerator()
    doc_sizes = {
        "B": [5_000] + [50] * 100,
        "a": [10] * 100,
        "é": [25] * 4,
        None: [9] * 98,
    }
    records = [
        (text_gen.words(size), source)
        for source in doc_sizes
        for size in doc_sizes[source]
    ]
    edge_cases = [(None, text_gen.words(9), None)] * 2 + [
        (-1, None, "a"),
        (-2, " \t\n", "\U0001f600"),
    ]
    return create_documents_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(records)] + edge_cases
    )


def test_redistributes_excess_budget_from_capped_sources(docs):
    sizes_df = mixing.compute_doc_sizes(docs)
    allocation_df = mixing.allocate_budget(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (1, 2, 3))
    )
    source_totals_df = allocation_df.groupBy("source", "source_size", "target").sum(
        "taken"
    )
    # Three sources are capped at a combined 6,000 words, so "B" supplies the remaining 6,000.
    assert rows(source_totals_df) == [
        (None, 900, 2_700.0, 2_700),
        ("B", 10_000, 6_000.0, 6_000),
        ("a", 1_000, 3_000.0, 3_000),
        ("é", 100, 300.0, 300),
        ("\U0001f600", 0, 0.0, 0),
    ]
    assert allocation_df.filter("taken > 3 * size").isEmpty()
    assert allocation_df.count() == docs.count()


def test_mix_corpus_meets_exact_budget_and_is_deterministic(spark, docs):
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("B", 1), ("a", 2), ("é", 0), ("unknown", 9)]
    )
    mixed_df = mixing.mix_corpus(docs, weights_df, budget=3_333)
    mixed_rows = rows(mixed_df, "doc_id", "source", "text")

    word_counts = Counter()
    original_texts = dict(rows(docs, "doc_id", "text"))
    for doc_id, source, text in mixed_rows:
        word_counts[source] += len(text.split())
        assert original_texts[doc_id].startswith(text)
    assert word_counts == {"B": 1_111, "a": 2_222}
    assert set(
        Counter(doc_id for doc_id, source, _ in mixed_rows if source == "a").values()
    ) == {2, 3}
    assert_extra_columns_preserved(mixed_df)
    rerun_df = mixing.mix_corpus(docs.repartition(5), weights_df, budget=3_333)
    assert rows(rerun_df, "doc_id", "source", "text") == mixed_rows


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert mixing.mix_corpus(
        empty_df, mixing.assign_cyclic_weights(empty_df, (1,))
    ).isEmpty()


def test_source_mix_preserves_sample_corpus_size(spark, sample_lake):
    mixed_df = queries.source_mix(spark, sample_lake)
    source_totals = rows(mixed_df.groupBy("source", "target").sum("taken", "size"))
    assert all(
        abs(target - allocated) <= 0.5 for _, target, allocated, _ in source_totals
    )
    assert sum(row[1] for row in source_totals) == pytest.approx(
        sum(row[3] for row in source_totals)
    )
