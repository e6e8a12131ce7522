"""Test pattern-based and CRF-based PII detection. All names, numbers and secrets are fictitious."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import crf, pii, queries
from subscriber_mart.llm.pii_examples import generate_examples
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
    with_ids,
    create_df_with_extra_columns,
)
from tests.support import rows


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits: list[int]) -> bool:
        weighted_digits = (
            digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))
        )
        return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def extract_tagged_entities(
    text: str, tagger: crf.Tagger | None = None
) -> list[tuple[str, str]]:
    [spans] = (tagger or pii.default_tagger()).spans([text])
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_linear_time_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"..@@ +-(é\n_0",
        "ab",
        "c.d",
        "1.",
        "255.",
        "256",
        "+1 ",
        "4111",
        "1111 1111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert pii.find_pattern_spans(text) == reference_pii_spans(text)
        seen_kinds.update(kind for kind, _, _ in reference_pii_spans(text))
    assert seen_kinds == set(pii.PATTERN_KINDS)


def test_belief_propagation_on_chain_returns_exact_marginals():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 5))
    weights = rng.normal(size=(1, 3, 3))
    unnormalized_marginals = np.zeros_like(scores)
    for labels in itertools.product(range(3), repeat=5):
        energy = (
            scores[labels, range(5)].sum() + weights[0, labels[:-1], labels[1:]].sum()
        )
        unnormalized_marginals[labels, range(5)] += np.exp(energy)
    chain = crf.Edges(slice(None, -1), slice(1, None), np.array([], int))
    beliefs, _ = crf.pass_messages(scores, [chain], weights)
    assert beliefs == pytest.approx(
        unnormalized_marginals / unnormalized_marginals.sum(axis=0), abs=1e-4
    )


def test_label_propagates_to_distant_mention_only_within_document():
    introduction = "Then Dr. Helga Brandvik opened the ward."
    later_mention = "In the end Brandvik left Oslo."
    combined_text = f"{introduction} {TextGenerator().words(5_000)}. {later_mention}"
    assert extract_tagged_entities(combined_text) == [
        ("person", "Helga Brandvik"),
        ("person", "Brandvik"),
    ]
    assert pii.default_tagger().spans([introduction, later_mention])[1] == []


@pytest.mark.parametrize("introduced_at", [0, 25, 50])
def test_tags_all_mentions_of_name_introduced_once(introduced_at):
    text_gen = TextGenerator()
    sentences = [
        f"In the end Brandvik left Oslo. {text_gen.words(20)}." for _ in range(50)
    ]
    assert extract_tagged_entities(" ".join(sentences)) == []
    sentences.insert(introduced_at, "Then Dr. Helga Brandvik opened the ward.")
    entity_counts = Counter(extract_tagged_entities(" ".join(sentences)))
    assert entity_counts == {
        ("person", "Helga Brandvik"): 1,
        ("person", "Brandvik"): 50,
    }


def test_nearby_mentions_do_not_block_label_propagation():
    text = "Then Dr. Helga Brandvik opened the ward. We saw Brandvik and then Brandvik again."
    text += " In the end Brandvik left Oslo." * 3
    assert extract_tagged_entities(text) == [
        ("person", "Helga Brandvik"),
        *[("person", "Brandvik")] * 5,
    ]


def test_tagger_meets_precision_and_recall_targets_on_held_out_examples():
    texts, ground_truth = zip(*generate_examples(300, seed=1), strict=True)
    predicted, expected = (
        {(doc_id, span) for doc_id, spans in enumerate(spans_per_doc) for span in spans}
        for spans_per_doc in (pii.default_tagger().spans(texts), ground_truth)
    )
    assert len(predicted & expected) >= 0.9 * len(predicted)
    assert len(predicted & expected) >= 0.85 * len(expected)


def test_fit_tagger_learns_new_entity_types_from_labelled_rows(spark):
    text_gen = TextGenerator()
    ship_texts = (
        f"the ship Z{text_gen.word()[:3]} {text_gen.words(4)}" for _ in range(30)
    )
    labelled_rows = [(text, [("ship", 9, 13)]) for text in ship_texts]
    labelled_rows += [
        (f"the town {text_gen.word().title()} is far", None) for _ in range(30)
    ]
    schema = f"text string, spans {pii.SPANS_SCHEMA}"
    tagger = pii.fit_tagger(
        spark.createDataFrame([*labelled_rows, (None, None)], schema)
    )
    assert extract_tagged_entities("near the town Alba lay the ship Vesta", tagger) == [
        ("ship", "Vesta")
    ]
    assert (
        extract_tagged_entities(
            "the ship Vesta", pii.fit_tagger(spark.createDataFrame([], schema))
        )
        == []
    )


def test_redacts_edge_case_rows_using_code_point_offsets(spark):
    long_text = "a" * 300_000 + " " + "7" * 50_000
    texts = [
        None,
        "",
        "!?",
        "\U0001f600 ann@example.org or 10.0.0.1.",
        f"{long_text} x@example.org",
    ]
    docs_df = create_documents_df(
        spark, [*with_ids(texts), (3, texts[3]), (None, 'token = "9f8e7d6c5b4a"')]
    )
    tagged_df = pii.with_pii_spans(docs_df.withColumn("spans", F.lit(0)))
    assert rows(
        tagged_df.select("doc_id", pii.redact(F.col("text"), F.col("spans"), "#"))
    ) == [
        (None, 'token = "#"'),
        *with_ids(texts[:3]),
        *[(3, "\U0001f600 # or #.")] * 2,
        (4, f"{long_text} #"),
    ]
    assert_extra_columns_preserved(tagged_df)
    assert (
        pii.with_pii_spans(
            create_df_with_extra_columns(spark, "text string", [])
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_digests_and_has_few_named_entities(
    spark, sample_lake
):
    texts_by_id = dict(
        rows(
            queries.read_corpus_table(spark, sample_lake, "documents"), "doc_id", "text"
        )
    )
    result_rows = queries.personal_data(spark, sample_lake).collect()
    for row in result_rows:
        base_spans = ",".join(
            ":".join(map(str, span))
            for span in reference_pii_spans(texts_by_id[row.doc_id] or "")
        )
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row.spans.startswith(base_spans) and row.n_card == base_spans.count(
            "card"
        )
    assert (
        sum("person" in row.spans or "address" in row.spans for row in result_rows)
        < len(result_rows) / 200
    )
