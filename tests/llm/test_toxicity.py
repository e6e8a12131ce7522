"""Test the classifier chain on held-out rows, using harmless placeholders for toxic words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import queries, toxicity
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
    with_ids,
    create_df_with_extra_columns,
)
from tests.support import rows, values

LABELS_SCHEMA = "doc_id long, rude int, toxic int"
CATEGORIES = ("rude", "toxic")


@pytest.fixture(scope="module")
def chain(spark):
    generator = TextGenerator()
    keywords = ["grumpkin", "snarfle", "", "", ""] * 40
    texts = [
        f"{generator.words(9)} {keyword} {generator.words(9)}" for keyword in keywords
    ]
    labels = [
        (n, int(keyword == "grumpkin"), int(keyword != ""))
        for n, keyword in with_ids(keywords)
    ]
    docs = create_documents_df(
        spark, [*with_ids(texts), (0, texts[0]), (None, "x"), (900, None)]
    )
    edge_case_labels = [(None, 1, 1), (2, None, 1), (900, 0, 0), (901, 1, 1), labels[0]]
    return toxicity.fit_chain(
        docs,
        create_df_with_extra_columns(spark, LABELS_SCHEMA, labels + edge_case_labels),
        CATEGORIES,
    )


def test_predicts_probability_per_category(chain):
    probabilities = np.array(
        chain.probabilities(["you GRUMPKIN!", "such snarfles", "good morning"])
    )
    assert (probabilities > 0.5).tolist() == [
        [True, True],
        [False, True],
        [False, False],
    ]


def test_later_model_uses_earlier_probability_as_feature(chain):
    first_weights, second_weights = chain.weights
    dependent_weights = np.append(np.zeros(len(second_weights) - 2), (-5, 10))
    dependent_chain = toxicity.ClassifierChain(
        CATEGORIES, chain.features, (first_weights, dependent_weights)
    )
    (_, toxic_given_rude), (_, toxic_given_not_rude) = dependent_chain.probabilities(
        ["grumpkin", "snarfle"]
    )
    assert toxic_given_rude > 0.5 > toxic_given_not_rude


def test_out_of_fold_predictions_do_not_leak_labels():
    labels = np.arange(40) < 10
    folds = np.arange(40) // 10
    columns = [(np.arange(10), np.ones(10)), (np.arange(40), np.ones(40))]
    assert toxicity.fit_logistic(columns, labels, np.ones(40)).sum() > 2
    assert toxicity.predict_out_of_fold(columns, labels, folds)[:10].max() < 0.1


def test_scores_full_text_and_keeps_empty_documents(spark, chain):
    long_text = TextGenerator(1).words(60_000)
    texts = [None, "", "?", long_text, f"{long_text} grumpkin"]
    docs = create_documents_df(spark, [*with_ids(texts), (2, "?"), (None, "snarfle")])
    filtered_df = toxicity.drop_toxic(docs, chain, ["toxic"])
    assert values(filtered_df, "doc_id") == [0, 1, 2, 2, 3]
    assert_extra_columns_preserved(filtered_df)
    scored_df = toxicity.with_toxicity(
        docs.withColumn("scores", F.lit(0)), chain, ["rude"]
    )
    assert values(scored_df.filter("rejected"), "doc_id") == [4]


def test_chain_fitted_without_labels_rejects_nothing(spark):
    docs = create_documents_df(spark, [(1, "grumpkin")])
    untrained_chain = toxicity.fit_chain(
        docs, create_df_with_extra_columns(spark, LABELS_SCHEMA, []), CATEGORIES
    )
    assert toxicity.drop_toxic(docs, untrained_chain, CATEGORIES).count() == 1
    assert toxicity.drop_toxic(
        create_documents_df(spark, []), untrained_chain, CATEGORIES
    ).isEmpty()


def test_precision_and_recall_on_held_out_sample_corpus(spark, large_lake):
    docs, labels = (
        queries.read_corpus_table(spark, large_lake, name)
        for name in ("documents", "labels")
    )
    labels = labels.withColumn("spam", 1 - F.col("quality"))
    is_held_out = F.hash("doc_id") % 4 == 0
    chain = toxicity.fit_chain(docs, labels.filter(~is_held_out), ("spam", "toxic"))
    held_out_df = docs.join(labels.filter(is_held_out), "doc_id")
    scored_df = toxicity.with_toxicity(held_out_df, chain, ["toxic"])
    counts = {
        (t, r): n for t, r, n in rows(scored_df.groupBy("toxic", "rejected").count())
    }
    true_positives, false_negatives, false_positives = (
        counts.get(key, 0) for key in ((1, True), (1, False), (0, True))
    )
    assert true_positives >= 0.85 * (true_positives + false_negatives)
    assert true_positives >= 0.95 * (true_positives + false_positives)
