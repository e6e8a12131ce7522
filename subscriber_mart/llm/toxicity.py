"""Toxicity scoring with a chain of linear classifiers.

Each category has a sparse logistic regression model over a text's words, word stems and punctuation,
plus the predicted probabilities of the preceding categories. Later models are trained on out-of-fold
predictions from earlier ones, so their inputs are as uncertain in training as at inference time.

Spark draws a bounded sample of labelled documents and performs feature selection. Only the resulting
small sparse matrix is collected to the driver for fitting. Scoring reads full texts and needs no
shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.llm.arrays import KeyIndex, combine_hashes
from subscriber_mart.llm.frames import store
from subscriber_mart.llm.words import TokenizedTexts, make_text_udf

STEM_CHARS = (4, 6)
L1_PENALTY = 0.5
MAX_SWEEPS, STEP_TOLERANCE = 60, 0.005

# Minimum deviance for a feature to count as over-represented in a category (about p = 0.001).
MIN_EVIDENCE = 10.0

# Column-major design matrix: the row indices and values of each column's non-zero entries.
SparseMatrix = Sequence[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each ``weights`` vector is ordered: features, intercept, earlier categories."""

    categories: tuple[str, ...]
    features: KeyIndex
    weights: tuple[np.ndarray, ...]

    def probabilities(self, texts: list[str]) -> list[tuple[float, ...]]:
        text_indices, feature_indices = _match_features(self.features, texts)
        inputs = [np.ones(len(texts))]
        for weights in self.weights:
            margins = np.bincount(text_indices, weights[feature_indices], len(texts))
            inputs.append(_sigmoid(margins + weights[-len(inputs) :] @ inputs))
        return list(zip(*inputs[1:], strict=True))

    def scores(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""
        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return make_text_udf(self.probabilities, f"struct<{fields}>")(text)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_rows: int = 20_000,
    max_features: int = 1_024,
    folds: int = 4,
) -> ClassifierChain:
    """Fit a classifier chain on ``categories`` (0/1 columns of ``labels``) in the given order.

    Up to ``max_training_rows`` labelled ids are sampled by hash, and each category contributes up to
    ``max_features`` features. Label rows containing a null are ignored. Rows are deduplicated by id
    and by text, and are positive if any duplicate is. A category with no positive examples is never
    predicted.
    """
    label_vector = F.array(
        *(F.max(F.col(category).cast("int")) for category in categories)
    )
    sampled_labels = (
        labels.filter(all_not_null(id_col, *categories))
        .groupBy(F.col(id_col).alias("id"))
        .agg(label_vector.alias("flags"))
        .orderBy(F.xxhash64("id"))
        .limit(max_training_rows)
    )
    label_vector = F.array(
        *(F.max(F.col("flags")[index]) for index in range(len(categories)))
    )
    sample = store(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "flags")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(label_vector.alias("flags"))
    )
    hashes = _select_features(sample, len(categories), max_features)
    features = KeyIndex(hashes)
    feature_indices_udf = make_text_udf(
        lambda texts: _group_by_text(*_match_features(features, texts), texts),
        "array<long>",
    )
    matrix = sample.select(
        F.xxhash64("text").alias("key"),
        "flags",
        feature_indices_udf("text").alias("has"),
    )
    weights = _fit_chain_weights(
        matrix.toArrow().sort_by("key"), len(hashes), len(categories), folds
    )
    return ClassifierChain(tuple(categories), features, weights)


def with_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``scores``, and a ``rejected`` flag set if any of ``reject_categories`` exceeds ``threshold``.

    All rows are kept, including duplicates. Null and empty texts are scored but never rejected.
    Existing ``scores`` and ``rejected`` columns are overwritten; other columns are preserved. Texts
    are never truncated. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn("scores", chain.scores(text_col))
    return scored.withColumn(
        "rejected",
        _is_rejected(F.col("scores"), reject_categories, threshold, text_col),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_categories: Sequence[str],
    *,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter out the rows that `with_toxicity` would reject, leaving the rest unchanged."""
    return docs.filter(
        ~_is_rejected(chain.scores(text_col), reject_categories, threshold, text_col)
    )


def fit_logistic(
    columns: SparseMatrix, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit L1-penalised logistic regression on the ``train_mask`` rows using coordinate descent."""
    weights = np.zeros(len(columns))
    margins = np.zeros(len(labels))
    for sweep in range(MAX_SWEEPS):
        is_full_sweep, largest_step = sweep % 5 == 0, 0.0
        for index in np.flatnonzero(is_full_sweep | (weights != 0))[::-1]:
            rows, values = columns[index]
            probs = _sigmoid(margins[rows])
            masked_values = values * train_mask[rows]
            curvature = (probs * (1 - probs)) @ (masked_values * values) + 1e-9
            unpenalised = (
                weights[index] + (labels[rows] - probs) @ masked_values / curvature
            )
            soft_thresholded = max(unpenalised - L1_PENALTY / curvature, 0) + min(
                unpenalised + L1_PENALTY / curvature, 0
            )
            if step := min(max(soft_thresholded - weights[index], -1.0), 1.0):
                weights[index] += step
                margins[rows] += step * values
                largest_step = max(largest_step, abs(step))
        if is_full_sweep and largest_step < STEP_TOLERANCE:
            break
    return weights


def predict_out_of_fold(
    columns: SparseMatrix, labels: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    margins = np.zeros(len(labels))
    for fold in np.unique(fold_ids):
        weights = fit_logistic(columns, labels, fold_ids != fold)
        for (rows, values), weight in zip(columns, weights, strict=True):
            margins[rows] += weight * values * (fold_ids[rows] == fold)
    return _sigmoid(margins)


def _fit_chain_weights(
    matrix: pa.Table, num_features: int, num_categories: int, num_folds: int
) -> tuple:
    feature_lists = matrix["has"].combine_chunks()
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    order = np.argsort(feature_indices, kind="stable")
    rows_by_feature = np.split(
        rows[order], np.searchsorted(feature_indices[order], np.arange(num_features))
    )[1:]
    all_rows = np.arange(len(matrix))
    columns = [
        (feature_rows, np.ones(len(feature_rows)))
        for feature_rows in (*rows_by_feature, all_rows)
    ]

    labels_by_category = (
        np.asarray(pc.list_flatten(matrix["flags"])).reshape(-1, num_categories).T > 0
    )
    weights = []
    for labels in labels_by_category:
        weights.append(fit_logistic(columns, labels, np.ones(len(matrix))))
        if len(weights) < num_categories:
            oof_probs = predict_out_of_fold(
                columns, labels, matrix["key"].to_numpy() % num_folds
            )
            columns.append((all_rows, oof_probs))
    return tuple(weights)


def _select_features(
    sample: DataFrame, num_categories: int, max_features: int
) -> np.ndarray:
    """Return the hashes of each category's most over-represented features, by ascending deviance."""
    label_cols = [F.col("flags")[index] for index in range(num_categories)]
    features_udf = make_text_udf(_distinct_features, "array<long>")
    counts = store(
        sample.select("flags", features_udf("text").alias("features"))
        .select("flags", F.explode_outer("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count("feature").alias("texts"),
            F.array(*map(F.sum, label_cols)).alias("positives"),
        )
        .filter("texts > 1")
    )

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    selected = {}
    for index, base_rate in enumerate(sample.agg(*map(F.avg, label_cols)).first()):
        if base_rate and base_rate < 1:
            positives = F.col("positives")[index]
            doc_freq = F.col("texts")
            deviance = deviance_term(positives, doc_freq * base_rate) + deviance_term(
                doc_freq - positives, doc_freq * (1 - base_rate)
            )
            significant = counts.filter(
                (positives > doc_freq * base_rate) & (deviance >= MIN_EVIDENCE)
            )
            top_features = significant.orderBy(deviance.desc(), "feature").limit(
                max_features
            )
            selected.update(top_features.select("feature", deviance).collect())
    return np.array(sorted(selected, key=selected.get), np.int64).view(np.uint64)


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, word stem and separator between two words."""
    words = TokenizedTexts([text.casefold() for text in texts])
    non_final_words = np.flatnonzero(words.text_of[:-1] == words.text_of[1:])
    separator_hashes = words.characters.of(
        words.ends[non_final_words], words.starts[non_final_words + 1]
    )
    word_features = [
        words.hashes,
        *(combine_hashes(length, words.stems(length)) for length in STEM_CHARS),
    ]
    text_indices = np.concatenate(
        [np.tile(words.text_of, len(word_features)), words.text_of[non_final_words]]
    )
    return text_indices, np.concatenate([*word_features, separator_hashes])


def _distinct_features(texts: list[str]) -> list[np.ndarray]:
    text_indices, hashes = _extract_features(texts)
    order = np.argsort(text_indices, kind="stable")
    return [
        np.unique(group)
        for group in _group_by_text(
            text_indices[order], hashes[order].view(np.int64), texts
        )
    ]


def _match_features(
    features: KeyIndex, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    text_indices, hashes = _extract_features(texts)
    positions, feature_indices = features.find(hashes)
    return np.divmod(np.unique(text_indices[positions] << 32 | feature_indices), 2**32)


def _group_by_text(
    text_indices: np.ndarray, values: np.ndarray, texts: list[str]
) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(text_indices, np.arange(1, len(texts))))


def _is_rejected(
    scores: Column, reject_categories: Sequence[str], threshold: float, text_col: str
) -> Column:
    exceeds_threshold = (
        F.array_max(F.array(*(scores[category] for category in reject_categories)))
        > threshold
    )
    return F.coalesce(exceeds_threshold & (F.col(text_col) != ""), F.lit(False))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
