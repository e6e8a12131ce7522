"""A skip-chain conditional random field (CRF) over words, based on Sutton and McCallum (2004).

Chain edges connect adjacent words. Skip edges connect all capitalised or code-like words in a text
that have the same stem to a shared node, and all use the same potential. The node forwards the
evidence of its most confident mention, which reaches all other mentions in one step regardless of
their number or distance. Evidence is not summed at the node, because mentions without context
would outweigh an informative first mention, and consecutive repeats would reinforce each other.
Inference uses loopy belief propagation, vectorised over a batch of texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from subscriber_mart.llm.arrays import KeyIndex, combine_hashes
from subscriber_mart.llm.words import CAPITAL, DIGIT, TokenizedTexts

# Use a fixed iteration count so that a text's labels do not depend on the other texts in its batch.
MESSAGE_PASSING_ITERATIONS = 8
STEM_CHARS = 6
MIN_SKIP_WORDS = 5
LENGTH_BUCKET_BOUNDS = (3, 8, 16)
TRAINING_STEPS = 100
LEARNING_RATE = 0.4
L2_PENALTY = 1.0

Span = tuple[str, int, int]
Messages = list[np.ndarray]


class Edges(NamedTuple):
    """Edges that share a potential. For message passing, a word may appear at most once per side."""

    left: np.ndarray | slice
    right: np.ndarray | slice
    absent: np.ndarray

    @property
    def receivers(self) -> tuple[np.ndarray | slice, ...]:
        return self.left, self.right

    def messages(
        self, beliefs: np.ndarray, potential: np.ndarray, prev_messages: Messages
    ) -> Messages:
        """Compute the updated messages to the left and right endpoints."""
        from_left = beliefs[:, self.left] / prev_messages[0]
        from_right = beliefs[:, self.right] / prev_messages[1]
        new_messages = potential @ from_right, potential.T @ from_left
        return [_normalise_message(message, self.absent) for message in new_messages]

    def gradient(
        self,
        y_true: np.ndarray,
        beliefs: np.ndarray,
        potential: np.ndarray,
        messages: Messages,
    ) -> np.ndarray:
        """Return the edge weight gradient: observed minus expected counts of each label pair."""
        left, right, masked_idx = self
        from_left = beliefs[:, left] / messages[0]
        from_right = beliefs[:, right] / messages[1]
        is_edge = np.ones(from_left.shape[1])
        is_edge[masked_idx] = 0
        inv_norm = is_edge / (from_left * (potential @ from_right)).sum(axis=0)
        expected_counts = potential * ((from_left * inv_norm) @ from_right.T)
        return (y_true[:, left] * is_edge) @ y_true[:, right].T - expected_counts


class StemNodes:
    """Shared nodes for stems that occur more than once, with ``mentions`` grouped by stem."""

    def __init__(self, mentions: np.ndarray, stems: np.ndarray):
        counts = np.unique(stems, return_counts=True)[1]
        self.mentions = mentions[np.argsort(stems, kind="stable")][
            np.repeat(counts > 1, counts)
        ]
        self.sizes = counts[counts > 1]
        self.starts = np.cumsum(self.sizes) - self.sizes

    @property
    def receivers(self) -> tuple[np.ndarray]:
        return (self.mentions,)

    def messages(
        self, beliefs: np.ndarray, potential: np.ndarray, prev_messages: Messages
    ) -> Messages:
        """Compute the updated messages to the mentions."""
        cavity_beliefs = beliefs[:, self.mentions] / prev_messages[0]
        senders, masked_idx = self._senders(cavity_beliefs)
        return [
            _normalise_message(potential.T @ cavity_beliefs[:, senders], masked_idx)
        ]

    def gradient(
        self,
        y_true: np.ndarray,
        beliefs: np.ndarray,
        potential: np.ndarray,
        messages: Messages,
    ) -> np.ndarray:
        """Return the edge weight gradient, treating each sender-mention pair as an edge."""
        [incoming] = messages
        senders, masked_idx = self._senders(beliefs[:, self.mentions] / incoming)
        edges = Edges(self.mentions[senders], self.mentions, masked_idx)
        return edges.gradient(
            y_true, beliefs, potential, [incoming[:, senders], incoming]
        )

    def _senders(self, beliefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sender for each mention and the indices of mentions that have no sender.

        The sender is the stem's most confident mention, the one with the lowest non-entity
        probability. That mention in turn receives from the most confident mention at least
        ``MIN_SKIP_WORDS`` away, which avoids short cycles.
        """
        non_entity_prob = beliefs[0] / beliefs.sum(axis=0)
        best = self._least(non_entity_prob)
        is_distant = np.abs(self.mentions - self.mentions[best]) >= MIN_SKIP_WORDS
        best_distant = self._least(np.where(is_distant, non_entity_prob, np.inf))
        is_best = best == np.arange(len(best))
        return np.where(is_best, best_distant, best), np.flatnonzero(
            is_best & ~is_distant[best_distant]
        )

    def _least(self, values: np.ndarray) -> np.ndarray:
        """For each mention, return the argmin of ``values`` within its stem, taking the first on ties."""
        group_min = np.repeat(np.minimum.reduceat(values, self.starts), self.sizes)
        min_idx = np.flatnonzero(values == group_min)
        return np.repeat(min_idx[np.searchsorted(min_idx, self.starts)], self.sizes)


class Graph:
    """The CRF graph for a batch of texts: words, hashed features, chain edges and skip edges."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = TokenizedTexts(texts)
        char_classes = np.bitwise_or.reduceat(words.kinds, words.starts)
        is_capitalised = words.kinds[words.starts] == CAPITAL
        text_boundaries = np.flatnonzero(words.text_of[:-1] != words.text_of[1:])

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[:1] = shifted[text_boundaries + 1] = 0
            return shifted

        def lead(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[-1:] = shifted[text_boundaries] = 0
            return shifted

        prev_word = lag(words.hashes)
        next_word = lead(words.hashes)
        is_repeated = (words.hashes == prev_word) | (words.hashes == next_word)
        shape = (char_classes * 2 + is_repeated) * 2 + is_capitalised
        prev_sep = lag(words.characters.of(words.ends, np.roll(words.starts, -1)))
        left_context = combine_hashes(0, prev_sep + shape)
        right_context = combine_hashes(1, lead(prev_sep) + shape)
        self.features = (
            combine_hashes(
                2,
                shape * 4
                + np.digitize(words.ends - words.starts, LENGTH_BUCKET_BOUNDS),
            ),
            combine_hashes(3, words.hashes + shape),
            left_context,
            combine_hashes(4, left_context + prev_word),
            combine_hashes(5, left_context + prev_word, lag(prev_word)),
            combine_hashes(6, left_context + lag(shape)),
            combine_hashes(7, right_context + next_word),
            combine_hashes(8, right_context + lead(shape)),
            combine_hashes(9, left_context + lag(prev_word), lag(left_context)),
            combine_hashes(10, right_context + lead(next_word), lead(right_context)),
        )

        mentions = np.flatnonzero(
            is_capitalised | ((char_classes & DIGIT != 0) & (char_classes != DIGIT))
        )
        stems = combine_hashes(
            11, words.stems(STEM_CHARS)[mentions], words.text_of[mentions]
        )
        self.edges = (
            Edges(slice(None, -1), slice(1, None), text_boundaries),
            StemNodes(mentions, stems),
        )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF. Label 0 marks a non-entity word, and label ``i`` is ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    features: KeyIndex
    word_weights: np.ndarray
    edge_weights: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's entity spans, merging consecutive words with the same label.

        Offsets are in code points and the end is exclusive.
        """
        graph = Graph(texts)
        word_idx, feature_idx = map(
            np.concatenate, zip(*map(self.features.find, graph.features))
        )
        scores = _sum_scores(self.word_weights, word_idx, feature_idx, len(graph.words))
        labels = pass_messages(scores, graph.edges, self.edge_weights)[0].argmax(axis=0)

        words = graph.words
        spans_by_text = [[] for _ in texts]
        span_keys = labels + words.text_of * (len(self.kinds) + 1)
        first_words = np.flatnonzero(
            (labels > 0) & (np.diff(span_keys, prepend=-1) != 0)
        )
        last_words = np.flatnonzero((labels > 0) & (np.diff(span_keys, append=-1) != 0))
        starts = words.start_in_text(first_words).tolist()
        ends = words.end_in_text(last_words).tolist()
        for first_word, start, end in zip(first_words, starts, ends, strict=True):
            spans_by_text[words.text_of[first_word]].append(
                (self.kinds[labels[first_word] - 1], start, end)
            )
        return spans_by_text


def pass_messages(
    scores: np.ndarray, edges: Sequence[Edges | StemNodes], edge_weights: np.ndarray
) -> tuple[np.ndarray, list[Messages]]:
    """Run sum-product belief propagation and return per-word label beliefs and the final messages."""
    evidence = np.exp(np.maximum(scores - scores.max(axis=0), -30), dtype=np.float32)
    potentials = np.exp(edge_weights, dtype=np.float32)
    beliefs = evidence
    messages = [[np.float32(1)] * len(edge_set.receivers) for edge_set in edges]
    for _ in range(MESSAGE_PASSING_ITERATIONS):
        new_beliefs = evidence.copy()
        for edge_set, potential, edge_messages in zip(
            edges, potentials, messages, strict=True
        ):
            edge_messages[:] = edge_set.messages(beliefs, potential, edge_messages)
            for receivers, message in zip(
                edge_set.receivers, edge_messages, strict=True
            ):
                new_beliefs[:, receivers] *= message
        beliefs = new_beliefs
    return beliefs / beliefs.sum(axis=0), messages


def train_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
    """Maximise the likelihood of the labelled spans with AdaGrad, approximating marginals by beliefs."""
    graph = Graph([text for text, _ in examples])
    words = graph.words
    entity_types = tuple(
        sorted({entity_type for _, spans in examples for entity_type, _, _ in spans})
    )
    labels = np.zeros(len(words), int)
    for offset, (_, spans) in zip(words.text_starts, examples):
        for entity_type, start, end in spans:
            start_idx, end_idx = np.searchsorted(
                words.starts, (offset + start, offset + end)
            )
            labels[start_idx:end_idx] = 1 + entity_types.index(entity_type)
    y_true = np.eye(len(entity_types) + 1)[:, labels]

    hashes, feature_idx = np.unique(np.concatenate(graph.features), return_inverse=True)
    word_idx = np.tile(np.arange(len(words)), len(graph.features))
    # Drop features seen in only one text: they would overfit to the names in that text and leave
    # no training signal for the skip edges.
    text_features = np.unique(feature_idx << 32 | words.text_of[word_idx]) >> 32
    is_common = np.bincount(text_features, minlength=len(hashes)) > 1
    word_idx = word_idx[is_common[feature_idx]]
    feature_idx = feature_idx[is_common[feature_idx]]
    hashes = hashes[is_common]
    feature_idx = np.cumsum(is_common)[feature_idx] - 1

    weights = np.zeros((len(y_true), len(hashes))), np.zeros(
        (2, len(y_true), len(y_true))
    )
    squared_grad_sums = [np.ones_like(param) for param in weights]
    for _ in range(TRAINING_STEPS):
        scores = _sum_scores(weights[0], word_idx, feature_idx, len(words))
        beliefs, messages = pass_messages(scores, graph.edges, weights[1])
        edge_states = zip(graph.edges, np.exp(weights[1]), messages, strict=True)
        gradients = (
            _sum_scores(y_true - beliefs, feature_idx, word_idx, len(hashes)),
            np.stack(
                [
                    edge_set.gradient(y_true, beliefs, *state)
                    for edge_set, *state in edge_states
                ]
            ),
        )
        for param, gradient, squared_grad_sum in zip(
            weights, gradients, squared_grad_sums, strict=True
        ):
            gradient = gradient - L2_PENALTY * param
            squared_grad_sum += gradient**2
            param += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return Tagger(entity_types, KeyIndex(hashes), *weights)


def _sum_scores(
    values: np.ndarray, target_idx: np.ndarray, source_idx: np.ndarray, size: int
) -> np.ndarray:
    """For each label, gather ``values`` at ``source_idx`` and sum them grouped by ``target_idx``."""
    return np.stack(
        [np.bincount(target_idx, row[source_idx], size) for row in values]
    ).astype(float)


def _normalise_message(message: np.ndarray, masked_idx: np.ndarray) -> np.ndarray:
    message /= message.sum(axis=0)
    message[:, masked_idx] = 1
    return message
