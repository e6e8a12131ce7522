"""Detect benchmark contamination in documents using word-level edit distance.

Benchmark items, and item-sized sliding windows over each document, are embedded with the random
walk of Chakraborty, Goldenberg and Koucký (CGK). Each step emits the current word, and a hash bit
of the word and step decides whether to advance. Two walks that diverge at an edit tend to realign
and then stay aligned, so a small edit distance becomes a small Hamming distance. Sampled positions
of the embedding form locality-sensitive hash (LSH) keys, with enough walks to reach the target
recall. Each candidate is then verified with an exact edit distance.

An n-gram prefilter skips windows that share too few n-grams with the benchmark to possibly match.
The corpus is scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.arrays import (
    GOLDEN_RATIO_64,
    KeyIndex,
    RollingHash,
    expand_ranges,
    merge_ranges,
    mix64,
)
from subscriber_mart.llm.frames import hash_range_bucket, store, with_prefix_sum
from subscriber_mart.llm.words import TokenizedTexts, make_text_udf

MATCHES_SCHEMA = "array<struct<edit_distance: int, item_id: bigint, end_word: int>>"
BLOCK_CHARS = 4_000_000
PASSAGE_WORDS = 128
WALK_BATCH_SIZE = 2**16

# Limit the positions sampled per key so that true matches still collide at the minimum rate.
MAX_SAMPLES, MIN_COLLISION_RATE = 8, 0.05
# Left padding for windows that start before the text. Right padding is 0, where walks stop advancing.
START_SENTINEL = np.uint64(GOLDEN_RATIO_64)


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds and the target recall at the maximum allowed edit distance."""

    max_edit_share: float = 0.2
    target_recall: float = 0.99
    min_item_words: int = 3


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``matches`` column listing the benchmark items found in each document, best first.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. ``end_word`` is the word offset where a match ends. Items over 128 words are split
    into equal passages, any of which counts as a match. Null items, items shorter than
    ``min_item_words``, and null or empty documents never match. All rows, including duplicates, and
    all other columns are preserved. An existing ``matches`` column is replaced.

    The benchmark is indexed in blocks of ``block_chars``, and every document is scanned in full once
    per block. An empty benchmark matches nothing, and empty input returns an empty DataFrame.
    """
    matchers = _build_matchers(benchmark, tolerance, block_chars)
    matched_df = docs.withColumn("matches", next(matchers)(text_col))
    for matcher in matchers:
        merged_matches = F.array_sort(F.array_union("matches", matcher(text_col)))
        matched_df = store(matched_df).withColumn("matches", merged_matches)
    return matched_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Filter ``docs`` to the rows for which `with_benchmark_matches` would find no match."""
    for block_id, matcher in enumerate(
        _build_matchers(benchmark, tolerance, block_chars)
    ):
        docs = (store(docs) if block_id else docs).filter(
            F.size(matcher(text_col)) == 0
        )
    return docs


def expected_agreement(length: int, edits: int) -> float:
    """Return the expected fraction of steps where walks over a text and an edited copy are aligned.

    Their offset leaves 0 at an edit. A nonzero offset changes by +1 or -1 with probability 1/4 each.
    """
    divergence_prob = edits / (2 * length)
    offset_probs = np.eye(1, 2 * length + 2)[0]
    aligned_steps = 0.0
    for _ in range(2 * length):
        diverged_mass = offset_probs[0] * divergence_prob
        shifted_mass = offset_probs[1:-1] / 4
        offset_probs[:2] += (-diverged_mass, diverged_mass)
        offset_probs[1:-1] -= 2 * shifted_mass
        offset_probs[:-2] += shifted_mass
        offset_probs[2:] += shifted_mass
        aligned_steps += offset_probs[0]
    return aligned_steps / (2 * length)


def find_best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of ``text`` closest to ``item``."""
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros_like(offsets)
    for mismatches in item[:, None] != text:
        dp_row = np.append(
            dp_row[0] + 1, np.minimum(dp_row[1:] + 1, dp_row[:-1] + mismatches)
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return int(dp_row.min()), int(dp_row.argmin())


class _LengthIndex:
    """LSH index over benchmark items with the same word count."""

    def __init__(
        self,
        item_ids: Sequence[int],
        items: Sequence[np.ndarray],
        tolerance: MatchTolerance,
    ):
        self.item_ids = item_ids
        self.items = np.stack(items)
        self.length = length = self.items.shape[1]
        self.edits = min(
            math.floor(tolerance.max_edit_share * length + 1e-9), length - 1
        )
        # Each edit changes at most n n-grams, which gives a lower bound on how many stay intact.
        self.gram = min(3, length // (self.edits + 1))
        self.intact_grams = length + 1 - self.gram * (self.edits + 1)

        agreement = min(expected_agreement(length, self.edits), 1 - 1e-9)
        num_samples = int(
            np.clip(math.log(MIN_COLLISION_RATE, agreement), 1, MAX_SAMPLES)
        )
        self.walks = math.ceil(
            math.log(1 - tolerance.target_recall, 1 - agreement**num_samples)
        )
        rng = np.random.default_rng(length)
        self.coins = (
            rng.integers(2**64, size=(2 * length, self.walks), dtype=np.uint64) | 1
        )
        self.is_sampled = rng.random(self.coins.shape).argsort(axis=0) < num_samples
        self.tables = KeyIndex(self._keys(self.items))

    def matches(
        self, tokens: TokenizedTexts, ngram_hits: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_idx, item_id, edit_distance, end_word)`` for matches around the n-gram hits."""
        candidates = defaultdict(list)
        for start, item_idx in self._collisions(
            tokens, self._possible_starts(ngram_hits)
        ):
            candidates[tokens.text_of[start], item_idx].append(start)
        for (text_idx, item_idx), starts in candidates.items():
            text_start, text_end = tokens.bounds[text_idx : text_idx + 2]
            span_starts = np.maximum(np.array(starts) - 2 * self.edits, text_start)
            span_ends = np.minimum(
                np.array(starts) + self.length + 2 * self.edits, text_end
            )
            for span_start, span_end in zip(
                *merge_ranges(span_starts, span_ends), strict=True
            ):
                distance, match_end = find_best_match(
                    self.items[item_idx], tokens.hashes[span_start:span_end]
                )
                if distance <= self.edits:
                    yield text_idx, self.item_ids[item_idx], distance, int(
                        span_start + match_end - text_start
                    )

    def _possible_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return the start offsets of spans with enough n-gram hits within the maximum match length."""
        last_hits = hits[self.intact_grams - 1 :]
        upper = hits[: len(last_hits)] + 1
        lower = np.maximum(last_hits + self.gram - self.length - self.edits, 0)
        return expand_ranges(*merge_ranges(lower[lower < upper], upper[lower < upper]))[
            1
        ]

    def _collisions(
        self, tokens: TokenizedTexts, starts: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield ``[start, item_idx]`` candidate pairs where a window and an item share an LSH key.

        A text may begin with an item whose leading words are missing. To align with such items, the
        first word of a text also gets left-padded windows that start up to ``edits`` words earlier.
        """
        is_text_start = starts == tokens.bounds[tokens.text_of[starts]]
        start_indices, window_starts = expand_ranges(
            starts - self.edits * is_text_start, starts + 1
        )
        batch_size = 1 + WALK_BATCH_SIZE // max(self.walks, self.length)
        for offset in range(0, len(window_starts), batch_size):
            batch_starts = starts[start_indices[offset : offset + batch_size]]
            positions = window_starts[offset : offset + batch_size, None] + np.arange(
                self.length
            )
            in_text = (
                positions < tokens.bounds[tokens.text_of[batch_starts] + 1][:, None]
            )
            windows = tokens.hashes.take(positions, mode="clip") * in_text
            windows[positions < batch_starts[:, None]] = START_SENTINEL
            window_key_idx, item_key_idx = self.tables.find(self._keys(windows))
            pairs = np.stack(
                [
                    batch_starts[window_key_idx // self.walks],
                    item_key_idx // self.walks,
                ],
                axis=1,
            )
            yield from np.unique(pairs, axis=0).tolist()

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one LSH key per window and walk by hashing the words emitted at the sampled steps."""
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        window_starts = np.arange(0, len(padded), self.length + 1)
        positions = np.tile(window_starts, (self.walks, 1))
        pad_positions = window_starts + self.length
        keys = np.tile(self.coins[0][:, None], len(windows))
        for multipliers, is_sampled in zip(self.coins, self.is_sampled, strict=True):
            step_hashes = padded[positions] * multipliers[:, None]
            keys[is_sampled] += step_hashes[is_sampled]
            positions = np.minimum(
                positions + (step_hashes >> 63).view(np.int64), pad_positions
            )
        return mix64(keys.T.ravel())


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int, str]], tolerance: MatchTolerance):
        by_length = defaultdict(list)
        for item_id, text in items:
            word_hashes = TokenizedTexts([text.casefold()]).hashes
            if len(word_hashes) >= max(tolerance.min_item_words, 1):
                for passage in np.array_split(
                    word_hashes, math.ceil(len(word_hashes) / PASSAGE_WORDS)
                ):
                    by_length[len(passage)].append((item_id, passage))
        self.groups = [
            _LengthIndex(*zip(*entries), tolerance) for entries in by_length.values()
        ]

        ngrams_by_size = defaultdict(list)
        for group_id, group in enumerate(self.groups):
            group_ngrams = np.unique(
                [RollingHash(item).runs(group.gram) for item in group.items]
            )
            ngrams_by_size[group.gram].append(
                (group_ngrams, np.full(len(group_ngrams), group_id))
            )
        self.grams = {}
        for size, parts in ngrams_by_size.items():
            hashes, group_ids = map(np.concatenate, zip(*parts))
            self.grams[size] = KeyIndex(hashes), group_ids

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        tokens = TokenizedTexts([text.casefold() for text in texts])
        best_matches = [{} for _ in texts]
        for group, hits in self._gram_hits(tokens):
            for text_idx, item_id, *match in group.matches(tokens, hits):
                best_matches[text_idx][item_id] = min(
                    match, best_matches[text_idx].get(item_id, match)
                )
        return [
            [
                (distance, item_id, end)
                for item_id, (distance, end) in sorted(entries, key=_match_sort_key)
            ]
            for entries in map(dict.items, best_matches)
        ]

    def _gram_hits(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[_LengthIndex, np.ndarray]]:
        rolling_hash = RollingHash(tokens.hashes)
        for size, (index, group_ids) in self.grams.items():
            positions, index_rows = index.find(rolling_hash.runs(size))
            hit_group_ids = group_ids[index_rows]
            for group_id, hit_count in zip(
                *np.unique(hit_group_ids, return_counts=True), strict=True
            ):
                if hit_count >= self.groups[group_id].intact_grams:
                    yield self.groups[group_id], positions[hit_group_ids == group_id]


def _match_sort_key(entry: tuple[int | None, list[int]]) -> tuple[int, int]:
    item_id, (distance, _) = entry
    return distance, -math.inf if item_id is None else item_id


def _build_matchers(
    benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> Iterator[Callable[[str], Column]]:
    """Yield a matcher UDF per benchmark block. A block exceeds ``block_chars`` by at most one item."""
    item_hash = F.xxhash64("item_id", "text")
    items_df = with_prefix_sum(
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct(),
        "before",
        F.length("text"),
        group=F.lit(0),
        key_range=hash_range_bucket(item_hash),
        order=[item_hash],
    )
    items_df = store(
        items_df.withColumn("block", F.floor(F.col("before") / block_chars))
    )
    for block_id in range(1 + (items_df.agg(F.max("block")).first()[0] or 0)):
        block_items = (
            items_df.filter(F.col("block") == block_id)
            .select("item_id", "text")
            .collect()
        )
        yield make_text_udf(
            _BenchmarkIndex(block_items, tolerance).search, MATCHES_SCHEMA
        )
