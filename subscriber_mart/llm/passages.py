"""Passage deduplication steps that run on a single batch of documents or excerpts.

A *stretch* is an n-gram of ``min_words`` words, indexed by its first word. A *compact window* is a
run of stretches with the same minimum shingle under one hash function, and thus the same MinHash.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from subscriber_mart.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    combine_hashes,
    expand_ranges,
    merge_ranges,
)
from subscriber_mart.llm.words import TokenizedTexts

STRETCH_BATCH_SIZE = 2**12
SHINGLE_BATCH_SIZE = 2**16
CANDIDATE_BATCH_SIZE = 2**6

# Break ties between equal shingles by permuted position to keep the Cartesian trees shallow.
_PERMUTATION_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
_PERMUTATION_INVERSE = np.uint32(pow(GOLDEN_RATIO_64 >> 32, -1, 2**32))


@dataclass(frozen=True)
class PassageSimilarity:
    """Similarity settings for stretches, including how many MinHashes a candidate must match."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    agreeing_hashes: int = 2

    @property
    def shingles(self) -> int:
        """Number of shingles per stretch."""
        return self.min_words - self.shingle_words + 1


class WindowMatches(NamedTuple):
    """Document windows, each matched to the first window in the corpus with the same ``value``.

    Sorted by document ``row``, then by stretch. ``is_later`` is true when the source is a
    different document.
    """

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray
    source_order: np.ndarray
    source_digest: np.ndarray
    source_first: np.ndarray
    source_last: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray
    is_later: np.ndarray

    def overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all (earlier, later) pairs of windows in the same document that share a stretch."""
        stops = np.searchsorted(
            pack_range(self.row, self.first), pack_range(self.row, self.last), "right"
        )
        return expand_ranges(np.arange(len(stops)) + 1, stops)

    def claims(self) -> np.ndarray:
        """Return one claim per window: a candidate match between its stretches and a source span.

        A claim holds the row, first and last stretch, and the source's order, digest, start and end.
        """
        source = (
            self.source_order,
            self.source_digest,
            self.source_start,
            self.source_end,
        )
        return np.stack([self.row, self.first, self.last, *source])


def pack_range(low, high):
    """Pack both bounds of a range into one integer to halve the shuffle cost."""
    return low << 32 | high


def unpack_ranges(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 2**32 - 1


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into batches whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def compact_windows(
    words: TokenizedTexts, similarity: PassageSimilarity
) -> tuple[np.ndarray, ...]:
    """Return the MinHash, first stretch and last stretch of every window for each hash function."""
    shingles = RollingHash(words.hashes).runs(similarity.shingle_words)
    lows = words.bounds[:-1]
    highs = words.bounds[1:] - similarity.shingle_words + 1
    windows = []
    for seed in range(similarity.hashes):
        values = combine_hashes(seed, shingles)
        roots, firsts, lasts = cartesian_tree_nodes(
            values, lows, highs, similarity.shingles
        )
        values = values[roots]
        is_window_start = np.ones(len(roots), bool)
        is_window_start[1:] = (values[1:] != values[:-1]) | (
            firsts[1:] != lasts[:-1] + 1
        )
        windows.append(
            (
                values[is_window_start],
                firsts[is_window_start],
                lasts[np.roll(is_window_start, -1)],
            )
        )
    return tuple(map(np.concatenate, zip(*windows, strict=True)))


def cartesian_tree_nodes(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray, width: int
) -> np.ndarray:
    """Return, in order, each range's Cartesian tree nodes that span at least ``width`` values.

    The root of a range is its minimum, and the values on either side form its subtrees. Each node
    is returned as its position and the first and last start of the ``width``-value sliding windows
    in which it is the minimum. All trees are built together, level by level.
    """
    permuted = np.arange(len(values), dtype=np.uint32) * _PERMUTATION_MULTIPLIER
    ranks = np.append(values >> 32 << 32 | permuted, np.uint64(0))
    nodes = [np.empty((3, 0), np.int64)]
    ranges = np.stack([lows, highs], axis=1)
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= width]):
        lows, highs = ranges.T
        min_ranks = np.minimum.reduceat(ranks[: highs[-1] + 1], ranges.ravel())[::2]
        roots = (min_ranks.astype(np.uint32) * _PERMUTATION_INVERSE).astype(np.int64)
        firsts = np.maximum(lows, roots - width + 1)
        lasts = np.minimum(roots, highs - width)
        nodes.append(np.stack([roots, firsts, lasts]))
        ranges = np.stack([lows, roots, roots + 1, highs], axis=1).reshape(-1, 2)
    all_nodes = np.concatenate(nodes, axis=1)
    return all_nodes[:, np.argsort(all_nodes[1])]


def join_intervals(
    matches: WindowMatches, similarity: PassageSimilarity
) -> tuple[np.ndarray, ...]:
    """Join each document's overlapping window matches and return three arrays.

    1. Claims for stretches where enough matches overlap in both the document and the source.
    2. Claims with an unknown source, for stretches whose MinHashes all recur. Parts of a stretch
       may first appear in different locations, so its matches can disagree on the source.
    3. A joint window for each disagreeing overlap: row, value, stretch range and character range.
    """
    num_windows = len(matches.row)
    min_agreeing = similarity.agreeing_hashes
    left, right = matches.overlapping()
    lasts = np.minimum(matches.last[left], matches.last[right])
    sources_agree = (
        (matches.source_digest[left] == matches.source_digest[right])
        & (matches.source_first[left] <= matches.source_last[right])
        & (matches.source_first[right] <= matches.source_last[left])
    )

    agreement_counts = 1 + np.bincount(right[sources_agree], minlength=num_windows)
    ends = np.sort(
        np.append(
            pack_range(np.arange(num_windows), matches.last),
            pack_range(right, lasts)[sources_agree],
        )
    )
    _, agreed_last = unpack_ranges(
        ends.take(np.cumsum(agreement_counts) - min_agreeing, mode="clip")
    )
    has_source = (agreement_counts >= min_agreeing) & matches.is_later
    sourced_claims = matches._replace(last=agreed_last).claims()[:, has_source]

    is_first_seen = ~matches.is_later & (matches.source_first == matches.first)
    first_seen_counts = is_first_seen + np.bincount(
        right[is_first_seen[left]], minlength=num_windows
    )
    all_recur = 1 + np.bincount(right, minlength=num_windows) == similarity.hashes
    common_last = matches.last.copy()
    np.minimum.at(common_last, right, lasts)
    unsourced_claims = matches._replace(last=common_last).claims()[
        :, all_recur & (first_seen_counts < min_agreeing)
    ]
    unsourced_claims[3:] = 0

    left = left[~sources_agree]
    right = right[~sources_agree]
    joint_windows = [
        matches.row[right],
        matches.value[left] ^ matches.value[right],
        pack_range(matches.first[right], lasts[~sources_agree]),
        pack_range(
            matches.start[right], np.minimum(matches.end[left], matches.end[right])
        ),
    ]
    sourced_claims, unsourced_claims = (
        merge_claims(claims, similarity.min_words)
        for claims in (sourced_claims, unsourced_claims)
    )
    return sourced_claims, unsourced_claims[:3], np.stack(joint_windows)


def merge_claims(claims: np.ndarray, max_gap: int) -> np.ndarray:
    """Merge a row's sorted claims within ``max_gap`` whose source spans overlap or touch."""
    rows, _, _, orders, digests, _, _ = claims
    sorted_claims = claims[:, np.lexsort((digests, orders, rows))].tolist()
    merged, prev_key = [], None
    for row, first, last, order, digest, start, end in zip(*sorted_claims, strict=True):
        if prev_key == (row, order, digest):
            _, prev_first, prev_last, _, _, prev_start, prev_end = merged[-1]
            if start <= prev_end and prev_start <= end and first <= prev_last + max_gap:
                first, last = prev_first, max(last, prev_last)
                start = min(start, prev_start)
                end = max(end, prev_end)
                merged.pop()
        prev_key = row, order, digest
        merged.append((row, first, last, order, digest, start, end))
    return np.array(merged, np.int64).reshape(-1, len(claims)).T


class ShingledTexts:
    """Concatenated texts with a hash for every shingle and stretch.

    Comparisons are vectorized over many pairs, since one pair is too small to amortize the overhead.
    """

    def __init__(self, texts: Sequence[str], similarity: PassageSimilarity):
        self.words = TokenizedTexts(texts)
        self.similarity = similarity
        self.sequence = rolling_hash = RollingHash(self.words.hashes)
        self.shingles = rolling_hash.runs(similarity.shingle_words)
        self.stretches = rolling_hash.runs(similarity.min_words)
        self.kept = np.arange(len(self.words))

    def stretches_of(self, text_ids: np.ndarray) -> np.ndarray:
        """Return the range of stretch indices for each text."""
        bounds = self.words.bounds
        return np.stack(
            [bounds[text_ids], bounds[text_ids + 1] - self.similarity.min_words + 1]
        )

    def spans(self, firsts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Convert word ranges to (text index, start, end) character spans."""
        words = self.words
        return (
            words.text_of[firsts],
            words.start_in_text(firsts),
            words.end_in_text(ends - 1),
        )

    def alike_passages(
        self,
        query_ranges: np.ndarray,
        source_ranges: np.ndarray,
        min_shared: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Find the stretches in each query range that are similar to one in its source range.

        Returns the pair index, first word and end of each passage, in order, with unshared leading
        and trailing words trimmed.
        """
        min_shared = np.broadcast_to(min_shared, query_ranges.shape[1])
        sizes = (
            query_ranges[1]
            - query_ranges[0]
            + source_ranges[1]
            - source_ranges[0]
            + 2 * self.similarity.min_words
        )
        passages = [np.empty((3, 0), np.int64)]
        for batch in iter_batch_slices(sizes, SHINGLE_BATCH_SIZE):
            pairs, *ranges = self._alike(
                query_ranges[:, batch], source_ranges[:, batch], min_shared[batch]
            )
            passages.append(np.stack([batch.start + pairs, *ranges]))
        return np.concatenate(passages, axis=1)

    def _alike(
        self,
        query_ranges: np.ndarray,
        source_ranges: np.ndarray,
        min_shared: np.ndarray,
    ) -> np.ndarray:
        pairs, positions = self._shingles_of(query_ranges)
        source_pairs, source_positions = self._shingles_of(source_ranges)
        match_idx = _find_first_match(
            pairs,
            self.shingles[positions],
            source_pairs,
            self.shingles[source_positions],
        )
        candidates, first_shared, last_shared = self._possible(
            pairs, positions, match_idx >= 0, min_shared
        )
        if not len(candidates):
            return np.empty((3, 0), np.int64)
        pairs = pairs[candidates]
        firsts = positions[candidates]

        # Align stretches with no exact match on their first shared shingle, then on their last.
        stretch_pairs, source_stretches = expand_ranges(*source_ranges)
        is_similar = (
            _find_first_match(
                pairs,
                self.stretches[firsts],
                stretch_pairs,
                self.stretches[source_stretches],
            )
            >= 0
        )
        shingle_sets = sliding_window_view(self.shingles, self.similarity.shingles)
        prev_aligned = -1
        for anchors in (first_shared, last_shared):
            aligned = firsts + source_positions[match_idx[anchors]] - positions[anchors]
            aligned = np.clip(
                aligned, source_ranges[0, pairs], source_ranges[1, pairs] - 1
            )
            pending = np.flatnonzero(~is_similar & (aligned != prev_aligned))
            prev_aligned = aligned
            for offset in range(0, len(pending), STRETCH_BATCH_SIZE):
                batch = pending[offset : offset + STRETCH_BATCH_SIZE]
                jaccard = _jaccard(
                    shingle_sets[firsts[batch]], shingle_sets[aligned[batch]]
                )
                is_similar[batch] = jaccard >= self.similarity.threshold
        return self._passages(
            pairs[is_similar],
            positions[first_shared[is_similar]],
            positions[last_shared[is_similar]],
        )

    def _shingles_of(self, stretch_ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and position of every shingle in the given stretch ranges."""
        lows, highs = stretch_ranges
        return expand_ranges(
            lows, np.where(highs > lows, highs + self.similarity.shingles - 1, lows)
        )

    def _possible(
        self,
        pairs: np.ndarray,
        positions: np.ndarray,
        is_shared: np.ndarray,
        min_shared: np.ndarray,
    ) -> np.ndarray:
        """Find stretches that share enough shingles to be in a passage not yet fully removed.

        Returns indices into ``positions`` for each stretch and its first and last shared shingles.
        """
        width = self.similarity.shingles
        shared_idx = np.flatnonzero(is_shared)
        prefix_sum = np.append(0, np.cumsum(is_shared))
        counts = prefix_sum[width:] - prefix_sum[:-width]
        idx = np.flatnonzero(counts >= self.similarity.threshold * width)
        idx = idx[
            (pairs[idx] == pairs[idx + width - 1])
            & (counts[idx] >= min_shared[pairs[idx]])
        ]
        first_shared = shared_idx[prefix_sum[idx]]
        last_shared = shared_idx[prefix_sum[idx + width] - 1]

        passage_pairs, firsts, ends = self._passages(
            pairs[idx], positions[first_shared], positions[last_shared]
        )
        boundaries = pack_range(passage_pairs, np.stack([firsts, ends])).T.ravel()
        in_passage = (
            np.searchsorted(
                boundaries, pack_range(pairs[idx], positions[first_shared]), "right"
            )
            % 2
            == 1
        )
        return np.stack([idx, first_shared, last_shared])[:, in_passage]

    def _passages(
        self, pairs: np.ndarray, first_shingles: np.ndarray, last_shingles: np.ndarray
    ) -> np.ndarray:
        """Merge each pair's shingle ranges into passages, dropping short or fully removed ones."""
        ends = last_shingles + self.similarity.shingle_words
        firsts, ends = merge_ranges(
            pack_range(pairs, first_shingles), pack_range(pairs, ends)
        )
        (pairs, firsts), (_, ends) = unpack_ranges(firsts), unpack_ranges(ends)
        meets_min_length = ends - firsts >= self.similarity.min_words
        return np.stack([pairs, firsts, ends])[
            :, meets_min_length & self._has_kept(firsts, ends)
        ]

    def _has_kept(self, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.kept, firsts) < np.searchsorted(self.kept, ends)


def verify_claims(
    texts: Sequence[str],
    excerpts: Sequence[str],
    sourced_claims: np.ndarray,
    unsourced_claims: np.ndarray,
    similarity: PassageSimilarity,
) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Return verified spans with their excerpt index, and unresolved stretches with their hash.

    Each claim is a text index with a first and last stretch. Each sourced claim has one excerpt.
    """
    shingled = ShingledTexts([*texts, *excerpts], similarity)

    def to_stretch_ranges(
        rows: np.ndarray, firsts: np.ndarray, lasts: np.ndarray
    ) -> np.ndarray:
        return shingled.words.bounds[rows] + np.stack([firsts, lasts + 1])

    source_ranges = shingled.stretches_of(len(texts) + np.arange(len(excerpts)))
    pairs, firsts, ends = shingled.alike_passages(
        to_stretch_ranges(*sourced_claims), source_ranges
    )
    verified_spans = *shingled.spans(firsts, ends), pairs

    is_unresolved = np.zeros(len(shingled.words), bool)
    is_unresolved[expand_ranges(*to_stretch_ranges(*unsourced_claims))[1]] = True
    is_unresolved[expand_ranges(firsts, ends - similarity.min_words + 1)[1]] = False
    firsts = np.flatnonzero(is_unresolved)
    hashes = shingled.stretches[firsts].view(np.int64)
    return verified_spans, (
        *shingled.spans(firsts, firsts + similarity.min_words),
        hashes,
    )


class CandidateTiles(ShingledTexts):
    """Groups (tiles) of excerpts that share MinHashes, each sorted in document order.

    For each excerpt, ``tiles`` is the index of the first excerpt in its tile, and ``num_earlier``
    is the number of excerpts from that index on that belong to earlier documents. Shared shingle
    counts prune comparisons that cannot remove any more words, with no false negatives.
    """

    def __init__(
        self,
        excerpts: Sequence[str],
        tiles: np.ndarray,
        num_earlier: np.ndarray,
        similarity: PassageSimilarity,
    ):
        super().__init__(excerpts, similarity)
        self.tiles, self.earlier = tiles, num_earlier
        self.owners, self.places = self._shingles_of(
            self.stretches_of(np.arange(len(excerpts)))
        )
        shingle_keys = tiles[self.owners], self.shingles[self.places]
        first_occurrences = _find_first_match(*shingle_keys, *shingle_keys)
        self.first_holders = self.owners[first_occurrences]

        excerpt_shingles = np.sort(pack_range(self.owners, first_occurrences))
        duplicate_counts = np.bincount(
            excerpt_shingles[1:][np.diff(excerpt_shingles) == 0] >> 32,
            minlength=len(excerpts),
        )
        self.least_distinct = similarity.shingles - duplicate_counts

    def repeats(
        self, is_unresolved: np.ndarray, removed_spans: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (excerpt, start, end, source excerpt) for duplicates in unresolved excerpts.

        Each passage includes at least one word not covered by earlier results or by
        ``removed_spans``, which holds (excerpt, start, end).
        """
        words, rows = self.words, removed_spans[0]
        lows = words.text_starts[rows]
        highs = words.text_starts[rows + 1]
        is_kept = is_unresolved[words.text_of]
        _, removed_words = expand_ranges(
            *np.searchsorted(
                words.starts, np.clip(lows + removed_spans[1:], lows, highs)
            )
        )
        is_kept[removed_words] = False
        self.kept, duplicates = np.flatnonzero(is_kept), []

        for rows, sources in self._pairs():
            min_shared = self._least_shared(rows, self.least_distinct[sources])
            range_pairs = self.stretches_of(rows), self.stretches_of(sources)
            for pair, first, end in self.alike_passages(
                *range_pairs, min_shared
            ).T.tolist():
                if is_kept[first:end].any():
                    is_kept[first:end] = False
                    duplicates.append((first, end, sources[pair]))
            self.kept = self.kept[is_kept[self.kept]]
        firsts, ends, sources = np.array(duplicates, np.int64).reshape(-1, 3).T
        return *self.spans(firsts, ends), sources

    def _pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (excerpt, earlier source) pairs while words can still be removed.

        The most likely sources come first: those with the first occurrence of one of the excerpt's
        shingles. Sources with identical words are deduplicated, keeping the earliest.
        """
        all_rows = np.arange(len(self.tiles))
        stops = self.tiles + self.earlier
        tile_min_distinct = self.least_distinct.copy()
        np.minimum.at(tile_min_distinct, self.tiles, self.least_distinct)
        is_seen = self.first_holders < stops[self.owners]
        min_shared = self._least_shared(all_rows, tile_min_distinct[self.tiles])
        idx, first_shared, last_shared = self._possible(
            self.owners, self.places, is_seen, min_shared
        )
        candidates = self._passages(
            self.owners[idx], self.places[first_shared], self.places[last_shared]
        )
        if not candidates.size:
            return

        is_priority = is_seen & np.isin(all_rows, candidates[0])[self.owners]
        priority_pairs = np.unique(
            pack_range(self.owners[is_priority], self.first_holders[is_priority])
        )
        yield unpack_ranges(priority_pairs)

        dedup_keys = self.tiles, self.sequence.of(
            self.words.bounds[:-1], self.words.bounds[1:]
        )
        is_first_seen = _find_first_match(*dedup_keys, *dedup_keys) == all_rows
        offset, batch_size = 0, 4
        while True:
            candidates = candidates[
                :,
                self._has_kept(*candidates[1:])
                & (self.earlier[candidates[0]] > offset),
            ]
            if not len(rows := np.unique(candidates[0])):
                return
            starts = self.tiles[rows] + offset
            row_idx, sources = expand_ranges(
                starts, np.minimum(starts + batch_size, stops[rows])
            )
            pairs = pack_range(rows[row_idx], sources)[is_first_seen[sources]]
            yield unpack_ranges(np.setdiff1d(pairs, priority_pairs, assume_unique=True))
            offset = offset + batch_size
            batch_size = min(4 * batch_size, CANDIDATE_BATCH_SIZE)

    def _least_shared(self, rows: np.ndarray, min_distinct: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap a stretch in each row needs to meet the threshold.

        ``min_distinct`` is a lower bound on the other stretch's distinct shingle count.
        """
        threshold = self.similarity.threshold
        return (
            threshold * (self.least_distinct[rows] + min_distinct) / (1 + threshold)
            - 1e-9
        )


def _find_first_match(
    groups: np.ndarray,
    hashes: np.ndarray,
    lookup_groups: np.ndarray,
    lookup_hashes: np.ndarray,
) -> np.ndarray:
    """Return each hash's first index in ``lookup_hashes`` with the same group, or -1 if absent."""

    def build_keys(groups: np.ndarray, hashes: np.ndarray) -> pa.Array:
        return pa.array(hashes + groups.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64))

    indices = pc.index_in(
        build_keys(groups, hashes), build_keys(lookup_groups, lookup_hashes)
    )
    return indices.fill_null(-1).to_numpy().astype(np.int64)


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_size = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
