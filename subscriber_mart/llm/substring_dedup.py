"""Substring deduplication: remove passages that are near-duplicates of an earlier document's.

Following Peng, Wang and Deng (2023), a Cartesian tree over a text's shingle hashes groups its word
sequences into a few compact windows, each with one min-hash. Windows are joined on the min-hash, an
interval join finds the sequences that collide under enough hash functions, and these candidates are
verified by exact Jaccard similarity.

Each window is first joined to the earliest window with its min-hash, so a passage in a million
documents produces a million rows, each compared with the retained copy. A common phrase may first
occur in an unrelated text, so overlapping windows with different sources are joined again on both
min-hashes. Exact duplicates that are still unresolved are then matched by their full hashes.

The first occurrence may be only loosely similar while a later one is a near-duplicate. Any excerpt
with words remaining after these steps is therefore compared with every distinct earlier excerpt
that shares its min-hashes, in tiles of bounded size.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.llm.arrays import expand_ranges
from subscriber_mart.llm.frames import (
    DOC_KEY_COLS,
    NULLS_LAST_SENTINEL,
    document_key,
    materialize_lookup,
    alias_columns,
    store,
    join_lookup,
)
from subscriber_mart.llm.passages import (
    CandidateTiles,
    WindowMatches,
    PassageSimilarity,
    compact_windows,
    join_intervals,
    merge_claims,
    pack_range,
    iter_batch_slices,
    unpack_ranges,
    verify_claims,
)
from subscriber_mart.llm.spans import EMPTY_SPANS_SQL, merge_spans, replace_spans
from subscriber_mart.llm.tiles import (
    TILE_KEY_COLS,
    compare_tile_batches,
    group_start_indices,
)
from subscriber_mart.llm.words import CHUNK_CHARS, TokenizedTexts, chunk_texts

MAX_BATCH_ROWS = 10_000
BLOCK_ROWS = 2_048
SOURCE = ["source_order", "source_digest"]
EXCERPT_COLS = [*SOURCE, "source_start", "source_end"]

_DOC_KEY_SCHEMA = "doc_order long, doc_digest long"
_WINDOWS_SCHEMA = (
    f"value long, {_DOC_KEY_SCHEMA}, stretches long, characters long, salt long"
)
_CLAIM_COLS = ["first", "last", *EXCERPT_COLS]
_JOINT_WINDOW_COLS = ["value", "stretches", "characters"]
_SWEEP_SCHEMA = ", ".join(
    f"{name} long" for name in (*DOC_KEY_COLS, *_CLAIM_COLS, *_JOINT_WINDOW_COLS)
)
_PASSAGES_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, start int, end int, source_order long, source_digest long"
)
_VERIFICATION_SCHEMA = f"{_PASSAGES_SCHEMA}, stretch long"
_OVERLAPS_SCHEMA = f"cell long, {_DOC_KEY_SCHEMA}, characters long, is_open boolean"
_SPANS_SCHEMA = "array<struct<start int, end int>>"
_EXCERPTS_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, cell long, start int, excerpt string, removed {_SPANS_SCHEMA}"
)


def drop_duplicate_passages(
    docs: DataFrame,
    similarity: PassageSimilarity = PassageSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in an earlier document.

    Documents are ordered by id, nulls last. Case, punctuation and whitespace are ignored. No word
    sequence of that length remains intact in two documents. Near-duplicate detection is
    probabilistic: with the default settings, an isolated sequence exactly at the threshold collides
    on enough hashes 97% of the time. Duplicates within a document are kept, and rows with the same
    id and text count as one document. Excerpts that share min-hashes are compared in blocks of
    about ``block_rows`` rows; the block size does not affect the output text.

    Adds ``removed_spans`` (the code point ranges removed), ``source_ids`` (the documents where they
    first occurred) and ``is_source`` (true for those documents). Existing columns with these names
    are overwritten; other columns are preserved. No rows are dropped: null, empty and short texts
    are unchanged, and a text may become empty. Empty input returns an empty DataFrame.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(*alias_columns(key), F.col(text_col).alias("text"))
    matches = store(_collect_matches(_find_shared_windows(texts, similarity)))
    passages = store(
        _find_verified_passages(
            _generate_claims(matches, similarity), texts, similarity
        )
    )
    candidates = _find_candidate_excerpts(matches, passages, texts, similarity)
    changes = _aggregate_doc_changes(
        passages.union(_find_remaining_passages(candidates, similarity, block_rows))
    )

    def build_output_columns(change: Column) -> dict[str, Column]:
        text = F.col(text_col)
        deduped_text = F.when(
            F.size(change.spans) > 0, replace_spans(text, change.spans, "")
        )
        return {
            text_col: deduped_text.otherwise(text),
            "removed_spans": F.coalesce(change.spans, F.expr(EMPTY_SPANS_SQL)),
            "source_ids": F.coalesce(change.sources, F.array().cast("array<long>")),
            "is_source": F.coalesce(change.is_source, F.lit(False)),
        }

    return join_lookup(docs, materialize_lookup(changes), key, build_output_columns)


def _aggregate_doc_changes(passages: DataFrame) -> DataFrame:
    """Return one row per document that has passages removed or is the source of one."""
    sources = passages.select(*SOURCE).distinct().toDF(*DOC_KEY_COLS)
    is_source = F.isnull("start")
    return (
        passages.unionByName(sources, allowMissingColumns=True)
        .groupBy(*DOC_KEY_COLS)
        .agg(
            merge_spans(
                F.collect_set(F.when(~is_source, F.struct("start", "end")))
            ).alias("spans"),
            F.sort_array(
                F.collect_set(F.nullif("source_order", F.lit(NULLS_LAST_SENTINEL)))
            ).alias("sources"),
            F.bool_or(is_source).alias("is_source"),
        )
    )


def _find_shared_windows(texts: DataFrame, similarity: PassageSimilarity) -> DataFrame:
    """Return the small subset of windows whose min-hash occurs more than once."""
    windows = texts.mapInArrow(partial(_extract_windows, similarity), _WINDOWS_SCHEMA)
    salt = F.col("salt")
    weight = F.sum(F.when(salt.isNull(), 1).otherwise(2))
    by_salted_hash = Window.partitionBy(
        F.col("value").bitwiseXOR(F.coalesce(salt, F.lit(0)))
    )
    return store(
        windows.withColumn("salt", weight.over(by_salted_hash))
        .filter("salt > 1")
        .drop("salt")
    )


def _extract_windows(
    similarity: PassageSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window's min-hash, word sequence range and character range.

    A min-hash that repeats within a batch is already known to be shared. One of its windows gets
    salt 0 so that it matches windows from other batches, and the rest are salted to avoid skew.
    """
    for batch in batches:
        parts, row_offset = [], 0
        for chunk in chunk_texts(batch["text"]):
            words = TokenizedTexts(chunk)
            min_hashes, firsts, lasts = compact_windows(words, similarity)
            rows = words.text_of[firsts]
            sequence_ranges = pack_range(
                firsts - words.bounds[rows], lasts - words.bounds[rows]
            )
            ends = words.end_in_text(lasts + similarity.min_words - 1)
            char_ranges = pack_range(words.start_in_text(firsts), ends)
            parts.append(
                np.stack(
                    [
                        min_hashes.view(np.int64),
                        rows + row_offset,
                        sequence_ranges,
                        char_ranges,
                    ]
                )
            )
            row_offset += len(chunk)
        min_hashes, rows, sequence_ranges, char_ranges = np.concatenate(parts, axis=1)

        order = np.argsort(min_hashes)
        is_duplicate = min_hashes[order[1:]] == min_hashes[order[:-1]]
        salts = np.full(len(min_hashes), -1)
        salts[order[:-1][is_duplicate]] = 0
        salts[order[1:][is_duplicate]] = 1 + rows[order[1:][is_duplicate]]
        keys = (batch[name].take(rows) for name in DOC_KEY_COLS)
        columns = [
            min_hashes,
            *keys,
            sequence_ranges,
            char_ranges,
            pa.array(salts, mask=salts < 0),
        ]
        windows = pa.table(
            columns, ["value", *DOC_KEY_COLS, "stretches", "characters", "salt"]
        )
        yield from windows.to_batches(MAX_BATCH_ROWS)


def _generate_claims(matches: DataFrame, similarity: PassageSimilarity) -> DataFrame:
    """Generate claims (candidate duplicates to verify) from agreeing matches and joint windows."""
    sweep_results = store(
        matches.mapInArrow(partial(_sweep_matches, similarity), _SWEEP_SCHEMA)
    )
    joint_windows = sweep_results.filter("value IS NOT NULL").select(
        *DOC_KEY_COLS, *_JOINT_WINDOW_COLS
    )
    joint_claims = store(
        _collect_matches(joint_windows).mapInArrow(
            partial(_matches_to_claims, similarity), _SWEEP_SCHEMA
        )
    )
    return (
        sweep_results.union(joint_claims)
        .filter("value IS NULL")
        .select(*DOC_KEY_COLS, *_CLAIM_COLS)
    )


def _sweep_matches(
    similarity: PassageSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sourced_claims, unsourced_claims, joint_windows = join_intervals(
            _read_matches(batch), similarity
        )
        yield from _build_sweep_batches(batch, _CLAIM_COLS, *sourced_claims)
        yield from _build_sweep_batches(batch, ["first", "last"], *unsourced_claims)
        yield from _build_sweep_batches(batch, _JOINT_WINDOW_COLS, *joint_windows)


def _matches_to_claims(
    similarity: PassageSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = _read_matches(batch)
        claims = merge_claims(
            matches.claims()[:, matches.is_later], similarity.min_words
        )
        yield from _build_sweep_batches(batch, _CLAIM_COLS, *claims)


def _build_sweep_batches(
    batch: pa.RecordBatch,
    col_names: Sequence[str],
    rows: np.ndarray,
    *arrays: np.ndarray,
) -> list[pa.RecordBatch]:
    """Build batches of claims or joint windows, filling unspecified columns with nulls."""
    nulls = dict.fromkeys(
        _CLAIM_COLS + _JOINT_WINDOW_COLS, pa.nulls(len(rows), pa.int64())
    )
    return _build_keyed_batches(
        batch, rows, **nulls | dict(zip(col_names, arrays, strict=True))
    )


def _collect_matches(windows: DataFrame) -> DataFrame:
    """Collect each document's `WindowMatches` fields into one flat array."""

    def unpack_bounds(prefix: str) -> Iterator[Column]:
        for name in (f"{prefix}stretches", f"{prefix}characters"):
            yield from (F.shiftright(name, 32), F.col(name).bitwiseAND(2**32 - 1))

    earliest_window = F.min(F.struct(*DOC_KEY_COLS, "stretches", "characters"))
    sources = store(windows.groupBy("value").agg(earliest_window.alias("source")))
    match = F.array(
        *unpack_bounds(""),
        "value",
        *(f"source.{name}" for name in DOC_KEY_COLS),
        *unpack_bounds("source."),
    )
    # The join spreads a document's windows across partitions, so map-side aggregation would not help.
    return (
        windows.join(sources, "value")
        .repartition(*DOC_KEY_COLS)
        .groupBy(*DOC_KEY_COLS)
        .agg(F.flatten(F.collect_set(match)).alias("matches"))
    )


def _read_matches(batch: pa.RecordBatch) -> WindowMatches:
    num_fields = len(WindowMatches._fields[1:-1])
    rows = _parent_indices(batch["matches"])[::num_fields]
    fields = batch["matches"].flatten().to_numpy().reshape(-1, num_fields).T
    firsts, lasts, _, _, min_hashes, source_orders, source_digests, *_ = fields
    doc_orders, doc_digests = (batch[name].to_numpy()[rows] for name in DOC_KEY_COLS)
    is_later = (source_orders != doc_orders) | (source_digests != doc_digests)
    order = np.lexsort((min_hashes, lasts, pack_range(rows, firsts)))
    return WindowMatches(*(column[order] for column in (rows, *fields, is_later)))


def _find_verified_passages(
    claims: DataFrame, texts: DataFrame, similarity: PassageSimilarity
) -> DataFrame:
    """Verify the claims and return each duplicate passage with its source document."""
    start = F.col("source_start").cast("int")
    end = F.col("source_end").cast("int")
    excerpt = F.substring(F.make_valid_utf8("text"), start + 1, end - start)
    excerpt_keys = materialize_lookup(claims.select(*EXCERPT_COLS).dropna().distinct())
    excerpts = (
        texts.toDF(*SOURCE, "text")
        .join(excerpt_keys, SOURCE)
        .withColumn("excerpt", excerpt)
    )
    excerpts = store(excerpts.select(*EXCERPT_COLS, "excerpt").distinct())

    claim = F.struct("first", "last", *SOURCE, "excerpt")
    enriched_claims = claims.join(excerpts, EXCERPT_COLS).unionByName(
        claims.filter("source_order IS NULL"), True
    )
    claims_by_doc = store(
        enriched_claims.groupBy(*DOC_KEY_COLS).agg(
            F.collect_list(claim).alias("claims")
        )
    )
    claims_with_text = _join_texts(claims_by_doc, texts)
    results = store(
        claims_with_text.mapInArrow(
            partial(_verify_batches, similarity), _VERIFICATION_SCHEMA
        )
    )

    unresolved = results.filter("stretch IS NOT NULL").drop(*SOURCE)
    earliest_sources = store(
        unresolved.groupBy("stretch").agg(
            F.min(F.struct(*DOC_KEY_COLS)).alias("source")
        )
    )
    exact_duplicates = unresolved.join(earliest_sources, "stretch").filter(
        F.struct(*DOC_KEY_COLS) != F.col("source")
    )
    verified = results.filter("stretch IS NULL").drop("stretch")
    return verified.union(
        exact_duplicates.select(*DOC_KEY_COLS, "start", "end", "source.*")
    )


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the texts to ``df``. If its keys can be broadcast, only matching texts are shuffled."""
    keys = materialize_lookup(df.select(*DOC_KEY_COLS))
    return texts.join(keys, [*DOC_KEY_COLS], "semi").join(df, [*DOC_KEY_COLS])


def _verify_batches(
    similarity: PassageSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified duplicate spans with their sources, and unresolved spans with their hashes."""
    for batch in batches:
        excerpt_sizes = _byte_lengths(batch["claims"].flatten().field("excerpt"))
        sizes = _byte_lengths(batch["text"]) + np.bincount(
            _parent_indices(batch["claims"]), excerpt_sizes, len(batch)
        )
        for docs in (batch[chunk] for chunk in iter_batch_slices(sizes, CHUNK_CHARS)):
            claims = docs["claims"].flatten()
            ranges = _flatten_ranges(docs["claims"], "first", "last")
            has_source = np.asarray(claims.field("excerpt").is_valid())
            sourced_claims = claims.filter(has_source)
            texts = _decode_texts(docs["text"]), _decode_texts(
                sourced_claims.field("excerpt")
            )
            claim_ranges = ranges[:, has_source], ranges[:, ~has_source]
            (*verified, claim_indices), (*unresolved, hashes) = verify_claims(
                *texts, *claim_ranges, similarity
            )

            sources = {
                name: sourced_claims.field(name).take(claim_indices) for name in SOURCE
            }
            null_hashes = pa.nulls(len(claim_indices), pa.int64())
            yield from _build_span_batches(
                docs, *verified, **sources, stretch=null_hashes
            )
            null_sources = dict.fromkeys(SOURCE, pa.nulls(len(hashes), pa.int64()))
            yield from _build_span_batches(
                docs, *unresolved, **null_sources, stretch=hashes
            )


def _find_candidate_excerpts(
    matches: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    similarity: PassageSimilarity,
) -> DataFrame:
    """Return the excerpts not resolved by ``passages``, plus earlier excerpts in the same cells.

    The earlier excerpts are reference-only rows (``is_guest``), deduplicated by text to keep the
    earliest. A cell is skipped if its only earlier excerpt is the first occurrence, which has
    already been compared.
    """
    spans = merge_spans(F.collect_set(F.struct("start", "end")))
    removed = store(passages.groupBy(*DOC_KEY_COLS).agg(spans.alias("removed")))
    matches_with_spans = matches.join(removed, [*DOC_KEY_COLS], "left")
    overlaps = store(
        matches_with_spans.mapInArrow(
            partial(_find_overlaps, similarity), _OVERLAPS_SCHEMA
        )
    )

    doc_key = F.struct(*DOC_KEY_COLS)
    is_unresolved = F.col("is_open")
    is_earlier = doc_key < F.col("latest")
    cells = store(
        overlaps.filter(is_unresolved)
        .groupBy("cell")
        .agg(F.max(doc_key).alias("latest"))
    )
    members = store(overlaps.join(cells, "cell").filter(is_unresolved | is_earlier))
    pending_cells = store(
        members.filter(is_earlier).groupBy("cell").count().filter("count > 1")
    )
    overlap_list = F.collect_list(F.struct("cell", "characters", "is_open")).alias(
        "own"
    )
    overlaps_by_doc = (
        members.join(pending_cells, "cell")
        .repartition(*DOC_KEY_COLS)
        .groupBy(*DOC_KEY_COLS)
        .agg(overlap_list)
    )
    overlaps_by_doc = store(overlaps_by_doc.join(removed, [*DOC_KEY_COLS], "left"))
    excerpts = store(
        _join_texts(overlaps_by_doc, texts).mapInArrow(
            _extract_excerpts, _EXCERPTS_SCHEMA
        )
    )

    is_reference = F.isnull("removed")
    references = (
        excerpts.filter(is_reference)
        .groupBy("cell", "excerpt")
        .agg(F.min(doc_key).alias("first"))
    )
    references = references.select("cell", "excerpt", "first.*")
    candidates = excerpts.filter(~is_reference).unionByName(references, True)
    node = F.xxhash64(*DOC_KEY_COLS, "start", "excerpt")
    return store(candidates).withColumns({"node": node, "is_guest": is_reference})


def _find_overlaps(
    similarity: PassageSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pairwise overlaps of shared windows, or each window if one hash collision is enough.

    ``cell`` is a bucket key derived from the min-hashes. An overlap is unresolved (``is_open``) if
    each min-hash occurs in an earlier document and its characters are not all removed yet.
    """
    for batch in batches:
        matches = _read_matches(batch)
        left = right = np.arange(len(matches.row))
        if similarity.agreeing_hashes > 1:
            left, right = matches.overlapping()
        rows, starts = matches.row[left], matches.start[right]
        ends = np.minimum(matches.end[left], matches.end[right])

        removed = _flatten_ranges(batch["removed"], "start", "end")
        removed_starts, removed_ends = pack_range(removed[0], removed[1:])
        removed_until = np.append(0, removed_ends)[
            np.searchsorted(removed_starts, pack_range(rows, starts), "right")
        ]
        is_unresolved = (
            matches.is_later[left]
            & matches.is_later[right]
            & (removed_until < pack_range(rows, ends))
        )

        keys = (batch[name].take(rows) for name in DOC_KEY_COLS)
        columns = [
            matches.value[left] + matches.value[right],
            *keys,
            pack_range(starts, ends),
            is_unresolved,
        ]
        overlaps = pa.table(columns, ["cell", *DOC_KEY_COLS, "characters", "is_open"])
        yield from overlaps.to_batches(MAX_BATCH_ROWS)


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each overlap's text and, if it is unresolved, the removed spans that intersect it.

    Each text is decoded once, whereas ``substring`` would rescan it from the start for every excerpt.
    """
    for batch in batches:
        texts, overlaps, rows = (
            _decode_texts(batch["text"]),
            batch["own"].flatten(),
            _parent_indices(batch["own"]),
        )
        starts, ends = unpack_ranges(overlaps.field("characters").to_numpy())
        is_reference = ~np.asarray(overlaps.field("is_open"))
        spans = batch["removed"].flatten()
        removed = _flatten_ranges(batch["removed"], "start", "end")
        removed_starts, removed_ends = pack_range(removed[0], removed[1:])
        first_indices = np.searchsorted(removed_ends, pack_range(rows, starts), "right")
        stop_indices = np.where(
            is_reference,
            first_indices,
            np.searchsorted(removed_starts, pack_range(rows, ends)),
        )

        for chunk in iter_batch_slices(ends - starts, CHUNK_CHARS):
            excerpt_ranges = np.stack(
                [rows[chunk], starts[chunk], ends[chunk]], axis=1
            ).tolist()
            offsets = np.append(
                0, np.cumsum(stop_indices[chunk] - first_indices[chunk])
            )
            intersecting_spans = spans.take(
                expand_ranges(first_indices[chunk], stop_indices[chunk])[1]
            )
            yield from _build_keyed_batches(
                batch,
                rows[chunk],
                cell=overlaps.field("cell")[chunk],
                start=starts[chunk].astype(np.int32),
                excerpt=[texts[row][start:end] for row, start, end in excerpt_ranges],
                removed=pa.ListArray.from_arrays(
                    offsets, intersecting_spans, mask=pa.array(is_reference[chunk])
                ),
            )


def _find_remaining_passages(
    candidates: DataFrame, similarity: PassageSimilarity, block_rows: int
) -> DataFrame:
    """Find passages of unresolved excerpts that duplicate an earlier excerpt in the same cell."""
    compare = partial(_find_tile_duplicates, similarity)
    duplicates = compare_tile_batches(
        candidates, compare, _PASSAGES_SCHEMA, block_rows, [*DOC_KEY_COLS, "node"]
    )
    earliest_sources = duplicates.groupBy(*DOC_KEY_COLS, "start", "end").agg(
        F.min(F.struct(*SOURCE)).alias("source")
    )
    return store(earliest_sources.select(*DOC_KEY_COLS, "start", "end", "source.*"))


def _find_tile_duplicates(
    similarity: PassageSimilarity, batch: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate passages in a batch of complete tiles."""
    batch = batch.filter(_has_candidate_pair(batch))
    bounds = np.append(np.unique(group_start_indices(batch, TILE_KEY_COLS)), len(batch))
    for chunk in iter_batch_slices(
        np.add.reduceat(_byte_lengths(batch["excerpt"]), bounds[:-1]), CHUNK_CHARS
    ):
        table = batch[bounds[chunk.start] : bounds[chunk.stop]].combine_chunks()
        tile_starts = group_start_indices(table, TILE_KEY_COLS)
        removed = table["removed"].chunk(0)
        earlier_counts = (
            group_start_indices(table, (*TILE_KEY_COLS, *DOC_KEY_COLS)) - tile_starts
        )
        candidates = CandidateTiles(
            _decode_texts(table["excerpt"]), tile_starts, earlier_counts, similarity
        )
        offsets = table["start"].fill_null(0).to_numpy()
        spans = _flatten_ranges(removed, "start", "end")
        spans[1:] -= offsets[spans[0]]
        rows, starts, ends, source_rows = candidates.repeats(
            np.asarray(removed.is_valid()), spans
        )
        sources = {
            name: table[key].take(source_rows)
            for name, key in zip(SOURCE, DOC_KEY_COLS, strict=True)
        }
        yield from _build_span_batches(
            table, rows, offsets[rows] + starts, offsets[rows] + ends, **sources
        )


def _has_candidate_pair(table: pa.Table) -> np.ndarray:
    """Flag unresolved excerpts with earlier documents in their tile, and those documents' excerpts."""
    tile_starts = group_start_indices(table, TILE_KEY_COLS)
    doc_starts = group_start_indices(table, (*TILE_KEY_COLS, *DOC_KEY_COLS))
    needs_comparison = np.asarray(table["removed"].is_valid()) & (
        doc_starts > tile_starts
    )
    last_unresolved = np.zeros(len(table), np.int64)
    np.maximum.at(
        last_unresolved, tile_starts[needs_comparison], doc_starts[needs_comparison]
    )
    return needs_comparison | (doc_starts < last_unresolved[tile_starts])


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = np.asarray(texts.cast(pa.large_binary()))
    return [(text or b"").decode("utf-8", "replace") for text in encoded]


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _flatten_ranges(
    lists: pa.ListArray, start_field: str, end_field: str
) -> np.ndarray:
    """Stack the parent row index, start and end of each list element."""
    elements = lists.flatten()
    return np.stack(
        [
            _parent_indices(lists),
            *(elements.field(name).to_numpy() for name in (start_field, end_field)),
        ]
    )


def _build_keyed_batches(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> list[pa.RecordBatch]:
    """Build size-limited batches with the document keys at ``rows``, followed by ``columns``."""
    keys = {name: batch[name].take(rows) for name in DOC_KEY_COLS}
    return pa.table(keys | columns).to_batches(MAX_BATCH_ROWS)


def _build_span_batches(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **columns,
) -> list[pa.RecordBatch]:
    return _build_keyed_batches(
        batch, rows, start=starts.astype(np.int32), end=ends.astype(np.int32), **columns
    )
