"""Near-duplicate line removal using only built-in Spark operations.

Lines are near-duplicates if the Jaccard similarity of their character shingles meets a threshold.
MinHash LSH generates candidate pairs, exact similarity verifies them, and union-find groups them
into connected components. Identical lines map to one node, keyed by their 64-bit hash, so
boilerplate that appears on every page does not skew the graph.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.frames import (
    DOC_KEY_COLS,
    document_key,
    materialize_lookup,
    alias_columns,
    store,
    join_lookup,
)
from subscriber_mart.llm.shingles import (
    BUCKET_COLS,
    LineSimilarity,
    compute_band_keys,
    may_meet_threshold,
    compute_parity_sketches,
    with_jaccard,
)
from subscriber_mart.llm.union_find import find_roots

BLOCK_LINES = 1_024

# These tables hold hashes and distinct lines, which do not benefit from dictionary encoding.
# Spark's first-level hash map is sized for the two aggregations over all lines, and disabled for
# the small ones to save memory.
NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
HIGH_CARDINALITY_CONF = NO_DICTIONARY_CONF | {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"
}
LOW_CARDINALITY_CONF = NO_DICTIONARY_CONF | {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}

_materialize = partial(store, tuning=LOW_CARDINALITY_CONF)
_materialize_lookup = partial(materialize_lookup, tuning=LOW_CARDINALITY_CONF)


def drop_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines across ``docs``, keeping each component's first line by id, then position.

    Texts are split on line feeds. ``removed_lines`` lists the zero-based positions removed from
    each text and overwrites any column of that name; other columns are preserved. No rows are
    dropped: null text stays null and a text may become empty. Blank lines are always kept. Lines
    shorter than a shingle only match exact duplicates. Null ids sort last, and rows with the same
    id and text count as one document, so they keep the same lines. Lines are compared in full
    regardless of length. Empty input produces empty output.
    """
    doc_key = document_key(id_col, text_col)
    split_lines = F.split(text_col, "\n")
    lines = (
        docs.select(*alias_columns(doc_key), split_lines.alias("lines"))
        .select(*DOC_KEY_COLS, F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("node", F.xxhash64("line"))
    )
    is_non_blank = (F.ascii("line") > 32) | F.col("line").rlike(r"\S")
    signatures = store(
        compute_band_keys(lines.filter(is_non_blank), similarity), HIGH_CARDINALITY_CONF
    )
    exact_duplicates = _materialize(
        signatures.filter("copies > 1").select("node", "copies")
    )
    members = _materialize(_find_candidate_buckets(signatures, exact_duplicates))

    occurrences = _materialize(
        _find_candidate_occurrences(lines, members, exact_duplicates)
    )
    texts = _materialize(occurrences.select("node", "line").dropna().distinct())
    removed = _find_duplicate_positions(
        occurrences, find_roots(_find_similar_lines(members, texts, similarity))
    )

    def build_columns(match: Column) -> dict[str, Column]:
        deduped_text = F.array_join(
            _remove_positions(split_lines, match["positions"]), "\n"
        )
        return {
            text_col: F.when(match.isNull(), F.col(text_col)).otherwise(deduped_text),
            "removed_lines": F.coalesce(
                match["positions"], F.array().cast("array<int>")
            ),
        }

    return join_lookup(docs, _materialize_lookup(removed), doc_key, build_columns)


def _find_candidate_buckets(
    signatures: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return the members of each multi-line bucket with its most frequent line as ``leader``."""
    bands = (
        signatures.select("node", F.col(name).alias("bucket")) for name in BUCKET_COLS
    )
    banded = reduce(DataFrame.union, bands)
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = _materialize(
        banded.join(
            materialize_lookup(shared_buckets, HIGH_CARDINALITY_CONF),
            "bucket",
            "left_semi",
        )
    )
    rank = F.shiftleft(F.coalesce("copies", F.lit(1)), 20) + F.col("node").bitwiseAND(
        2**20 - 1
    )
    buckets = (
        members.join(_materialize_lookup(exact_duplicates), "node", "left")
        .groupBy("bucket")
        .agg(F.max_by("node", rank).alias("leader"), F.count("*").alias("crowd"))
    )
    return members.join(_materialize_lookup(buckets), "bucket")


def _find_candidate_occurrences(
    lines: DataFrame, members: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return every occurrence (``place``) of lines that have exact duplicates or share a bucket.

    The text is included only for lines that share a bucket.
    """
    candidates = (
        members.unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy("node")
        .agg((F.count("bucket") > 0).alias("needs_text"))
    )
    return lines.join(_materialize_lookup(candidates), "node").select(
        "node",
        F.struct(*DOC_KEY_COLS, "position").alias("place"),
        F.when(F.col("needs_text"), F.col("line")).alias("line"),
    )


def _find_similar_lines(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return verified edges ``(a, b)`` that connect all similar lines sharing a band.

    Each line is first compared with its bucket's leader, which connects a large cluster of variants
    with one edge each. Lines that do not match the leader are then compared with the rest of the
    bucket, so no connection is missed.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("a", "b").filter("a != b").distinct()
        text_pairs = pairs.join(texts.toDF("a", "line_a"), "a").join(
            texts.toDF("b", "line_b"), "b"
        )
        scored = _materialize(with_jaccard(text_pairs, similarity.shingle_chars))
        return scored.filter(F.col("jaccard") >= similarity.threshold).select("a", "b")

    leader_edges = verify_pairs(members.select("node", "leader"))
    unresolved = _materialize(
        _find_unresolved_buckets(members, leader_edges.toDF("node", "leader"))
    )
    node_buckets = unresolved.groupBy("node").agg(
        F.collect_set("bucket").alias("buckets")
    )
    sketches = compute_parity_sketches(
        texts.join(node_buckets, "node", "left_semi"), similarity.shingle_chars
    )
    with_sketches = unresolved.join(
        _materialize(sketches.join(node_buckets, "node")), "node"
    )
    return leader_edges.union(
        verify_pairs(_generate_candidate_pairs(with_sketches, similarity.threshold))
    )


def _find_unresolved_buckets(members: DataFrame, leader_edges: DataFrame) -> DataFrame:
    """Return the non-leader members of buckets that need further comparisons.

    A bucket is unresolved if a line does not match the leader (``is_stray``) and there are other
    lines to compare it with. ``camp`` is a line's cluster id: of the leaders it is linked to,
    including itself, the one with the most matches. Lines in the same cluster are already connected.
    """
    match_counts = _materialize(leader_edges.groupBy("leader").count())
    candidate_leaders = leader_edges.union(
        match_counts.select("leader", "leader")
    ).join(match_counts, "leader")
    clusters = candidate_leaders.groupBy("node").agg(
        F.max(F.struct("count", "leader")).leader.alias("camp")
    )

    non_leaders = members.filter("crowd > 2 AND node != leader")
    matched = _materialize_lookup(leader_edges.withColumn("is_stray", F.lit(False)))
    non_leaders = non_leaders.join(matched, ["node", "leader"], "left")
    unresolved = non_leaders.filter("is_stray IS NULL").select("bucket").distinct()
    return (
        non_leaders.join(unresolved, "bucket")
        .join(clusters, "node", "left")
        .withColumns(
            {"camp": F.coalesce("camp", "node"), "is_stray": F.isnull("is_stray")}
        )
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each unmatched line with lines from other clusters in its bucket, pruning by sketch.

    Large buckets are split into blocks, and unmatched lines are replicated to every block to spread
    the work across tasks. A pair that shares several buckets is emitted by only one of them.
    """
    num_blocks = F.ceil(F.col("crowd") / BLOCK_LINES)
    salted_members = members.withColumn("block", F.pmod("node", num_blocks))
    block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    unmatched = members.filter("is_stray").withColumn("block", block_ids)
    return (
        unmatched.alias("stray")
        .join(salted_members.alias("host"), ["bucket", "block"])
        .filter(
            "stray.camp != host.camp AND (stray.node < host.node OR NOT host.is_stray)"
        )
        .filter(may_meet_threshold(threshold, "stray", "host"))
        .filter("bucket = array_min(array_intersect(stray.buckets, host.buckets))")
        .select(
            F.least("stray.node", "host.node"), F.greatest("stray.node", "host.node")
        )
    )


def _find_duplicate_positions(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``positions`` to remove per affected document: all but each component's first."""
    first_occurrences = (
        occurrences.join(_materialize_lookup(roots), "node", "left")
        .groupBy(F.coalesce("root", "node"))
        .agg(F.min("place").alias("place"))
    )
    retained = first_occurrences.select("place.*").withColumnRenamed("position", "kept")
    duplicate_positions = F.array_except(
        F.collect_set("position"), F.collect_set("kept")
    )
    return (
        occurrences.select("place.*")
        .unionByName(retained, allowMissingColumns=True)
        .groupBy(*DOC_KEY_COLS)
        .agg(F.sort_array(duplicate_positions).alias("positions"))
        .filter("size(positions) > 0")
    )


def _remove_positions(items: Column, positions: Column) -> Column:
    """Drop the elements at ``positions``. The outer transform evaluates ``items`` only once."""

    def select_remaining(all_items: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_items) - 1), positions
        )
        return F.transform(
            retained_positions, lambda position: F.get(all_items, position)
        )

    return F.transform(F.array(items), select_remaining)[0]
