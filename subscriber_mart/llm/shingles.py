"""Spark expressions for line-level MinHash bands, parity sketches and exact Jaccard similarity.

Shingles are sliced from UTF-16, which allows constant-time indexing. A character outside the Basic
Multilingual Plane, such as an emoji, therefore counts as two characters.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTER_BYTES = 2
HASH_RANGE = 2**31
BUCKET_COLS = ("first_bucket", "second_bucket")
SKETCH_WORDS = 16
SKETCH_COLS = ("shingles", *(f"bits_{index}" for index in range(SKETCH_WORDS)))

# For long lines, only the lowest shingle hashes are MinHash candidates: about this many per bin.
SHINGLES_PER_BIN = 4
# A line is repetitive if at least two of three probe substrings of this size occur earlier in it.
PROBE_BYTES = 8


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold, shingle size and MinHash LSH parameters for near-duplicate lines."""

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    rows: int = 4

    def recall(self, similarity: float) -> float:
        """Estimate the probability that two lines with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def compute_band_keys(lines: DataFrame, config: LineSimilarity) -> DataFrame:
    """Compute the band keys (`BUCKET_COLS`) of ``line``, one row per ``node`` and signature section.

    Uses one-permutation hashing: each shingle maps to one signature bin, and each bin keeps its
    minimum hash. High hashes in a long line are almost never the minimum, so they are pruned before
    aggregation. An empty bin is filled with its section's minimum under a bin-specific hash.
    ``copies`` holds the node's occurrence count in one of its rows and 0 in the others.
    """
    width = config.shingle_chars
    band_rows = config.rows
    num_sections = math.ceil(config.bands / len(BUCKET_COLS))
    num_bins = len(BUCKET_COLS) * band_rows
    characters, offset, shingle, value = map(
        F.col, ("characters", "offset", "shingle", "value")
    )
    cutoff = _hash_cutoff(
        F.col("line"), characters, num_sections * num_bins * SHINGLES_PER_BIN
    )
    candidates = (
        lines.withColumn("characters", _encode_utf16("line"))
        .select("node", characters, cutoff.alias("ceiling"))
        .withColumn("offset", F.explode(_shingle_offsets(characters, width)))
        .withColumn("shingle", _hash_shingle(characters, offset, width))
        .withColumn("value", F.shiftrightunsigned(shingle, 33))
        # Filter with explode to avoid predicate pushdown, which would hash every candidate twice.
        .selectExpr("*", "explode(if(value <= ceiling OR offset = 1, array(0), NULL))")
        .withColumn("section", shingle.bitwiseAND(HASH_RANGE - 1) % num_sections)
        .withColumn("bin", value % num_bins)
    )

    # Use only bitwise operations, since overflow-checked arithmetic is several times slower.
    def min_hash(bin_index: int) -> Column:
        shift = bin_index * 64 // num_bins
        rotated = F.shiftleft(shingle, shift).bitwiseOR(
            F.shiftrightunsigned(shingle, 64 - shift)
        )
        bin_hash = value.bitwiseOR(-HASH_RANGE)
        fallback_hash = F.shiftrightunsigned(rotated, 33)
        return F.min(
            F.call_function("if", F.col("bin") == bin_index, bin_hash, fallback_hash)
        )

    keys = (
        F.xxhash64(*map(min_hash, range(start, start + band_rows)))
        for start in range(0, num_bins, band_rows)
    )
    signatures = candidates.groupBy("node", "section").agg(
        F.count_if(offset == 1), *keys
    )
    return signatures.drop("section").toDF("node", "copies", *BUCKET_COLS)


def compute_parity_sketches(lines: DataFrame, width: int) -> DataFrame:
    """Compute each ``node``'s distinct shingle count and parity bits (`SKETCH_COLS`)."""
    shingles = lines.select("node", _shingles("line", width).alias("shingles")).select(
        "node", F.explode_outer(F.array_distinct("shingles")).alias("shingle")
    )
    word_index = F.shiftrightunsigned("shingle", 6) % SKETCH_WORDS
    sketch_words = shingles.groupBy("node", word_index.alias("word")).agg(
        F.count("*").alias("size"),
        F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
    )
    columns = (
        F.expr(f"bit_xor(if(word = {index}, bits, 0))") for index in range(SKETCH_WORDS)
    )
    return (
        sketch_words.groupBy("node")
        .agg(F.sum("size"), *columns)
        .toDF("node", *SKETCH_COLS)
    )


def may_meet_threshold(threshold: float, left: str, right: str) -> Column:
    """Return a predicate that is false if the sketches prove similarity is below ``threshold``.

    ``left`` and ``right`` are table aliases. Each differing sketch bit implies at least one shingle
    that appears in only one of the two lines.
    """
    (left_size, right_size), *word_pairs = (
        (F.col(f"{left}.{n}"), F.col(f"{right}.{n}")) for n in SKETCH_COLS
    )
    hamming_distance = sum(
        F.bit_count(a.bitwiseXOR(b)).cast("double") for a, b in word_pairs
    )
    max_difference = (left_size + right_size) * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )
    return (F.abs(left_size - right_size) <= max_difference) & (
        hamming_distance <= max_difference
    )


def with_jaccard(pairs: DataFrame, width: int) -> DataFrame:
    """Replace the ``line_a`` and ``line_b`` columns with their ``jaccard`` similarity."""
    is_a_longer = F.octet_length("line_a") > F.octet_length("line_b")
    longer = F.when(is_a_longer, F.col("line_a")).otherwise(F.col("line_b"))
    shorter = F.when(is_a_longer, F.col("line_b")).otherwise(F.col("line_a"))
    # array_union preserves order, so the sentinel's position gives the longer line's distinct count.
    with_sentinel = F.concat(_shingles(longer, width), F.array(F.lit(0).cast("long")))
    union_size = F.size("both") - 1
    intersection_size = F.array_position("both", 0) - 1 + F.size("second") - union_size
    return (
        pairs.withColumn("second", F.array_distinct(_shingles(shorter, width)))
        .withColumn("both", F.array_union(with_sentinel, "second"))
        .withColumn("jaccard", intersection_size / union_size)
        .drop("line_a", "line_b", "second", "both")
    )


def _hash_cutoff(line: Column, characters: Column, target_count: int) -> Column:
    """Return a hash cutoff that keeps about ``target_count`` shingles, or all for a repetitive line."""
    char_count = F.length(characters) / CHARACTER_BYTES
    line_bytes = line.cast("binary")

    def probe_occurs_earlier(relative_offset: float) -> Column:
        start = (F.octet_length(line) * relative_offset).cast("int")
        prefix = F.substring(line_bytes, 1, start + PROBE_BYTES - 1)
        return F.contains(prefix, F.substring(line_bytes, start + 1, PROBE_BYTES))

    early, middle, late = map(probe_occurs_earlier, (0.35, 0.6, 0.85))
    is_repetitive = F.when(early, middle | late).otherwise(middle & late)
    sample_rate = F.when((char_count <= target_count) | is_repetitive, 1).otherwise(
        target_count / char_count
    )
    return F.floor(sample_rate * HASH_RANGE)


def _shingles(line: Column | str, width: int) -> Column:
    """Return an array of the line's shingle hashes.

    The outer transform binds the encoded line once, so it is not copied for every shingle.
    """

    def hash_shingles(characters: Column) -> Column:
        return F.transform(
            _shingle_offsets(characters, width),
            lambda offset: _hash_shingle(characters, offset, width),
        )

    return F.transform(F.array(_encode_utf16(line)), hash_shingles)[0]


def _encode_utf16(line: Column | str) -> Column:
    return F.encode(line, "UTF-16LE")


def _shingle_offsets(characters: Column, width: int) -> Column:
    last_offset = F.greatest(
        F.length(characters) - width * CHARACTER_BYTES + 1, F.lit(1)
    )
    return F.sequence(F.lit(1), last_offset, F.lit(CHARACTER_BYTES))


def _hash_shingle(characters: Column, offset: Column, width: int) -> Column:
    return F.xxhash64(F.substring(characters, offset, width * CHARACTER_BYTES))
