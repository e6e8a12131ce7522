"""Queries that run each corpus operator on a full table with its production settings.

The corpus directory stores these tables as ``<table>.parquet``. Extra columns are allowed.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality and toxic (each 0 or 1), for a subset of the documents
- ``benchmark``: item_id, text
- ``embeddings``: vec_id, embedding
- ``pages``: page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm import mixing
from subscriber_mart.llm.decontamination import with_benchmark_matches
from subscriber_mart.llm.embedding_dedup import find_near_duplicate_vectors
from subscriber_mart.llm.frames import alias_columns, store
from subscriber_mart.llm.html_extraction import with_main_text
from subscriber_mart.llm.line_dedup import drop_duplicate_lines
from subscriber_mart.llm.pii import PATTERN_KINDS, with_pii_spans
from subscriber_mart.llm.sharding import assign_shards
from subscriber_mart.llm.simhash import find_near_duplicate_groups
from subscriber_mart.llm.substring_dedup import drop_duplicate_passages
from subscriber_mart.llm.toxicity import ClassifierChain, fit_chain, with_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8
REJECTED_CATEGORIES = ("toxic",)


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def stored_size_bytes(text: Column) -> Column:
    """Return the size of a text in a shard, in bytes, including a one-byte separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_metadata(text: Column) -> dict[str, Column]:
    """Return sharding dimensions for text length, line length and script (bytes per character).

    They depend only on the text, so identical texts are assigned to the same shard.
    """
    size = stored_size_bytes(text)
    line_count = size - stored_size_bytes(F.replace(text, F.lit("\n"))) + 1
    return {
        "log_size": F.log(size),
        "log_line_size": F.log(size / line_count),
        "bytes_per_char": size / (F.length(text) + 1),
    }


def fit_toxicity_chain(spark: SparkSession, corpus_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the corpus labels, predicting spam first and then toxicity."""
    labels = read_corpus_table(spark, corpus_dir, "labels")
    categories = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    return fit_chain(
        read_corpus_table(spark, corpus_dir, "documents"), categories, ("spam", "toxic")
    )


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the closest item and its word edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(docs, benchmark).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS BIGINT) AS n_items",
        "get(matches, 0).item_id AS closest_item",
        "get(matches, 0).edit_distance AS edit_distance",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allocate a three-epoch word budget to documents, cycling source weights through 1, 2, 3."""
    sizes = mixing.compute_doc_sizes(read_corpus_table(spark, corpus_dir, "documents"))
    allocations = mixing.allocate_budget(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return with_pii_spans(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9) and connected component."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, corpus_dir, "embeddings")
    )


def html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    extracted = with_main_text(read_corpus_table(spark, corpus_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def sharding(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    text = F.col("text")
    metadata = text_metadata(text)
    doc_metadata = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id",
        stored_size_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        *alias_columns(metadata),
    )
    dimensions = [F.col(name) for name in metadata]
    sharded = assign_shards(
        store(doc_metadata),
        dimensions,
        F.col("size"),
        group=F.col("text_hash"),
        shards=SHARDS,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is rejected."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return with_toxicity(
        docs, fit_toxicity_chain(spark, corpus_dir), REJECTED_CATEGORIES
    ).selectExpr(
        "doc_id",
        "rejected AS toxic",
        "scores.toxic AS toxic_probability",
        "scores.spam AS spam_probability",
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return drop_duplicate_passages(
        read_corpus_table(spark, corpus_dir, "documents")
    ).selectExpr(
        "doc_id",
        "text",
        "CAST(size(removed_spans) AS BIGINT) AS n_passages",
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start) AS removed_chars",
        "source_ids AS source_doc_ids",
        "is_source OR size(removed_spans) > 0 AS shares_passage",
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    cleaned = drop_duplicate_lines(read_corpus_table(spark, corpus_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def simhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
