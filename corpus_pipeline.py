"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, corpus_dir)``. Its output is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back for the next stage, so losing an executor only recomputes
part of one stage.

Every stage processes full texts, preserves extra columns and returns an empty result for empty
input. Null ids sort last, a null source is treated as a separate source, and other nulls have no
effect. Duplicate rows are removed by the second stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm import mixing, queries
from subscriber_mart.llm.decontamination import drop_contaminated
from subscriber_mart.llm.frames import store
from subscriber_mart.llm.sharding import assign_shards
from subscriber_mart.llm.simhash import drop_near_duplicates
from subscriber_mart.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier chain. Null and empty texts are kept."""
    return drop_toxic(
        docs, queries.fit_toxicity_chain(spark, corpus_dir), queries.REJECTED_CATEGORIES
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even with up to 20% of its words changed."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, corpus_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents to match the target source weights.

    A document appears once per epoch that samples it. Texts without words contribute nothing and
    are dropped.
    """
    sources_df = docs.select("source")
    mixed_df = mixing.mix_corpus(
        docs, mixing.assign_cyclic_weights(sources_df, queries.SOURCE_WEIGHTS)
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of eight, balanced by bytes) and a ``slot`` within it."""
    text = F.col("text")
    dimensions = list(queries.text_metadata(text).values())
    size_bytes = queries.stored_size_bytes(text)
    return assign_shards(
        docs, dimensions, size_bytes, group=F.xxhash64(text), shards=queries.SHARDS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the corpus directory ``sf_dir``."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
