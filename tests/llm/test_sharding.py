"""Test k-d tree shard balance, bounding boxes and slot assignment on synthetic documents."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from subscriber_mart.llm import queries
from subscriber_mart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
    with_ids,
)
from tests.support import jan, rows, values


def assign_shards_by_text(docs_df, **options):
    text_col = F.col("text")
    dimensions = [
        F.length(text_col),
        F.col("source"),
        F.lit(jan(1)),
        F.lit(float("nan")),
    ]
    return assign_shards(
        docs_df,
        dimensions,
        queries.stored_size_bytes(text_col),
        group=text_col,
        **options,
    )


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_partitions_grid_into_quadrants_of_target_size(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "id div 20 * 1000 AS y"
    )
    dimensions = [F.col("x"), F.col("y")]
    sharded_df = assign_shards(
        grid_df, dimensions, F.lit(10), group=F.col("doc_id"), target_bytes=1_000
    )
    bounds_df = sharded_df.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert rows(bounds_df) == [
        (0, 0, 9, 0, 9_000),
        (1, 0, 9, 10_000, 19_000),
        (2, 10, 19, 0, 9_000),
        (3, 10, 19, 10_000, 19_000),
    ]


def test_splits_only_oversized_duplicate_groups_across_shards(spark):
    text_gen = TextGenerator()
    texts = [text_gen.words(text_gen.draw.randint(1, 30)) for _ in range(700)] * 3 + [
        "hot " * 25
    ] * 1_000
    sharded_df = assign_shards_by_text(
        create_documents_df(spark, with_ids(texts)), shards=5
    ).cache()

    shard_sizes = values(
        sharded_df.groupBy("shard").agg(F.sum(F.octet_length("text") + 1).alias("n")),
        "n",
    )
    assert len(shard_sizes) == 5 and max(shard_sizes) < 1.02 * min(shard_sizes)
    split_groups_df = (
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert values(split_groups_df, "text") == ["hot " * 25]
    assert_contiguous_slots(sharded_df)


def test_edge_case_rows_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [*[(None, None)] * 2, (1, ""), (2, "é" * 400_000, "s"), (2, "b")]
    )
    sharded_df = assign_shards_by_text(
        docs_df.withColumn("slot", F.lit("old")), shards=3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert_contiguous_slots(written_df)
    assert_extra_columns_preserved(written_df)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards_by_text(create_documents_df(spark, []), shards=8).isEmpty()
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards_by_text(create_documents_df(spark, []), shards=0)


def test_sample_corpus_is_balanced_across_eight_shards(spark, sample_lake):
    sharded_df = queries.sharding(spark, sample_lake).cache()
    docs = rows(
        queries.read_corpus_table(spark, sample_lake, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    shard_sizes = values(sharded_df.groupBy("shard").sum("size"), "sum(size)")
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) <= 2 * max(
        size for _, size, _ in expected
    )
