"""Test the corpus pipeline end to end, using a harmless placeholder word for toxic content."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from subscriber_mart.llm.frames import store
from tests.llm.support import (
    TextGenerator,
    assert_extra_columns_preserved,
    create_documents_df,
    with_ids,
)
from tests.support import arrow_schema, rows, values


def write_corpus(
    spark,
    corpus_dir,
    docs: list[tuple],
    labels: list[dict],
    benchmark_items: list[dict],
) -> str:
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    create_documents_df(spark, docs).withColumns(metadata_columns).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    for name, records, schema in (
        ("labels", labels, "doc_id BIGINT, quality INT, toxic INT"),
        ("benchmark", benchmark_items, "item_id BIGINT, text STRING"),
    ):
        table = pa.Table.from_pylist(records, arrow_schema(schema))
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    text_gen = TextGenerator()
    benchmark_item = text_gen.words(25)
    clean_texts = [text_gen.words(30) for _ in range(59)] + [text_gen.words(20_000)]
    toxic_texts = [
        f"{text_gen.words(9)} grumpkin {text_gen.words(9)}" for _ in range(15)
    ]
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0].upper().replace("Ä", "ä").replace("É", "é"),
        f"See {benchmark_item}!",
    ]
    docs = [
        (doc_id, text, ("web", None)[doc_id % 2]) for doc_id, text in with_ids(texts)
    ]
    docs += [
        docs[1],
        (80, None, "web"),
        (81, "", None),
        (None, text_gen.words(5), "web"),
    ]
    labels = [{"doc_id": i, "quality": 1, "toxic": int(i >= 60)} for i in range(10, 72)]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, labels, [{"item_id": 1, "text": benchmark_item}]
    )

    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].schema == stage_dfs[0].schema
        stage_dfs.append(store(stage(spark, stage_dfs[-1], corpus_dir)))
    id_counts = [Counter(values(df, "doc_id")) for df in stage_dfs]

    assert [sorted(id_counts[step] - id_counts[step + 1]) for step in range(3)] == [
        list(range(60, 75)),
        [1, 75, 81],
        [76],
    ]
    words_before, words_after = (
        sum(len((text or "").split()) for text in values(stage_dfs[i], "text"))
        for i in (3, 4)
    )
    assert (
        words_after == words_before and id_counts[4][0] == 3 and 80 not in id_counts[4]
    )
    assert stage_dfs[4].filter("n_chars != length(text)").isEmpty()
    assert (
        id_counts[5] == id_counts[4]
        and len(set(rows(stage_dfs[5], "shard", "slot"))) == id_counts[4].total()
    )
    assert_extra_columns_preserved(stage_dfs[5])


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert sharded_df.select("doc_id", "text", "shard", "slot").collect() == []
