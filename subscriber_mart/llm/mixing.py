"""Weighted source mixing using only built-in Spark operations.

Documents are randomly ordered within each source by a hash key. Prefix sums of word counts in that
order determine where the source's budget runs out. A budget larger than the source is filled with
full epochs first. The result is one cutoff per source, so the text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.frames import (
    hash_range_bucket,
    store,
    unique_column_name,
    join_lookup,
    with_prefix_sum,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def compute_doc_sizes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, random sort ``key`` and ``size`` in words."""
    return store(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            _random_key(id_col, text_col, seed).alias("key"),
            word_count(F.col(text_col)).alias("size"),
        )
    )


def assign_cyclic_weights(df: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning weights round-robin from ``weight_cycle``.

    Sources are ordered by code point, with null last.
    """
    order = F.col("source").asc_nulls_last()
    sources = df.select("source").distinct().repartitionByRange(order)
    sources = store(sources.withColumn("range", F.spark_partition_id()))
    ranked = with_prefix_sum(
        sources,
        "rank",
        F.lit(1),
        group=F.lit(0),
        key_range=F.col("range"),
        order=[order],
    )
    weight_idx = (F.col("rank") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_idx).alias("weight")
    )


def allocate_budget(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and words ``taken`` to each row from `compute_doc_sizes`.

    ``budget`` defaults to the total word count and is split across sources by ``weights``. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    The words taken from a source sum to its target, rounded to a whole word.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null and blank texts have size 0. Duplicate rows are counted separately; if the cutoff falls on
    them, they split the remainder evenly, rounded down. Empty input produces empty output.
    """

    def build_columns(cutoff: Column) -> dict[str, Column]:
        size, key = F.col("size"), F.col("key")
        partial_epoch_words = (
            F.when(key < cutoff["key"], size)
            .when(key == cutoff["key"], F.least(size, cutoff["words"]))
            .otherwise(0)
        )
        allocated_words = cutoff["epochs"] * size + partial_epoch_words
        return {
            "source_size": cutoff["source_size"],
            "target": cutoff["target"],
            "taken": allocated_words,
        }

    cutoffs = _compute_cutoffs(sizes, weights, budget, max_epochs)
    return join_lookup(sizes, cutoffs, {"source": F.col("source")}, build_columns)


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` once per epoch in which `allocate_budget` selects it.

    The text at a source's cutoff is truncated after the last word that fits the budget. Rows with
    no words are dropped. All other columns are unchanged.
    """
    text = F.col(text_col)
    key = _random_key(id_col, text_col, seed)
    allocation_col = unique_column_name(docs, "share")
    epoch_col = unique_column_name(docs, "epoch")

    def build_columns(cutoff: Column) -> dict[str, Column]:
        copies = cutoff["epochs"] + F.when(key <= cutoff["key"], 1).otherwise(0)
        word_limit = F.when(key == cutoff["key"], cutoff["words"]).cast("int")
        return {
            allocation_col: F.struct(
                copies.cast("int").alias("copies"), word_limit.alias("last_words")
            )
        }

    sizes = compute_doc_sizes(
        docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed
    )
    cutoffs = _compute_cutoffs(sizes, weights, budget, max_epochs)
    copies = F.col(allocation_col)["copies"]
    word_limit = F.col(allocation_col)["last_words"]
    is_truncated = word_limit.isNotNull() & (F.col(epoch_col) == copies - 1)
    return (
        join_lookup(
            docs.filter(text.rlike(WORD_PATTERN)),
            cutoffs,
            {"source": F.col(source_col)},
            build_columns,
        )
        .filter(copies > 0)
        .withColumn(epoch_col, F.explode(F.sequence(F.lit(0), copies - 1)))
        .filter(~is_truncated | (word_limit > 0))
        .withColumn(
            text_col,
            F.when(is_truncated, _truncate_words(text, word_limit)).otherwise(text),
        )
        .drop(allocation_col, epoch_col)
    )


def _random_key(id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_col, text_col)


def _truncate_words(text: Column, max_words: Column) -> Column:
    spaced_words = F.regexp_extract_all(
        text, F.lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
    )
    return F.array_join(F.slice(spaced_words, 1, max_words), "")


def _compute_cutoffs(
    sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's full ``epochs`` and its partial epoch's cutoff ``key`` and ``words``."""
    quota = F.round("target").cast("long")
    sources = _compute_source_targets(sizes, weights, budget, max_epochs).withColumn(
        "quota", quota
    )
    sources = sources.selectExpr(
        "source",
        "source_size",
        "target",
        "quota div greatest(source_size, 1) AS epochs",
        "quota % greatest(source_size, 1) AS rest",
    )
    key_sizes = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    key = F.col("key")
    key_sizes = with_prefix_sum(
        key_sizes,
        "before",
        F.col("size"),
        group=F.col("source"),
        key_range=hash_range_bucket(key),
        order=[key],
    )
    join_key = {"source": F.col("source")}
    cutoffs = store(
        join_lookup(
            key_sizes, sources, join_key, lambda source: {"rest": source["rest"]}
        )
        .filter("before < rest AND rest <= before + size")
        .selectExpr("source", "key", "(rest - before) div copies AS words")
    )
    return store(
        join_lookup(
            sources,
            cutoffs,
            join_key,
            lambda cutoff: {"key": cutoff["key"], "words": cutoff["words"]},
        )
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Increases the words per unit of weight until the budget is spent or every source is capped.
    """
    sources = store(
        sizes.select("source", "size")
        .unionByName(weights.filter("weight > 0").select("source", "weight"), True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .fillna(0, ["source_size", "weight"])
    )
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            (total_words if budget is None else budget) - capped_words
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn(
        "target", F.least(weight * words_per_weight, capacity.cast("double"))
    )
