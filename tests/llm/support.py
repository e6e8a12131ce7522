"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Hashable, Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names of the operators' intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = """
    a before block bucket cell count doc_digest doc_order epoch key line match node part part_start
    position positions share size value odd.name""".split()


class TextGenerator:
    """Seeded generator of random words that are very unlikely to repeat by chance."""

    def __init__(self, seed: int = 0):
        self.draw = random.Random(seed)

    def word(self) -> str:
        return "".join(
            self.draw.choices("abcdefghijklmnopqrstuvwxyzäé", k=self.draw.randint(3, 8))
        )

    def words(self, length: int) -> str:
        return " ".join(self.word() for _ in range(length))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply ``num_edits`` random word insertions, deletions or substitutions to ``text``."""
        words = text.split()
        for _ in range(num_edits):
            pos = self.draw.randrange(len(words))
            num_deleted, num_inserted = self.draw.choice([(0, 1), (1, 0), (1, 1)])
            words[pos : pos + num_deleted] = [self.word()] * num_inserted
        return " ".join(words)


def create_df_with_extra_columns(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from null-padded records, with extra columns to expose name collisions."""
    num_columns = schema.count(",") + 1
    padded_records = [
        (*record, *[None] * (num_columns - len(record))) for record in records
    ]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(padded_records, schema)
        .coalesce(3)
        .withColumns(extra_columns)
        .cache()
    )


def create_documents_df(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return create_df_with_extra_columns(spark, DOCUMENTS_SCHEMA, records)


def with_ids(texts: Iterable, start: int = 0) -> list[tuple]:
    return list(zip(count(start), texts))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    extra_values = F.array(*(F.col(f"`{name}`") for name in CONFLICTING_COLUMNS))
    assert df.select(extra_values).first()[0] == ["extra"] * len(CONFLICTING_COLUMNS)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component using naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return components
