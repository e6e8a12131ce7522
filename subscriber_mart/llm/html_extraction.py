"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Following Kohlschütter, Fankhauser and Nejdl (2010), the features are the word count and link
density of each block and its two neighbours. Element type and page region are also included, since
user comments otherwise look just like article paragraphs. Each page is parsed independently and in
full, with no shuffle.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.decision_tree import Tree, build_tree
from subscriber_mart.llm.html_blocks import BlockFeatures, extract_text_blocks
from subscriber_mart.llm.html_examples import generate_labelled_blocks
from subscriber_mart.llm.words import make_text_udf

MAX_DEPTH, MIN_LEAF_ROWS = 8, 3


def with_main_text(
    pages: DataFrame, tree: Tree | None = None, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main text, joined by single spaces.

    Character references are decoded. Pages that are null, empty or have no article produce an empty
    string, and malformed HTML is parsed on a best-effort basis. All rows, including duplicates, and
    all other columns are preserved. An existing ``text`` column is replaced. There is no limit on
    page length or nesting depth, and empty input returns an empty DataFrame.
    """
    tree = tree or default_tree()

    def extract_batch(documents: list[str]) -> list[str]:
        return [extract_main_text(html, tree) for html in documents]

    return pages.withColumn("text", make_text_udf(extract_batch, "string")(html_col))


def extract_main_text(html: str, tree: Tree) -> str:
    return " ".join(
        text for text, features in extract_text_blocks(html) if tree.decide(features)
    )


def extract_page_blocks(
    pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return one row per block with its ``position``, ``text`` and features, ready for labelling."""

    def parse_batch(documents: list[str]) -> list[list[tuple]]:
        return [
            [(text, *features) for text, features in extract_text_blocks(html)]
            for html in documents
        ]

    feature_fields = ", ".join(f"{name}: double" for name in BlockFeatures._fields)
    blocks = make_text_udf(
        parse_batch, f"array<struct<text: string, {feature_fields}>>"
    )(html_col)
    exploded_df = pages.select(id_col, F.posexplode(blocks).alias("position", "block"))
    return exploded_df.select(id_col, "position", "block.*")


def fit_tree(
    blocks: DataFrame, label_col: str = "is_main", max_training_rows: int = 50_000
) -> Tree:
    """Fit a tree on up to ``max_training_rows`` labelled `extract_page_blocks` rows, sampled by hash."""
    labelled_df = blocks.dropna(subset=[*BlockFeatures._fields, label_col])
    sampled_df = labelled_df.orderBy(F.xxhash64(*blocks.columns)).limit(
        max_training_rows
    )
    training_rows = sampled_df.select(*BlockFeatures._fields, label_col).collect()
    return _fit([(row[:-1], row[-1]) for row in training_rows])


@cache
def default_tree() -> Tree:
    return _fit(generate_labelled_blocks())


def _fit(examples: Sequence[tuple[Sequence[float], bool]]) -> Tree:
    feature_matrix = np.array([features for features, _ in examples], float)
    return build_tree(
        feature_matrix,
        np.array([label for _, label in examples], bool),
        MAX_DEPTH,
        MIN_LEAF_ROWS,
    )
