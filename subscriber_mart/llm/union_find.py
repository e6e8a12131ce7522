"""Distributed union-find using joins and aggregations. Edges are never collected to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.frames import store

EDGES_PER_TASK = 100_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the edge list ``(a, b)``.

    The root is the smallest node of a connected component. Each iteration attaches every root to its
    smallest neighbour (union), halves paths until all nodes point to a root (find), and drops edges
    within a tree. The number of trees that still have edges at least halves every two iterations.
    High-degree nodes are aggregated map-side, and Spark splits their skewed joins.
    """
    edges = store(_normalize_edges(edges))
    iterations = []
    while edge_count := edges.count():
        num_partitions = 1 + edge_count // EDGES_PER_TASK
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        roots = _compress_paths(store(parents.coalesce(num_partitions)), num_partitions)
        iterations.append((roots, num_partitions))
        edges = store(
            _normalize_edges(
                _replace_with_parent(
                    _replace_with_parent(edges, "a", roots), "b", roots
                )
            ).coalesce(num_partitions)
        )
    if not iterations:
        return edges.toDF("node", "root")

    forest, _ = iterations.pop()
    for roots, num_partitions in reversed(iterations):
        forest = store(
            _replace_with_parent(roots, "root", forest)
            .unionByName(forest)
            .coalesce(num_partitions)
        )
    return forest


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Replace ``value_col`` with the minimum non-null value in each node's connected component."""
    labelled_nodes = _replace_with_parent(
        nodes.withColumn("component", F.col("node")), "component", find_roots(edges)
    )
    labelled_nodes = store(labelled_nodes)
    min_values = store(
        labelled_nodes.groupBy("component").agg(F.min(value_col).alias(value_col))
    )
    return store(
        labelled_nodes.drop(value_col)
        .join(min_values, "component")
        .select(*nodes.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter("a < b").distinct()


def _replace_with_parent(df: DataFrame, node_col: str, parents: DataFrame) -> DataFrame:
    """Replace the node in ``node_col`` with its parent, if it has one."""
    joined = df.join(parents.toDF(node_col, "parent"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("parent", node_col)).select(
        *df.columns
    )


def _compress_paths(parents: DataFrame, num_partitions: int) -> DataFrame:
    """Point each node at its grandparent until convergence (pointer jumping)."""
    while True:
        updated = _replace_with_parent(
            parents.withColumn("before", F.col("root")), "root", parents
        )
        updated = store(updated.coalesce(num_partitions))
        if updated.filter("root != before").isEmpty():
            return parents
        parents = updated.drop("before")
