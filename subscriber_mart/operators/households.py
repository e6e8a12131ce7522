"""Households: lines transitively connected by shared accounts, contacts and subscribers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.operators.joins import (
    HOT_KEY_ROWS,
    find_hot_keys,
    salted_left_join,
)
from subscriber_mart.operators.snapshots import LINE_KEY
from subscriber_mart.session import materialize
from subscriber_mart.settings import FIXED, POSTPAID


def assign_households(base: DataFrame) -> DataFrame:
    """Return each line with its household ID (the lowest subscriber ID) and household metrics."""
    lines = materialize(base.select(*LINE_KEY, "account_id", "contact_id"))
    edges = _build_star_edges(lines, "account_id").union(
        _build_star_edges(lines, "contact_id")
    )
    components = connected_components(edges).withColumnRenamed("node", "subscriber_id")
    members = materialize(
        lines.join(components, "subscriber_id", "left").select(
            *LINE_KEY, F.coalesce("label", "subscriber_id").alias("label")
        )
    )
    has_market = {
        market: F.bool_or(F.col("market") == market) for market in (FIXED, POSTPAID)
    }
    metrics = members.groupBy("label").agg(
        F.min("subscriber_id").alias("household_id"),
        F.count("*").alias("household_lines"),
        (has_market[FIXED] & has_market[POSTPAID]).alias("is_convergent"),
    )
    return salted_left_join(
        members, metrics, "label", find_hot_keys(members, "label")
    ).drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b)`` its component's representative as ``label``.

    Uses graph contraction, following Bögeholz, Brand and Todor, "In-database connected component
    analysis" (2020). Each iteration relabels every node with the lowest-hash ID among itself and
    its neighbours, then drops self-loops. Hashing orders the nodes randomly, so a chain contracts
    along its whole length at once, and each iteration's graph is much smaller than the last.
    """
    edges = materialize(edges)
    iterations = []
    while edge_count := edges.count():
        hot_nodes = (
            find_hot_keys(_explode_endpoints(edges), "node")
            if edge_count >= HOT_KEY_ROWS
            else []
        )
        labels = materialize(_label_by_min_neighbour(edges))
        iterations.append((labels, hot_nodes))
        edges = materialize(_contract_edges(edges, labels, hot_nodes))
    if not iterations:
        return edges.toDF("node", "label")

    components, _ = iterations.pop()
    for labels, hot_nodes in reversed(iterations):
        components = salted_left_join(
            labels, components.toDF("label", "final"), "label", hot_nodes
        ).select("node", F.coalesce("final", "label").alias("label"))
    return components


def _build_star_edges(lines: DataFrame, link_col: str) -> DataFrame:
    """Build edges from all subscribers that share a ``link_col`` value to a single hub.

    A star gives the same connectivity as all pairs would, with only one edge per line.
    """
    linked = lines.filter(all_not_null(link_col)).select(
        link_col, F.col("subscriber_id").alias("a")
    )
    hubs = linked.groupBy(link_col).agg(_min_by_hash("a").alias("b"))
    edges = salted_left_join(linked, hubs, link_col, find_hot_keys(linked, link_col))
    return edges.select("a", "b").filter("a != b")


def _min_by_hash(node_col: str) -> Column:
    return F.min_by(node_col, F.xxhash64(node_col))


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one ``node`` row per endpoint, paired with the lower-hash endpoint."""
    min_endpoint = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )


def _label_by_min_neighbour(edges: DataFrame) -> DataFrame:
    return (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(_min_by_hash("lower").alias("label"))
    )


def _contract_edges(
    edges: DataFrame, labels: DataFrame, hot_nodes: list[int]
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_left_join(
            edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint, hot_nodes
        )
    return (
        edges.filter("new_a != new_b")
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
