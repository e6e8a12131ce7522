"""Cluster-based offer recommendations.

Subscribers are clustered by purchase history, and each is recommended the most popular offers in
their cluster that they have not bought. No step builds pairs of subscribers or of offers, or scores
every offer for every subscriber, so the cost scales only with the number of purchases.
"""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null, zero_if_null
from subscriber_mart.models.clustering import assign_clusters
from subscriber_mart.operators.joins import broadcast_if_small
from subscriber_mart.operators.recharges import filter_recharges_before
from subscriber_mart.session import materialize
from subscriber_mart.settings import OFFERS_PER_SUBSCRIBER, RUN_DATE
from subscriber_mart.sinks.extracts import write_extract
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.feeds import FIELD_TYPES
from subscriber_mart.sources.lake import Lake

HASHED_OFFERS = 4_096
MAX_ITERATIONS = 100


def offer_recommender(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    learn_before: date = RUN_DATE.replace(day=1),
    taste_groups: int = 12,
    max_iterations: int = MAX_ITERATIONS,
    hashed_offers: int = HASHED_OFFERS,
) -> DataFrame:
    """Recommend new offers to every subscriber with a purchase, and write them as an offer file.

    Only purchases before ``learn_before`` are used, so later ones are held out for evaluation. For
    clustering, offers are hashed into ``hashed_offers`` features; keep it above the offer count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    recharges = filter_recharges_before(
        Lake(spark, lake_dir).read("recharges"), learn_before
    )
    recommendations = warehouse.recommended_offers.replace(
        recommend(
            recharges.filter(all_not_null("offer_id")),
            taste_groups,
            max_iterations,
            hashed_offers,
        )
    )
    # The file has two decimals and no rank column, so offset by 0.01 per rank to preserve order.
    rank_offset = OFFERS_PER_SUBSCRIBER - F.col("offer_rank")
    scaled_score = F.floor(F.col("score") * (100 - OFFERS_PER_SUBSCRIBER)) + rank_offset
    score = (scaled_score / 100).cast(FIELD_TYPES["score"]).alias("score")
    offer_extract = recommendations.select("subscriber_id", "offer_id", score)
    write_extract(offer_extract, warehouse.folder("extracts/published/offers"))
    return recommendations


def recommend(
    purchases: DataFrame,
    num_clusters: int,
    max_iterations: int = MAX_ITERATIONS,
    hashed_offers: int = HASHED_OFFERS,
    top_k: int = OFFERS_PER_SUBSCRIBER,
) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased offers, ranked, with a ``score`` from 0 to 1."""
    # Baskets are deduplicated, so the catalogue bounds their size however often a line recharges.
    baskets = materialize(
        purchases.groupBy("subscriber_id").agg(
            F.collect_set("offer_id").alias("bought")
        )
    )
    hasher = HashingTF(inputCol="bought", outputCol="hashed", numFeatures=hashed_offers)
    normalizer = Normalizer(inputCol="hashed", outputCol="features")
    points = normalizer.transform(hasher.transform(baskets))
    clustered = materialize(
        assign_clusters(points, num_clusters, max_iterations).select(
            *baskets.columns, "cluster"
        )
    )

    # With n offers already purchased, only the cluster's first n + top_k offers are candidates.
    positions = F.explode(F.sequence(F.lit(1), F.array_size("bought") + top_k))
    rank_window = Window.partitionBy("subscriber_id").orderBy("position")
    return (
        clustered.withColumn("position", positions)
        .join(
            broadcast_if_small(_rank_offers_by_cluster(clustered, num_clusters)),
            ["cluster", "position"],
        )
        .filter(~F.array_contains("bought", F.col("offer_id")))
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .filter(F.col("offer_rank") <= top_k)
        .select("subscriber_id", "offer_rank", "offer_id", "score")
    )


def _rank_offers_by_cluster(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Rank the whole catalogue by popularity within each cluster.

    An offer's score is its share of the cluster's purchases, smoothed with one pseudo-count split
    by overall popularity. This breaks ties between offers bought equally often or never.
    """
    cluster_counts = (
        clustered.select("cluster", F.explode("bought").alias("offer_id"))
        .groupBy("cluster", "offer_id")
        .agg(F.count("*").alias("buyers"))
    )
    overall_counts = (
        cluster_counts.groupBy("offer_id")
        .agg(F.sum("buyers").alias("all_buyers"))
        .withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(num_clusters - 1))))
    )
    window = Window.partitionBy("cluster")
    overall_share = F.col("all_buyers") / F.sum("all_buyers").over(window)
    score = (zero_if_null("buyers") + overall_share) / (
        F.sum(zero_if_null("buyers")).over(window) + 1
    )
    return (
        overall_counts.join(cluster_counts, ["cluster", "offer_id"], "left")
        .select("cluster", "offer_id", score.alias("score"))
        .withColumn(
            "position", F.row_number().over(window.orderBy(F.desc("score"), "offer_id"))
        )
    )
