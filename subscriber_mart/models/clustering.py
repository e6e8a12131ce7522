"""K-means over subscribers that gives the same clusters on every run."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.errors import ConvergenceWarning

MIN_TASKS = 8
SUBSCRIBERS_PER_TASK = 200_000
SEED = 1


def assign_clusters(points: DataFrame, clusters: int, max_iterations: int) -> DataFrame:
    """Add each subscriber's ``cluster``, learned from the vectors in ``features``.

    ``points`` is read several times, so it should come from a stored table.
    """
    digest = F.xxhash64("features")
    [(subscribers, differ)] = points.agg(
        F.count("*"), F.min(digest) != F.max(digest)
    ).collect()
    # MLlib fails unless there are two different points.
    if not differ:
        return points.withColumn("cluster", F.lit(0))

    # The first centres are sampled by position, so positions must not depend on the cluster's size
    # or on the order in which tasks happened to finish.
    tasks = max(MIN_TASKS, subscribers // SUBSCRIBERS_PER_TASK)
    in_order = points.repartition(tasks, "subscriber_id").sortWithinPartitions(
        "subscriber_id"
    )
    learner = KMeans(
        k=clusters, seed=SEED, maxIter=max_iterations, predictionCol="cluster"
    )
    model = learner.fit(in_order)
    if model.summary.numIter >= max_iterations:
        message = f"K-means stopped at its limit of {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return model.transform(points)
