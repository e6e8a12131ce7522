"""An in-house model that predicts the probability of a line churning within a month.

The model is a logistic regression on a few snapshot attributes. It is persisted as a table of
weights and scored with a column expression, so any later base can be scored without retraining.
"""

import math
import warnings
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.errors import ConvergenceWarning
from subscriber_mart.functions.days import previous_month_end
from subscriber_mart.operators.snapshots import (
    LINE_KEY,
    get_base_with_churn,
    get_base_as_of,
)
from subscriber_mart.session import materialize
from subscriber_mart.settings import FIXED, PREPAID, RUN_DATE
from subscriber_mart.sinks.tables import VersionedTable
from subscriber_mart.sinks.warehouse import Warehouse
from subscriber_mart.sources.lake import Lake

INTERCEPT = "intercept"
NEW_SUBSCRIBER_DAYS = 90
REGULARIZATION = 0.002
MAX_ITERATIONS = 50
TOLERANCE = 1e-4

# Round the weights to mask floating-point noise from Spark's gradient summation order.
WEIGHT_DIGITS = 6

Weights = dict[str, float]


def churn_model(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train the churn model on last month, persist it, and backtest it on the current month.

    Returns the base as of the end of last month with each line's predicted probability, which uses
    no later data, and its actual ``churned`` label as of the run date.
    """
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    cutoff_date = previous_month_end(run_date)
    weights_table = Warehouse(spark, warehouse_dir).churn_weights
    weights = _train(snapshots, cutoff_date, weights_table, max_iterations)
    holdout = get_base_with_churn(snapshots, cutoff_date, run_date)
    return holdout.select(*LINE_KEY, "churned", churn_probability(weights))


def churn_risk(
    spark: SparkSession,
    lake_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score the current base with the stored churn model, training one first if there is none.

    An intercept-only fallback, stored when training data was insufficient, is treated as missing.
    """
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    weights_table = Warehouse(spark, warehouse_dir).churn_weights
    weights = dict(weights_table.read().collect())
    if weights.keys() <= {INTERCEPT}:
        weights = _train(snapshots, previous_month_end(run_date), weights_table)
    return get_base_as_of(snapshots, run_date).select(
        *LINE_KEY, "data_dt", churn_probability(weights)
    )


def features() -> dict[str, Column]:
    """Return the feature expressions for a staged base. Features are never null."""
    is_prepaid = F.col("market") == PREPAID
    balance = F.col("balance").cast("double")
    tenure = F.datediff("data_dt", "activated_on")
    feature_cols = {
        "is_fixed": F.col("market") == FIXED,
        "is_prepaid": is_prepaid,
        "is_suspended": F.col("status") == "SUSPENDED",
        "is_barred": F.col("status") == "BARRED",
        "log_usage": _log1p_non_negative(F.col("usage_mb")),
        "usage_unknown": F.isnull("usage_mb"),
        "log_debt": F.when(~is_prepaid, _log1p_non_negative(balance)),
        "log_credit": F.when(is_prepaid, _log1p_non_negative(balance)),
        "log_tenure": _log1p_non_negative(
            F.greatest(tenure, F.lit(NEW_SUBSCRIBER_DAYS))
        ),
        "is_newcomer": tenure < NEW_SUBSCRIBER_DAYS,
        "tenure_unknown": tenure.isNull(),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in feature_cols.items()
    }


def fit_weights(labelled: DataFrame, max_iterations: int = MAX_ITERATIONS) -> Weights:
    """Fit weights to the ``churned`` label. If either class is missing, fit only the intercept."""
    feature_cols = features()
    label = F.col("churned").cast("double").alias("label")
    examples = materialize(
        labelled.select(F.array(*feature_cols.values()).alias("inputs"), label)
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    num_churned = class_counts.get(1.0, 0)
    num_retained = class_counts.get(0.0, 0)
    if not (num_churned and num_retained):
        return {INTERCEPT: math.log((num_churned + 1) / (num_retained + 1))}

    estimator = LogisticRegression(
        regParam=REGULARIZATION, maxIter=max_iterations, tol=TOLERANCE
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("inputs")))
    if model.summary.totalIterations >= max_iterations:
        message = f"The churn model stopped at its limit of {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    weights = dict(zip(feature_cols, model.coefficients, strict=True)) | {
        INTERCEPT: model.intercept
    }
    return {
        name: round(float(weight), WEIGHT_DIGITS) for name, weight in weights.items()
    }


def churn_probability(weights: Weights) -> Column:
    terms = (
        value * weights[name] for name, value in features().items() if name in weights
    )
    log_odds = sum(terms, start=F.lit(weights[INTERCEPT]))
    return (1 / (1 + F.exp(-log_odds))).alias("churn_probability")


def _train(
    snapshots: DataFrame,
    month_end: date,
    weights_table: VersionedTable,
    max_iterations: int = MAX_ITERATIONS,
) -> Weights:
    labelled = get_base_with_churn(snapshots, previous_month_end(month_end), month_end)
    weights = fit_weights(labelled, max_iterations)
    weights_map = F.create_map(
        *(F.lit(item) for entry in weights.items() for item in entry)
    )
    weights_table.replace(
        snapshots.sparkSession.tvf.explode(weights_map).toDF("feature", "weight")
    )
    return weights


def _log1p_non_negative(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))
