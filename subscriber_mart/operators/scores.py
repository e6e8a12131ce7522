"""Risk scores from an external model. A null score never overrides an earlier score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import (
    DateLike,
    as_date,
    in_lookback_window,
    to_utc_date,
)
from subscriber_mart.operators.joins import as_of_join
from subscriber_mart.operators.rows import get_latest_per_key
from subscriber_mart.settings import SCORE_MAX_AGE_DAYS

_RECENCY_ORDER = ["scored_at", "score_id", "score"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each subscriber's latest score, breaking timestamp ties by the larger score ID."""
    return get_latest_per_key(
        _filter_valid_scores(scores), ["subscriber_id"], _RECENCY_ORDER
    )


def get_scores_as_of(
    scores: DataFrame, as_of: DateLike, max_age_days: int = SCORE_MAX_AGE_DAYS
) -> DataFrame:
    """Return each subscriber's latest score from ``as_of`` or the ``max_age_days`` before it."""
    next_day = F.date_add(as_date(as_of), 1)
    return latest_scores(
        scores.filter(in_lookback_window("scored_at", next_day, max_age_days + 1))
    )


def get_scores_as_of_data_date(base: DataFrame, scores: DataFrame) -> DataFrame:
    """Apply ``get_scores_as_of`` using each subscriber's ``data_dt`` as the as-of date."""
    dated_scores = _get_latest_daily_scores(scores).join(
        base.select("subscriber_id", "data_dt"), "subscriber_id"
    )
    return get_scores_as_of(dated_scores, "data_dt")


def attach_current_score(
    lines: DataFrame, scores: DataFrame, max_age_days: int = SCORE_MAX_AGE_DAYS
) -> DataFrame:
    """Add the latest score and its age as of each row's ``dt``, or nulls if the score is stale."""
    daily_scores = _get_latest_daily_scores(scores).select(
        "subscriber_id",
        "score_dt",
        F.struct("score_id", "score", "score_dt").alias("latest"),
    )
    age = F.datediff("dt", "latest.score_dt")
    score_cols = {
        "score_id": F.col("latest.score_id"),
        "score": F.col("latest.score"),
        "age_days": age,
    }
    return (
        as_of_join(lines, daily_scores, ["subscriber_id"], "dt", "score_dt")
        .withColumns(
            {
                name: F.when(age <= max_age_days, value)
                for name, value in score_cols.items()
            }
        )
        .drop("latest")
    )


def _get_latest_daily_scores(scores: DataFrame) -> DataFrame:
    dated_scores = _filter_valid_scores(scores).withColumn(
        "score_dt", to_utc_date("scored_at")
    )
    return get_latest_per_key(
        dated_scores, ["subscriber_id", "score_dt"], _RECENCY_ORDER
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    valid_scores = scores.filter(all_not_null("subscriber_id", "score", "scored_at"))
    return valid_scores.select("subscriber_id", "score_id", "score", "scored_at")
