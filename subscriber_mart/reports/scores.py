"""Reports on the external model's risk scores for the subscriber base."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import before, previous_month_end, to_utc_date
from subscriber_mart.operators.scores import attach_current_score, latest_scores
from subscriber_mart.operators.snapshots import get_base_with_churn, get_daily_presence
from subscriber_mart.settings import RUN_DATE
from subscriber_mart.sources.lake import Lake

NUM_SCORE_BANDS = 10


def attach_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Join each subscriber line in each snapshot to its model score as of the snapshot date."""
    lake = Lake(spark, lake_dir)
    lines = get_daily_presence(lake.read("subscriber_snapshots"))
    return attach_current_score(lines, lake.read("model_scores"))


def score_band_churn(
    spark: SparkSession, lake_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute churn and lift over the market rate, by score band as of the previous month end."""
    lake = Lake(spark, lake_dir)
    cutoff_date = previous_month_end(run_date)
    scores = lake.read("model_scores").filter(
        before("scored_at", cutoff_date + timedelta(days=1))
    )
    bands = (
        get_base_with_churn(lake.read("subscriber_snapshots"), cutoff_date, run_date)
        .join(latest_scores(scores), "subscriber_id", "left")
        .groupBy("market", _score_band().alias("band"))
        .agg(F.count("*").alias("subscribers"), F.count_if("churned").alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col("subscribers"))
    )
    market_window = Window.partitionBy("market")
    market_rate = F.sum("churned").over(market_window) / F.sum("subscribers").over(
        market_window
    )
    return bands.withColumn("lift", F.try_divide("churn_rate", market_rate))


def score_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure week-over-week drift in the score distribution.

    ``stability_index`` is the population stability index (PSI) over the score bands, with add-one
    smoothing to avoid empty bands. A value above about 0.25 indicates that the model or its inputs
    have changed. It is null if the previous week has no scores.
    """
    scores = (
        Lake(spark, lake_dir)
        .read("model_scores")
        .filter(all_not_null("score", "scored_at"))
    )
    score_date = to_utc_date("scored_at")
    shares = (
        (F.count_if(_score_band() == band) + 1) / (F.count("*") + NUM_SCORE_BANDS)
        for band in range(NUM_SCORE_BANDS)
    )
    weekly_shares = (
        scores.distinct()
        .groupBy(F.date_sub(score_date, F.weekday(score_date)).alias("week_start"))
        .agg(F.count("*").alias("scores"), F.array(*shares).alias("shares"))
    )
    previous_shares = weekly_shares.select(
        F.date_add("week_start", 7).alias("week_start"),
        F.col("shares").alias("earlier"),
    )
    psi_terms = F.zip_with(
        "shares", "earlier", lambda curr, prev: (curr - prev) * F.log(curr / prev)
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term)
    return weekly_shares.join(previous_shares, "week_start", "left").select(
        "week_start", "scores", F.round(psi, 6).alias("stability_index")
    )


def _score_band() -> Column:
    """Bucket scores into ten equal-width bands from 0 to 1, clamping out-of-range values."""
    band = F.floor(F.col("score") * NUM_SCORE_BANDS).cast("int")
    return (
        F.when(band < 0, 0)
        .when(band >= NUM_SCORE_BANDS, NUM_SCORE_BANDS - 1)
        .otherwise(band)
    )
