"""Validate models against holdout data and local reference implementations."""

import csv
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from subscriber_mart import models
from subscriber_mart.models import churn
from subscriber_mart.models.projection import GONE, NAMED_STATUSES, OTHER, STATES
from tests.support import (
    jan_timestamp,
    raise_outage,
    jan,
    rows,
    run_sql,
    sql_rows,
    values,
)


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    outcomes = pd.DataFrame(labeled_scores, columns=["churned", "risk"])
    num_churned = outcomes.churned.sum()
    num_retained = (~outcomes.churned).sum()
    rank_sum = outcomes.risk.rank()[outcomes.churned].sum()
    return (rank_sum - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    )


@pytest.mark.parametrize(
    ("which_lake", "least"), [("sample_lake", 0.55), ("large_lake", 0.63)]
)
def test_churn_model_meets_minimum_holdout_auc(request, spark, which_lake, least):
    predictions_df = models.churn_model(spark, request.getfixturevalue(which_lake))
    assert area_under_roc(rows(predictions_df, "churned", "churn_probability")) >= least


def test_future_snapshots_do_not_leak_into_churn_predictions(spark, awkward_lake, lake):
    past_snapshots = run_sql(
        awkward_lake, "FROM subscriber_snapshots WHERE dt <= '2023-12-31'"
    )
    lake.add("subscriber_snapshots", past_snapshots.to_pylist())
    predictions = rows(models.churn_model(spark, awkward_lake).drop("churned"))
    assert rows(models.churn_model(spark, lake.root).drop("churned")) == predictions
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_churn_probability_is_constant_without_positive_labels(spark, lake):
    lake.add_snapshot("FIXED", date(2023, 11, 30), {1: {}, 2: {}})
    lake.add_snapshot(
        "FIXED", date(2023, 12, 31), {1: {"status": "BARRED"}, 2: {"usage_mb": 9}}
    )
    assert values(models.churn_model(spark, lake.root), "churn_probability") == [
        0.25,
        0.25,
    ]


def test_saved_model_scores_without_retraining(
    spark, sample_lake, warehouse, monkeypatch
):
    expected_df = models.churn_model(spark, sample_lake, warehouse.root)
    monkeypatch.setattr(churn, "fit_weights", raise_outage)
    scored_df = models.churn_risk(
        spark, sample_lake, warehouse.root, date(2023, 12, 31)
    )
    assert rows(scored_df.drop("data_dt")) == rows(expected_df.drop("churned"))


def test_constant_model_is_retrained_once_training_data_exists(
    spark, empty_lake, sample_lake, warehouse
):
    models.churn_risk(spark, empty_lake, warehouse.root)
    probabilities = values(
        models.churn_risk(spark, sample_lake, warehouse.root), "churn_probability"
    )
    assert probabilities[0] < probabilities[-1]


def get_purchases_by_subscriber(
    lake_dir: str, ts_condition: str
) -> dict[int, set[int]]:
    query = f"""
        SELECT subscriber_id, list(offer_id) FROM recharges
        WHERE subscriber_id IS NOT NULL AND offer_id IS NOT NULL AND ts {ts_condition} GROUP BY ALL"""
    return {subscriber: set(offers) for subscriber, offers in sql_rows(lake_dir, query)}


def validate_and_collect_recommendations(
    recommendations_df, past_purchases: dict[int, set[int]]
) -> dict[int, set[int]]:
    """Return the recommended offer IDs for each subscriber.

    Assert that each list is complete, ranked by score, and free of duplicates and past purchases.
    """
    all_offers = set().union(*past_purchases.values())
    recs_by_subscriber = defaultdict(list)
    for subscriber, *recommendation in rows(recommendations_df):
        recs_by_subscriber[subscriber].append(recommendation)
    assert set(recs_by_subscriber) <= set(past_purchases)
    for subscriber, purchased in past_purchases.items():
        recs, expected_count = recs_by_subscriber[subscriber], min(
            3, len(all_offers - purchased)
        )
        assert [rank for rank, _, _ in recs] == list(range(1, expected_count + 1))
        assert (
            len({offer for _, offer, _ in recs} & (all_offers - purchased))
            == expected_count
        )
        scores = [score for _, _, score in recs]
        assert [1, *scores, 0] == sorted([1, *scores, 0], reverse=True)
    return {
        subscriber: {offer for _, offer, _ in recs}
        for subscriber, recs in recs_by_subscriber.items()
    }


@pytest.mark.parametrize("which_lake", ["sample_lake", "large_lake"])
def test_recommendations_outperform_popularity_baseline(request, spark, which_lake):
    lake_dir = request.getfixturevalue(which_lake)
    train = get_purchases_by_subscriber(lake_dir, "< '2024-01-01'")
    holdout = get_purchases_by_subscriber(lake_dir, ">= '2024-01-01'")
    recommendations = validate_and_collect_recommendations(
        models.offer_recommender(spark, lake_dir), train
    )

    buyer_counts = Counter(offer for purchased in train.values() for offer in purchased)
    offers_by_popularity = sorted(
        buyer_counts, key=lambda offer: (-buyer_counts[offer], offer)
    )
    model_hits = baseline_hits = 0
    for subscriber in train.keys() & holdout.keys():
        baseline_offers = [
            offer for offer in offers_by_popularity if offer not in train[subscriber]
        ][:3]
        model_hits += not holdout[subscriber].isdisjoint(recommendations[subscriber])
        baseline_hits += not holdout[subscriber].isdisjoint(baseline_offers)
    assert model_hits >= 1.25 * baseline_hits > 0


def test_recommendations_are_deterministic_and_exported_to_csv(
    spark, awkward_lake, warehouse
):
    recommendations_df = models.offer_recommender(spark, awkward_lake, warehouse.root)
    validate_and_collect_recommendations(
        recommendations_df, get_purchases_by_subscriber(awkward_lake, "< '2024-01-01'")
    )
    assert rows(models.offer_recommender(spark, awkward_lake)) == rows(
        recommendations_df
    )

    files = Path(warehouse.folder("extracts/published/offers")).glob("*.csv")
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(records[0]) == ["subscriber_id", "offer_id", "score"]
    sorted_records = sorted(
        (int(record["subscriber_id"]), -float(record["score"]), int(record["offer_id"]))
        for record in records
    )
    ranked_rows = rows(recommendations_df, "subscriber_id", "offer_rank", "offer_id")
    assert [record[::2] for record in sorted_records] == [
        row[::2] for row in ranked_rows
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_data, size):
    results = np.array(
        rows(models.recharge_segments(spark, str(sample_data / size))), float
    )
    log_features = np.log1p(results[:, 1:4].clip(min=0))
    segments = results[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_segments_are_independent_of_shuffle_partitioning(spark, sample_lake):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    other_session.conf.set("spark.sql.adaptive.enabled", False)
    expected = rows(models.recharge_segments(spark, sample_lake))
    assert rows(models.recharge_segments(other_session, sample_lake)) == expected


def test_identical_subscribers_share_a_segment(spark, lake):
    lake.add(
        "recharges",
        [
            {"recharge_id": n, "subscriber_id": n, "ts": jan_timestamp(30)}
            for n in (1, 2)
        ],
    )
    assert rows(models.recharge_segments(spark, lake.root)) == [
        (1, 1, 1, 0, 0),
        (2, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize("name", models.__all__)
def test_model_returns_no_rows_for_empty_lake(spark, empty_lake, name):
    assert rows(getattr(models, name)(spark, empty_lake)) == []


@pytest.mark.parametrize("which_lake", ["sample_lake", "awkward_lake"])
def test_status_projection_matches_transition_matrix_powers(request, spark, which_lake):
    lake_dir = request.getfixturevalue(which_lake)
    snapshots_by_market = defaultdict(lambda: defaultdict(dict))
    load_order_query = """
        SELECT row_id, market, dt, subscriber_id, upper(trim(status, ' '))
        FROM subscriber_snapshots"""
    for _, market, day, subscriber, status in sql_rows(lake_dir, load_order_query):
        snapshot = snapshots_by_market[market][day]
        if subscriber is not None:
            snapshot[subscriber] = STATES.index(
                status if status in NAMED_STATUSES else OTHER
            )

    expected = {}
    for market, snapshots in snapshots_by_market.items():
        transition_counts = np.zeros((5, 5))
        for day in snapshots.keys() & {day - timedelta(days=1) for day in snapshots}:
            next_snapshot = snapshots[day + timedelta(days=1)]
            for subscriber, state in snapshots[day].items():
                transition_counts[
                    state, next_snapshot.get(subscriber, STATES.index(GONE))
                ] += 1
        transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        initial_counts = np.bincount(
            list(snapshots[max(snapshots)].values()), minlength=5
        )
        for day_no in range(31):
            state_counts = initial_counts @ np.linalg.matrix_power(
                transition_matrix, day_no
            )
            expected |= {
                (market, day_no, state): state_counts[i]
                for i, state in enumerate(STATES)
            }

    projected_rows = rows(models.status_projection(spark, lake_dir))
    assert len(projected_rows) == len(expected)
    assert {row[:3]: row[3] for row in projected_rows} == pytest.approx(
        expected, rel=1e-9
    )


def test_status_without_outgoing_transitions_is_absorbing(spark, lake):
    lake.add_snapshot("FIXED", jan(1), {1: {}, 2: {}})
    lake.add_snapshot("FIXED", jan(2), {1: {}, 3: {"status": None}})
    day_two_df = models.status_projection(spark, lake.root).where("day_no = 2")
    expected = {"ACTIVE": 0.25, "SUSPENDED": 0, "BARRED": 0, OTHER: 1, GONE: 0.75}
    assert dict(rows(day_two_df, "status", "expected_subscribers")) == expected
