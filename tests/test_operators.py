"""Compare the operators optimized for scale with naive reference implementations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from subscriber_mart.errors import DataQualityError
from subscriber_mart.operators.history import stage_after, build_validity_ranges
from subscriber_mart.operators.households import connected_components
from subscriber_mart.operators.joins import (
    HOT_KEY_ROWS,
    as_of_join,
    broadcast_if_small,
    find_hot_keys,
    filter_by_keys,
    salted_left_join,
)
from subscriber_mart.operators.profiles import build_subscriber_view
from subscriber_mart.operators.ranking import rank_by_value
from subscriber_mart.operators.rows import (
    get_latest_per_key,
    require_matching_row_counts,
    require_unique,
)
from tests.support import jan_timestamp, create_df, jan, money, rows

OBSERVATIONS_SCHEMA = "market STRING, subscriber_id BIGINT, dt DATE, status STRING"


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("time_type", ["DATE", "TIMESTAMP"])
def test_as_of_join_matches_brute_force_search(uncoalesced, time_type, forward, strict):
    spark = uncoalesced
    choice = random.Random(3).choice
    if time_type == "DATE":
        times = [jan(day) for day in range(1, 25)]
    else:
        hours = [
            jan_timestamp(1) + timedelta(hours=hour)
            for hour in (0, 1, 2, 3, 7, 8, 50, 51)
        ]
        times = [
            hour + timedelta(microseconds=offset)
            for hour in hours
            for offset in (-1, 0, 1)
        ]
    keys, times = [None, 1, 2, 3], [None, *times]
    left = [(row_id, choice(keys), choice(times)) for row_id in range(300)]
    right = {
        (choice(keys), choice(times)): choice([None, value, value])
        for value in range(45)
    }

    def find_as_of_value(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (right_time, value)
            for (right_key, right_time), value in right.items()
            if right_key == key and right_time is not None and value is not None
            if (right_time >= time if forward else right_time <= time)
            if not (strict and right_time == time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    joined_df = as_of_join(
        create_df(spark, f"number INT, key INT, asked {time_type}", left),
        create_df(
            spark,
            f"key INT, since {time_type}, value INT",
            [(*k, v) for k, v in right.items()],
        ),
        ["key"],
        "asked",
        "since",
        forward=forward,
        strict=strict,
    )
    assert rows(joined_df) == [
        (row_id, key, time, find_as_of_value(key, time)) for row_id, key, time in left
    ]


def test_salted_join_on_hot_key_matches_regular_left_join(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 10 != 1, F.col("id") % 50
    )
    skewed_df = spark.range(3_000).withColumn("key", join_key)
    lookup_df = spark.range(25).select(
        F.col("id").alias("key"), (F.col("id") + 100).alias("found")
    )

    hot_keys = find_hot_keys(skewed_df, "key", min_rows=500)
    assert hot_keys == [0]
    assert rows(salted_left_join(skewed_df, lookup_df, "key", hot_keys)) == rows(
        skewed_df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(9, False), (10, True)])
def test_broadcasts_only_tables_within_row_limit(spark, capsys, max_rows, is_broadcast):
    df = broadcast_if_small(spark.range(10), max_rows)
    df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert rows(df) == rows(spark.range(10))


@pytest.mark.parametrize("max_keys", [0, 100])
def test_filter_by_keys_returns_same_rows_via_predicate_or_join(spark, max_keys):
    all_rows = [
        (market, jan(day)) for market in (None, "A", "B") for day in (None, 1, 2)
    ]
    selected_keys = [(None, jan(1)), ("A", None), ("A", jan(2)), ("B", None)]
    filtered_df = filter_by_keys(
        create_df(spark, "market STRING, dt DATE", all_rows),
        create_df(spark, "market STRING, dt DATE", selected_keys * 2),
        max_keys,
    )
    assert rows(filtered_df) == selected_keys


def test_get_latest_per_key_returns_entire_row_including_nulls(spark):
    versions_df = create_df(
        spark, "key INT, n INT, a INT, b STRING", [(1, 1, 5, "x"), (1, 2, None, None)]
    )
    assert rows(get_latest_per_key(versions_df, ["key"], ["n"])) == [(1, 2, None, None)]


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain_edges = [(node, node + 1) for node in range(600)]
    leaf_nodes = range(1_000, 1_000 + HOT_KEY_ROWS)
    star_edges = [(999, node) for node in leaf_nodes]
    edges_df = create_df(
        spark, "a BIGINT, b BIGINT", [*chain_edges, *star_edges, (-1, -2), (-2, -1)]
    )

    components = {}
    for node, label in rows(connected_components(edges_df)):
        components.setdefault(label, []).append(node)
    assert sorted(components.values()) == [[-2, -1], [*range(601)], [999, *leaf_nodes]]
    assert all(label in nodes for label, nodes in components.items())


def test_ranks_are_exact_within_and_across_buckets(spark):
    rng = random.Random(5)
    amounts = [
        money(rng.choice([0.01, 10, rng.uniform(999, 1_010), 1e9])) for _ in range(400)
    ]
    ranked_df = rank_by_value(
        create_df(spark, "amount DECIMAL(12,2)", [(a,) for a in amounts]), "amount"
    )

    def build_expected_row(amount):
        cumulative_share = sum(other for other in amounts if other >= amount) / sum(
            amounts
        )
        rank = 1 + sum(other > amount for other in amounts)
        return amount, rank, len(amounts), pytest.approx(float(cumulative_share))

    assert rows(ranked_df) == [build_expected_row(amount) for amount in sorted(amounts)]


def test_validity_ranges_span_gaps_and_treat_null_as_a_value(spark):
    status_by_day = {1: "A", 2: "A", 9: "A", 10: None, 11: None, 12: "A"}
    observations_df = create_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [("M", 1, jan(day), s) for day, s in status_by_day.items()],
    )
    assert rows(
        build_validity_ranges(observations_df, ["status"]),
        "valid_from",
        "valid_to",
        "status",
    ) == [
        (jan(1), jan(10), "A"),
        (jan(10), jan(12), None),
        (jan(12), None, "A"),
    ]


def test_correction_can_revert_latest_change(spark):
    initial_df = create_df(
        spark, OBSERVATIONS_SCHEMA, [("M", 1, jan(1), "A"), ("M", 1, jan(2), "B")]
    )
    correction_df = create_df(
        spark, f"{OBSERVATIONS_SCHEMA}, row_id BIGINT", [("M", 1, jan(2), "A", 0)]
    )
    staged_df = stage_after(
        build_validity_ranges(initial_df, ["status"]), correction_df
    )
    assert rows(build_validity_ranges(staged_df, ["status"])) == [
        ("M", 1, jan(1), None, "A")
    ]


def test_subscriber_view_rejects_column_name_collisions(spark):
    base_df = create_df(spark, "subscriber_id BIGINT, score INT", [(1, 1)])
    with pytest.raises(ValueError, match="Score"):
        build_subscriber_view(base_df, base_df.withColumnRenamed("score", "Score"))


def test_quality_checks_detect_duplicate_keys_and_row_loss(spark):
    duplicates_df = create_df(spark, "subscriber_id BIGINT", [(4,), (4,), (5,)])
    with pytest.raises(DataQualityError, match="such as 4"):
        require_unique(duplicates_df)
    with pytest.raises(DataQualityError, match="lost 1 rows"):
        require_matching_row_counts(
            duplicates_df, duplicates_df.limit(1), duplicates_df.limit(1)
        )
