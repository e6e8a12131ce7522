from pyspark.sql import functions as F

from subscriber_mart.operators import freshness
from tests.support import jan_timestamp, create_df, jan, rows, values

# Keys are (src, tgt) watermarks as days in January; the expected date is the 30th. Values are the
# newer-first, newer-only and expected-first policy states, followed by caught_up and days_behind.
STATES = {
    (30, 29): (1, 1, 1, False, 1),
    (30, 30): (2, 0, 2, True, 0),
    (29, 29): (0, 0, 0, True, 0),
    (29, 27): (1, 1, 0, False, 2),
    (31, 30): (1, 1, 2, False, 1),
    (29, 30): (2, 0, 2, True, 0),
    (30, 31): (0, 0, 1, True, 0),
    (30, None): (1, 1, 1, False, None),
    (None, 30): (2, 0, 2, True, None),
    (None, None): (0, 0, 0, True, None),
}

# Expected action by (check time, state), for a check requested at 12:00 with a 15:00 deadline.
ACTIONS = {
    ("11:00", 1): "ERROR",
    ("12:00", 1): "ERROR",
    ("13:00", 1): "FULL",
    ("16:00", 1): "FULL",
    ("15:00", 0): "WAIT",
    ("15:01", 0): "DERIVED_ONLY",
    ("13:00", 2): "DERIVED_ONLY",
    ("16:00", 2): "DERIVED_ONLY",
    ("13:00", None): "ERROR",
    ("13:00", 3): "ERROR",
    ("16:00", None): "DERIVED_ONLY",
    ("16:00", 3): "DERIVED_ONLY",
}


def test_freshness_states_and_lag_for_watermark_pairs(spark):
    watermarks_df = create_df(
        spark, "src DATE, tgt DATE", [(jan(src), jan(tgt)) for src, tgt in STATES]
    )
    states_df = freshness.with_replication_lag(watermarks_df).select(
        F.dayofmonth("src"),
        F.dayofmonth("tgt"),
        freshness.freshness_newer_first(jan(30)),
        freshness.freshness_newer_only(),
        freshness.freshness_expected_first(jan(30)),
        "caught_up",
        "days_behind",
    )
    assert {row[:2]: row[2:] for row in rows(states_df)} == STATES


def test_assumed_lag_uses_default_watermark_for_empty_target(spark):
    watermarks_df = create_df(spark, "src DATE, tgt DATE", [(jan(31), None)])
    lag_df = freshness.with_replication_lag(watermarks_df, empty_target=jan(30))
    assert rows(lag_df, "caught_up", "days_behind", "assumed_days_behind") == [
        (False, None, 1)
    ]


def test_action_depends_on_check_time_and_state(spark):
    checks_df = create_df(
        spark,
        "clock STRING, state INT, requested_at TIMESTAMP, checked_at TIMESTAMP",
        [
            (
                check_time,
                state,
                jan_timestamp(31, "12:00"),
                jan_timestamp(31, check_time),
            )
            for check_time, state in ACTIONS
        ],
    )
    action_rows = rows(
        freshness.with_action(checks_df, "15:00"), "clock", "state", "action"
    )
    assert {
        (check_time, state): action for check_time, state, action in action_rows
    } == ACTIONS


def test_market_without_rows_has_null_watermark(spark):
    view_df = create_df(
        spark, "market STRING, dt DATE", [("A", jan(2)), ("A", jan(3)), ("C", jan(9))]
    )
    assert rows(freshness.get_market_watermarks(view_df, "dt", ["A", "B"])) == [
        ("A", jan(3)),
        ("B", None),
    ]


def test_join_watermarks_keeps_unmatched_feeds_from_both_sides(spark):
    source_df = create_df(
        spark, "feed STRING, watermark DATE", [("a", jan(3)), ("b", jan(4))]
    )
    target_df = create_df(
        spark, "feed STRING, watermark DATE", [("b", jan(2)), ("c", jan(1))]
    )
    assert rows(freshness.join_watermarks(source_df, target_df, ["feed"])) == [
        ("a", jan(3), None),
        ("b", jan(4), jan(2)),
        ("c", None, jan(1)),
    ]


def test_watermark_filter_keeps_only_valid_later_dates(spark):
    keys_df = create_df(
        spark, "key INT", [(20240129,), (20240130,), (99999999,), (None,)]
    )
    assert values(freshness.rows_after_watermark(keys_df, "key", jan(29)), "key") == [
        20240130
    ]
    assert values(freshness.rows_after_watermark(keys_df, "key", None), "key") == [
        20240129,
        20240130,
    ]
