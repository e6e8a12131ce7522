from datetime import UTC, date, datetime

from subscriber_mart.functions import days
from subscriber_mart.functions.text import normalize_code, clean_text
from subscriber_mart.functions.uris import split_uri, uri_directory
from subscriber_mart.sources import feeds
from tests.support import jan_timestamp, create_df, jan, money, rows


def assert_expression_results(
    spark, data_type: str, expression, expected: dict
) -> None:
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(rows(input_df.select("value", expression))) == expected


def test_parse_date_key_accepts_only_valid_eight_digit_dates(spark):
    invalid = [
        20240230,
        20230229,
        20241301,
        20240100,
        240130,
        0,
        -20240130,
        202401300,
        2**40,
        None,
    ]
    expected = {20240229: date(2024, 2, 29), 99991231: date.max} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, "BIGINT", days.parse_date_key("value"), expected)


def test_parse_date_key_accepts_decimals(spark):
    assert_expression_results(
        spark, "DECIMAL(12,2)", days.parse_date_key("value"), {money(20240130): jan(30)}
    )


def test_parse_date_requires_exact_format(spark):
    invalid = [
        "0000-00-00",
        "0000-01-01",
        "2024-1-30",
        "2024-0130",
        "2024-01-30\n",
        " 20240130",
    ]
    expected = {"2024-01-30": jan(30), "20240130": jan(30), "": None} | dict.fromkeys(
        invalid
    )
    assert_expression_results(spark, "STRING", days.parse_date("value"), expected)


def test_timestamp_parsers_use_utc_and_require_exact_format(spark):
    plain = "2024-01-30 23:59:59"
    iso = "2024-01-30T23:59:59Z"
    invalid = dict.fromkeys(
        ["2024-01-30", "2024-02-30 00:00:00", "2024-01-30 24:00:00"]
    )
    ts = jan_timestamp(30, "23:59:59")
    assert_expression_results(
        spark,
        "STRING",
        days.parse_utc_timestamp("value"),
        {plain: ts, iso: None} | invalid,
    )
    assert_expression_results(
        spark, "STRING", days.parse_iso_timestamp("value"), {iso: ts, plain: None}
    )


def test_formats_dates_as_iso_compact_and_date_key(spark):
    day = date(2024, 12, 30)
    assert_expression_results(
        spark, "DATE", days.format_date("value"), {day: "2024-12-30", None: None}
    )
    assert_expression_results(
        spark, "DATE", days.format_date("value", "compact"), {day: "20241230"}
    )
    assert_expression_results(spark, "DATE", days.to_date_key("value"), {day: 20241230})


def test_truncates_timestamps_to_utc_date_and_hour(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    expected = {
        jan_timestamp(30, "23:59:59.999999"): jan(30),
        jan_timestamp(31): jan(31),
        pre_epoch: pre_epoch.date(),
    }
    assert_expression_results(spark, "TIMESTAMP", days.to_utc_date("value"), expected)
    assert_expression_results(
        spark,
        "TIMESTAMP",
        days.truncate_to_utc_hour("value"),
        {jan_timestamp(30, "10:59"): jan_timestamp(30, "10:00")},
    )


def test_is_past_deadline_is_false_at_exact_deadline(spark):
    expected = {
        jan_timestamp(30, "15:00"): False,
        jan_timestamp(30, "15:00:00.000001"): True,
        jan_timestamp(31): False,
        None: None,
    }
    assert_expression_results(
        spark, "TIMESTAMP", days.is_past_deadline("value", "15:00"), expected
    )
    assert_expression_results(
        spark,
        "TIMESTAMP",
        days.is_past_deadline("value", "3:40"),
        {jan_timestamp(30, "03:41"): True},
    )


def test_text_cleaning_trims_only_spaces(spark):
    assert_expression_results(
        spark,
        "STRING",
        normalize_code("value"),
        {" año ": "AÑO", "  ": None, "\tx": "\tX"},
    )
    assert_expression_results(
        spark,
        "STRING",
        clean_text("value"),
        {" a  b\n ": "a  b\n", "": None, None: None},
    )


def test_splits_uris_without_decoding(spark):
    uris_df = create_df(
        spark, "uri STRING", [("store://Host/a b/c%20d.csv?x",), ("no-slash",)]
    )
    assert rows(uris_df.select(*split_uri("uri").values(), uri_directory("uri"))) == [
        (None, None, "no-slash", ""),
        ("Host", "a b/c%20d.csv?x", "c%20d.csv?x", "store://Host/a b/"),
    ]


def test_feed_builds_object_key_for_date(spark):
    partitioned_keys = {jan(5): "feedback/dt=2024-01-05/collections_20240105.csv"}
    flat_keys = {jan(5): "feedback/onboarding_20240105.csv"}
    assert_expression_results(
        spark, "DATE", feeds.COLLECTIONS.key_on("value"), partitioned_keys
    )
    assert_expression_results(
        spark, "DATE", feeds.ONBOARDING.key_on("value"), flat_keys
    )
