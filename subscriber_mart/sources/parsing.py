"""Parse the raw lines of delivered files into typed rows.

Lines are parsed individually with ``from_csv`` and ``from_json``, so every row keeps its source
file, line number and raw text. Invalid lines are flagged rather than dropped: ``reject_reason``
describes the error, and is null for valid lines.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.days import (
    parse_iso_date,
    parse_iso_timestamp,
    parse_utc_timestamp,
)
from subscriber_mart.operators.rows import with_columns_evaluated_once
from subscriber_mart.sources.feeds import FIELD_TYPES, Feed

# Embedded quotes are escaped by doubling, and backslashes are literal. Without the second option
# the parser treats NUL characters in quoted fields as escapes and drops them.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CORRUPT_RECORD_COLUMN = "_unreadable"
_MAX_FIELDS = 20_000
# Matches a first field with no embedded quotes or commas, which is sufficient for a date.
_FIRST_FIELD_PATTERN = r'\A("[^",]*"|[^",]*)(?:,|\r?\z)'
_CSV_OPTIONS = {
    **QUOTE_ESCAPE_OPTIONS,
    "maxColumns": str(_MAX_FIELDS),
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Spark would coerce a JSON string to a decimal and a JSON number to a timestamp. Both are invalid
# here, so read the score as a double and the timestamp as a string, then convert them.
_SCORE_JSON_SCHEMA = (
    "STRUCT<score_id: BIGINT, subscriber_id: BIGINT, score: DOUBLE, scored_at: STRING>"
)


def is_csv_data() -> Column:
    """True for the non-empty lines of a CSV file, excluding the header."""
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def is_json_data() -> Column:
    """True for the non-empty lines of a JSON Lines file, which has no header."""
    return F.col("line_text") != ""


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnull("reject_reason"))


def filter_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.isnotnull("reject_reason"))


def parse_csv(
    lines: DataFrame, feeds: Sequence[Feed], required: Sequence[str] = ()
) -> DataFrame:
    """Parse each CSV data line into a row, using the schema of the line's ``feed``.

    The result has the fields of all ``feeds``; fields absent from a line's feed are null. A line
    is rejected if it has the wrong number of fields, a value that is invalid for its field's type,
    or a null in a ``required`` field.
    """
    feed_names_by_fields = defaultdict(list)
    for feed in feeds:
        feed_names_by_fields[feed.fields].append(feed.name)

    structs, paths_by_field = {}, defaultdict(list)
    for fields, feed_names in feed_names_by_fields.items():
        struct_name, struct_fields = f"_{feed_names[0]}", (
            *fields,
            _CORRUPT_RECORD_COLUMN,
        )
        schema = ", ".join(f"{field_name} STRING" for field_name in struct_fields)
        should_parse = F.col("feed").isin(feed_names) & ~_is_too_wide()
        structs[struct_name] = F.when(
            should_parse, F.from_csv("line_text", schema, _CSV_OPTIONS)
        )
        for field_name in struct_fields:
            paths_by_field[field_name].append(f"{struct_name}.{field_name}")

    is_corrupt = (
        F.coalesce(*paths_by_field.pop(_CORRUPT_RECORD_COLUMN)).isNotNull()
        | _is_too_wide()
    )
    raw_values = {field: F.coalesce(*paths) for field, paths in paths_by_field.items()}
    values = {
        field: _parse_as_type(text, FIELD_TYPES[field])
        for field, text in raw_values.items()
    }
    reason = F.coalesce(
        F.when(is_corrupt, "wrong number of fields"),
        _first_field_error(raw_values, required),
    )
    typed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines.filter(is_csv_data()), structs), values
    )
    return typed.withColumn("reject_reason", reason).drop(*structs)


def parse_scores(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line of the score files into a row. Only ``score`` is optional."""
    # Spark ignores anything after a line's first JSON value. Wrap the line to detect trailing text.
    wrapped_json = F.concat(
        F.lit('{"records": ['), "line_text", F.lit('], "whole": true}')
    )
    schema = f"records ARRAY<{_SCORE_JSON_SCHEMA}>, whole BOOLEAN, {_CORRUPT_RECORD_COLUMN} STRING"
    parsed = with_columns_evaluated_once(
        lines.filter(is_json_data()),
        {"_json": F.from_json(wrapped_json, schema, _JSON_OPTIONS)},
    )

    record = F.get("_json.records", 0)
    values = {
        "score_id": record["score_id"],
        "subscriber_id": record["subscriber_id"],
        "score": record["score"].try_cast(FIELD_TYPES["score"]),
        "scored_at": parse_iso_timestamp(record["scored_at"]),
    }
    is_single_value = F.isnotnull("_json.whole") & (F.array_size("_json.records") == 1)
    is_corrupt = F.isnotnull(f"_json.{_CORRUPT_RECORD_COLUMN}") | ~is_single_value
    reason = F.coalesce(
        F.when(is_corrupt, "not one score object"),
        _first_field_error(
            {field: record[field] for field in ("score", "scored_at")},
            required=("score_id", "subscriber_id", "scored_at"),
        ),
    )
    return (
        with_columns_evaluated_once(parsed, values)
        .withColumn("reject_reason", reason)
        .drop("_json")
    )


def parse_date_markers(lines: DataFrame) -> DataFrame:
    """Parse each marker file's first data cell as ``marker_dt``, null if it is not a valid date."""
    first_lines = lines.groupBy("uri", "delivered_at").agg(
        F.min_by("line_text", F.when(is_csv_data(), F.col("line_no"))).alias(
            "line_text"
        )
    )
    first_field = F.regexp_extract("line_text", _FIRST_FIELD_PATTERN, 1)
    first_cell = F.from_csv(first_field, "cell STRING", _CSV_OPTIONS)["cell"]
    return first_lines.select(
        "uri", "delivered_at", parse_iso_date(first_cell).alias("marker_dt")
    )


def _is_too_wide() -> Column:
    """True for lines over ``maxColumns``, where Spark fails the job instead of flagging them."""
    delimiter_count = F.regexp_count(
        F.regexp_replace("line_text", '"[^"]*"', ""), F.lit(",")
    )
    return (F.octet_length("line_text") >= _MAX_FIELDS) & (
        delimiter_count >= _MAX_FIELDS
    )


def _parse_as_type(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_iso_date(text)
    if data_type == "timestamp":
        return parse_utc_timestamp(text)
    fraction_pattern = r"(\.\d{1,2})?" if data_type.startswith("decimal") else ""
    return F.when(text.rlike(rf"\A-?\d+{fraction_pattern}\z"), text.try_cast(data_type))


def _first_field_error(
    raw_values: dict[str, Column], required: Sequence[str]
) -> Column:
    """Return the error for the first unparseable field, or else the first missing required one."""
    invalid = [
        F.when(raw_value.isNotNull() & F.isnull(field), f"invalid {field}")
        for field, raw_value in raw_values.items()
    ]
    missing = [F.when(F.isnull(field), f"missing {field}") for field in required]
    return F.coalesce(*invalid, *missing)
