"""Helpers for dates, date keys and deadlines.

All dates are in UTC, regardless of the session time zone. Invalid date strings and keys parse to
null instead of failing the job.
"""

from datetime import UTC, date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import ColumnOrName, as_column

DateLike = ColumnOrName | date | None

SECONDS_PER_DAY = 86_400
DATE_FORMATS = {"iso": "yyyy-MM-dd", "compact": "yyyyMMdd"}

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def as_date(day: DateLike) -> Column:
    """Return a date column from a column, a column name, a Python date or ``None``."""
    if isinstance(day, ColumnOrName):
        return as_column(day)
    # A date literal would go through Java's legacy calendar, which fails on dates such as 0001-01-01.
    return F.lit(day and day.isoformat()).cast("date")


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def previous_month_end(day: date) -> date:
    return day.replace(day=1) - timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / width.total_seconds())


def to_utc_date(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(ts, timedelta(days=1)).cast("int"))


def truncate_to_utc_hour(ts: ColumnOrName) -> Column:
    return F.timestamp_seconds(time_bucket(ts, timedelta(hours=1)) * 3600)


def timestamp_at(day: DateLike, hh_mm: str) -> Column:
    """Return the timestamp for ``HH:MM`` UTC on ``day``."""
    time_of_day = datetime.strptime(hh_mm, "%H:%M")
    day_start = F.unix_date(as_date(day)).cast("long") * SECONDS_PER_DAY
    return F.timestamp_seconds(
        day_start + (time_of_day.hour * 3600 + time_of_day.minute * 60)
    )


def start_of_day(day: DateLike) -> Column:
    """Return the timestamp for 00:00 UTC on ``day``."""
    return timestamp_at(day, "00:00")


def before(ts: ColumnOrName, day: DateLike) -> Column:
    """Return true if ``ts`` is before the start of ``day``. A literal date allows predicate pushdown."""
    return as_column(ts) < start_of_day(day)


def in_lookback_window(ts: ColumnOrName, day: DateLike, lookback_days: int) -> Column:
    """Return true if ``ts`` falls in the ``lookback_days`` days before ``day`` (exclusive)."""
    return (
        as_column(ts) >= start_of_day(F.date_sub(as_date(day), lookback_days))
    ) & before(ts, day)


def is_past_deadline(ts: ColumnOrName, hh_mm: str) -> Column:
    """Return true if ``ts`` is strictly later than ``HH:MM`` on the same UTC date."""
    return as_column(ts) > timestamp_at(to_utc_date(ts), hh_mm)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def expected_latest_date(run_date: DateLike, lag_days: Column | int) -> Column:
    """Return the latest date that an on-time feed should contain on ``run_date``."""
    return F.date_sub(as_date(run_date), lag_days)


def days_behind(src: DateLike, tgt: DateLike) -> Column:
    """Return how many days ``tgt`` lags ``src``: 0 if it is ahead, null if either is null."""
    lag = F.datediff(as_date(src), as_date(tgt))
    return F.when(lag < 0, 0).otherwise(lag)


def watermark_or_default(watermark: DateLike, default: DateLike) -> Column:
    """Return a table's watermark (latest date), or ``default`` if it is null (empty table)."""
    return F.coalesce(as_date(watermark), as_date(default))


def format_date(day: DateLike, style: Literal["iso", "compact"] = "iso") -> Column:
    return F.date_format(as_date(day), DATE_FORMATS[style])


def to_date_key(day: DateLike) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` date key."""
    day = as_date(day)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def parse_date_key(key: ColumnOrName) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date key into a date."""
    int_key = as_column(key).try_cast("int")
    year = (int_key / 10_000).cast("int")
    month = (int_key / 100).cast("int") % 100
    day = int_key % 100
    zero = F.lit(0)
    day_start = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(int_key.between(10_000_000, 99_999_999), day_start.cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``yyyyMMdd`` format."""
    return parse_iso_date(
        F.regexp_replace(text, r"\A(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3")
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    text = as_column(text)
    ts = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN} {_TIME_PATTERN}\z"), ts)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-ddTHH:mm:ssZ`` format."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp"),
    )
