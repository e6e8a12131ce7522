"""Provider file feed definitions: the key template and fields of each feed."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.days import DateLike, format_date, parse_date
from subscriber_mart.functions.uris import uri_key
from subscriber_mart.operators.rows import with_columns_evaluated_once

# A field has the same type in every feed.
FIELD_TYPES = {
    "account_id": "bigint",
    "balance": "decimal(12,2)",
    "campaign_id": "bigint",
    "code": "string",
    "dt": "date",
    "marker_dt": "date",
    "offer_id": "bigint",
    "plan_id": "bigint",
    "promised_amount": "decimal(12,2)",
    "record_id": "bigint",
    "remark": "string",
    "response_id": "bigint",
    "score": "decimal(3,2)",
    "score_id": "bigint",
    "scored_at": "timestamp",
    "status": "string",
    "subscriber_id": "bigint",
    "ts": "timestamp",
}


@dataclass(frozen=True)
class Feed:
    """A series of files that share a schema.

    ``key`` is a path template relative to the host. Its placeholders are ``<feed>`` for the feed
    name, ``<yyyy-MM-dd>`` and ``<yyyyMMdd>`` for the file date, and ``<name>`` for any file name.
    """

    name: str
    key: str
    fields: tuple[str, ...]

    @property
    def folder(self) -> str:
        return self.key.partition("/")[0]

    def key_on(self, file_date: DateLike) -> Column:
        """Return the key of the feed's file for ``file_date``."""
        key = F.lit(self.key.replace("<feed>", self.name))
        for placeholder, style in (("<yyyy-MM-dd>", "iso"), ("<yyyyMMdd>", "compact")):
            if placeholder in self.key:
                key = F.replace(key, F.lit(placeholder), format_date(file_date, style))
        return key

    def key_pattern(self, file_date: date | None = None) -> str:
        """Return a regex matching the feed's keys for ``file_date``, or any date if omitted."""
        substitutions = {
            "<feed>": self.name,
            "<name>": "[^/]+",
            "<yyyy-MM-dd>": file_date.isoformat() if file_date else r"\d{4}-\d\d-\d\d",
            "<yyyyMMdd>": (
                file_date.isoformat().replace("-", "") if file_date else r"\d{8}"
            ),
        }
        parts = re.split("(<.*?>)", self.key)
        return "".join(substitutions.get(part, re.escape(part)) for part in parts)

    def owns(self, key: Column, file_date: Column) -> Column:
        """Return whether ``key`` matches this feed, given the ``file_date`` in its file name."""
        prefix, wildcard, suffix = self.key.partition("<name>")
        if wildcard:
            return key.rlike(rf"\A{re.escape(prefix)}[^/]+{re.escape(suffix)}\z")
        return key == self.key_on(file_date)


_DATED_KEY_TEMPLATE = "feedback/dt=<yyyy-MM-dd>/<feed>_<yyyyMMdd>.csv"
_FLAT_KEY_TEMPLATE = "feedback/<feed>_<yyyyMMdd>.csv"

_CALL_RESPONSE_FIELDS = (
    "response_id",
    "subscriber_id",
    "campaign_id",
    "code",
    "ts",
    "remark",
)
_CALL_RECORD_FIELDS = ("record_id", "subscriber_id", "campaign_id", "ts")
_COLLECTION_FIELDS = (
    "subscriber_id",
    "response_id",
    "ts",
    "code",
    "campaign_id",
    "promised_amount",
)
_SUBSCRIBER_FIELDS = (
    "subscriber_id",
    "account_id",
    "dt",
    "plan_id",
    "status",
    "balance",
    "remark",
)
_SCORE_FIELDS = ("score_id", "subscriber_id", "score", "scored_at")

CALLME_PRIOR = Feed("callme_prior", _DATED_KEY_TEMPLATE, _CALL_RESPONSE_FIELDS)
CALLME_POST = Feed("callme_post", _DATED_KEY_TEMPLATE, _CALL_RESPONSE_FIELDS)
CALLME_PRIOR_RECORDS = Feed(
    "callme_prior_records", _DATED_KEY_TEMPLATE, _CALL_RECORD_FIELDS
)
CALLME_POST_RECORDS = Feed(
    "callme_post_records", _DATED_KEY_TEMPLATE, _CALL_RECORD_FIELDS
)
COLLECTIONS = Feed("collections", _DATED_KEY_TEMPLATE, _COLLECTION_FIELDS)
COLLECTIONS_POSTPAID = Feed(
    "collections_postpaid", _DATED_KEY_TEMPLATE, _COLLECTION_FIELDS
)
ONBOARDING = Feed(
    "onboarding", _FLAT_KEY_TEMPLATE, ("response_id", "subscriber_id", "ts", "code")
)
SNAPSHOT_EXTRACTS = Feed("snapshots", "snapshots/<name>.csv", _SUBSCRIBER_FIELDS)
DATE_MARKERS = Feed("markers", "markers/<name>.csv", ("marker_dt",))
OFFERS = Feed("offers", "offers/offers.csv", ("subscriber_id", "offer_id", "score"))
SCORES = Feed("scores", "scores/scores_<yyyyMMdd>.jsonl", _SCORE_FIELDS)

CALL_RESPONSE_FEEDS = (CALLME_PRIOR, CALLME_POST)
CALL_RECORD_FEEDS = (CALLME_PRIOR_RECORDS, CALLME_POST_RECORDS)
FIXED_RESPONSE_FEEDS = (*CALL_RESPONSE_FEEDS, COLLECTIONS, ONBOARDING)
RESPONSE_FEEDS = (*FIXED_RESPONSE_FEEDS, COLLECTIONS_POSTPAID)
FEEDBACK_FEEDS = {feed.name: feed for feed in (*RESPONSE_FEEDS, *CALL_RECORD_FEEDS)}


def match_feed_files(files_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Return the rows whose ``uri`` matches one of ``feeds``, adding ``feed`` and ``file_dt``.

    A file in the wrong date partition or with the wrong extension matches no feed.
    """
    date_str = F.regexp_extract("uri", r"_(\d{8})\.\w+\z", 1)
    parsed_df = files_df.withColumns(
        {"_key": uri_key("uri"), "_day": parse_date(date_str)}
    )
    key, file_date = F.col("_key"), F.col("_day")
    feed_name = F.coalesce(
        *(F.when(feed.owns(key, file_date), feed.name) for feed in feeds)
    )
    tagged_df = with_columns_evaluated_once(
        parsed_df, {"feed": feed_name, "file_dt": file_date}
    )
    return tagged_df.filter(F.isnotnull("feed")).drop("_key", "_day")
