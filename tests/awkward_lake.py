"""Generate a small synthetic test lake covering the edge cases that the table schemas allow.

Values are sampled from small sets, so ties, duplicates and nulls are common, and timestamps fall
on and next to every boundary that the jobs use.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from subscriber_mart.sources import feeds
from tests.support import LakeBuilder, jan_timestamp, jan, money

MARKETS = ["FIXED", "POSTPAID", "PREPAID"] * 5 + ["prepaid", "POSTPAID ", "", "M2M/IoT"]
SNAPSHOT_DAYS = [
    *(date(2023, 10, 31), date(2023, 11, 15), date(2023, 11, 30), date(2023, 12, 31)),
    *map(jan, (1, 14, 15, 21, 23, 24, 25, 28, 29, 30, 31)),
    date(2024, 2, 1),
]
EVENT_DAYS = [
    *(date(2023, 11, 1), date(2023, 11, 2), date(2023, 12, 30), date(2023, 12, 31)),
    *map(jan, (1, 2, 3, 14, 15, 17, 23, 24, 25, 27, 28, 29, 30, 30, 31)),
    date(2024, 2, 2),
]
TIMES_OF_DAY = [
    time(0),
    time(0, 0, 0, 1),
    time(6),
    time(12),
    time(15),
    time(15, 0, 0, 1),
    time.max,
]
DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 0, 1, 30, 72, 500)] + [
    timedelta(hours=72, microseconds=1)
]
STATUSES = [
    *["ACTIVE"] * 6,
    *(" active ", "Suspended", "BARRED", "PENDING", "\tACTIVE", "", " ", None),
]
CODES = ["ACCEPTED", " accepted", "PROMISED", "Paid ", "  ", "", None]
TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        'say "hi"',
        '""',
        "back\\",
        '\\"',
        "año 回線 📶",
    ),
    *("#note", "NULL", "\\N", "'", "\ttab\t", "nul\0,", "long " * 2_000),
]
MULTILINE_TEXTS = ["two\nlines", "\n", "dos\r\nend", "mac\rend\r", '"\n"']
BAD_DAY_KEYS = [None, 0, -20240130, 240130, 20240230, 20241301, 99999999, 202401300]
BAD_CELLS = [
    "12x4",
    "n/a",
    " ",
    "-",
    "1.2.3",
    "9" * 20,
    "2024-02-30",
    "2024-01-30 25:00:00",
]


def write_edge_case_lake(lake_dir: Path, seed: int) -> str:
    lake = LakeBuilder(lake_dir)
    generator = _EdgeCaseGenerator(seed)
    lake.add("subscriber_snapshots", generator.snapshots())
    lake.add("published_view", generator.published_view())
    lake.add("rate_plans", [generator.plan_version(index) for index in range(16)])
    lake.add("recharges", generator.with_copies(generator.recharge, 400))
    lake.add("account_events", generator.with_copies(generator.account_event, 600))
    lake.add("mail_events", generator.with_copies(generator.mail_event, 2_000))
    lake.add("response_history", generator.with_copies(generator.response, 300))
    lake.add("model_scores", generator.with_copies(generator.model_score, 150))
    lake.add("offer_scores", generator.with_copies(generator.offer_score, 700))
    lake.add("feed_loads", [generator.feed_load(index) for index in range(400)])
    lake.add("freshness_checks", [generator.check(index) for index in range(300)])
    lake.add("delivery_lines", generator.delivery_lines())
    return lake.root


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def number(self, limit: int) -> int | None:
        return None if self.chance(0.08) else self.random.randrange(-1, limit)

    def subscriber(self) -> int | None:
        """Return a subscriber id, skewed so that one hot key gets about a third of all rows."""
        return 7 if self.chance(1 / 3) else self.number(24)

    def amount(self):
        return self.pick([None, *map(money, (0, 5, 5, 10.01, -5, 20, "9999999999.99"))])

    def score(self):
        return self.pick([None, *map(money, (0, 0.1, 0.5, 0.5, 0.99, 1, -0.2, 9.99))])

    def instant(self) -> datetime:
        return datetime.combine(self.pick(EVENT_DAYS), self.pick(TIMES_OF_DAY), UTC)

    def optional_instant(self) -> datetime | None:
        return None if self.chance(0.08) else self.instant()

    def day_key(self, day: date) -> int | None:
        if self.chance(0.1):
            return self.pick(BAD_DAY_KEYS)
        return int(f"{day - timedelta(days=self.pick([0] * 9 + [1])):%Y%m%d}")

    def with_copies(self, make_record, num_records: int) -> list[dict]:
        records = [make_record(index) for index in range(num_records)]
        records += self.random.choices(records, k=num_records // 4)
        self.random.shuffle(records)
        return records

    def snapshots(self) -> list[dict]:
        days_by_market = {
            market: self.random.sample(SNAPSHOT_DAYS, 12) for market in MARKETS
        }
        null_key_days = {
            market: self.pick(days) for market, days in days_by_market.items()
        }

        def make_snapshot(row_id: int) -> dict:
            market = self.pick(MARKETS)
            day = self.pick(days_by_market[market])
            return {
                "row_id": row_id,
                "subscriber_id": (
                    None if day == null_key_days[market] else self.subscriber()
                ),
                "account_id": self.number(40),
                "contact_id": self.number(300),
                "market": market,
                "dt": day,
                "snap_key": self.day_key(day),
                "plan_id": self.number(7),
                "status": self.pick(STATUSES),
                "balance": self.amount(),
                "usage_mb": self.number(5_000),
                "district": self.pick(TEXTS[:-1]),
                "activated_on": self.pick([None, date(1999, 1, 1), *SNAPSHOT_DAYS]),
                "remark": self.pick(TEXTS + MULTILINE_TEXTS),
            }

        return self.with_copies(make_snapshot, 1_600)

    def published_view(self) -> list[dict]:
        dates = {market: self.pick([jan(27), jan(29), jan(30)]) for market in MARKETS}
        return [
            {
                "market": market,
                "subscriber_id": subscriber_id,
                "account_id": self.number(40),
                "data_dt": day - timedelta(days=self.pick([0, 0, 0, 3])),
                "plan_id": self.number(7),
                "status": self.pick(STATUSES + ["año"]),
                "balance": self.amount(),
                "first_seen": self.pick([None, date(2020, 1, 1), date(2024, 3, 1)]),
            }
            for market, day in dates.items()
            for subscriber_id in self.random.sample(range(-1, 28), 18)
        ]

    def plan_version(self, version_id: int) -> dict:
        return {
            "version_id": version_id,
            "plan_id": self.pick([0, 1, 2, 3, 4, 9]),
            "valid_from": self.pick(
                [date(2023, 1, 1), jan(15), jan(31), date(2024, 2, 1)]
            ),
            "market": self.pick([None, *MARKETS]),
            "plan_name": self.pick(TEXTS[:5]),
            "family": self.pick([None, "", "Basic", "basic"]),
            "fee": self.amount(),
        }

    def recharge(self, recharge_id: int) -> dict:
        ts = self.instant()
        return {
            "recharge_id": recharge_id,
            "subscriber_id": self.subscriber() if ts.year < 2024 else self.number(12),
            "day_key": self.day_key(ts.date()),
            "ts": ts,
            "amount": self.amount(),
            "offer_id": self.number(6),
            "arrived_at": ts + self.pick(DELAYS),
        }

    def account_event(self, event_id: int) -> dict:
        ts = self.optional_instant()
        return {
            "event_id": event_id,
            "subscriber_id": self.subscriber(),
            "kind": self.pick(
                ["LOWBALANCE", "TOPUP"] * 3 + ["ADJUSTMENT", "topup", "", None]
            ),
            "amount": self.amount(),
            "ts": ts,
            "arrived_at": (ts or self.instant()) + self.pick(DELAYS),
        }

    def mail_event(self, event_id: int) -> dict:
        return {
            "event_id": event_id,
            "subscriber_id": self.subscriber(),
            "market": self.pick(MARKETS),
            "campaign_id": self.number(2),
            "kind": self.pick(
                ["SENT", "sent", "OPEN", " Open ", "CLICK", "BOUNCE", " ", None]
            ),
            "ts": self.instant(),
        }

    def response(self, index: int) -> dict:
        feed_names = [feed.name for feed in feeds.RESPONSE_FEEDS] + [
            "Collections_Postpaid"
        ]
        return {
            "response_id": index // len(feed_names),
            "feed": feed_names[index % len(feed_names)],
            "subscriber_id": self.subscriber(),
            "campaign_id": self.number(2),
            "code": self.pick(CODES),
            "ts": self.optional_instant(),
        }

    def model_score(self, score_id: int) -> dict:
        return {
            "score_id": score_id,
            "subscriber_id": self.subscriber(),
            "score": self.score(),
            "scored_at": self.optional_instant(),
        }

    def offer_score(self, _index: int) -> dict:
        return {
            "subscriber_id": self.subscriber(),
            "offer_id": self.number(6),
            "score": self.score(),
            "batch_dt": self.pick(
                [date(2023, 10, 1), jan(17), jan(23), jan(31), date(2024, 2, 2)]
            ),
        }

    def feed_load(self, load_id: int) -> dict:
        day = jan(self.random.randint(20, 31))
        invalid_dates = [
            None,
            "",
            "0000-00-00",
            "2024-02-30",
            f" {day}",
            f"{day}\n",
            "2024-0130",
        ]
        return {
            "load_id": load_id,
            "feed": self.pick(
                ["busy"] * 12 + ["Busy", "busy ", "", f"rare{self.number(30)}"]
            ),
            "side": self.pick(["SOURCE", "TARGET"] * 4 + ["source"]),
            "data_day": self.pick([f"{day}", f"{day:%Y%m%d}"] * 12 + invalid_dates),
            "loaded_at": datetime.combine(day, self.pick(TIMES_OF_DAY), UTC)
            + self.pick(DELAYS[:5]) * 24,
            "rows_loaded": self.pick(
                [None, -1, 0, 49, 50, 100, 100, 100, 101, 200, 201]
            ),
        }

    def check(self, check_id: int) -> dict:
        requested_at = self.instant()
        checked_at = datetime.combine(requested_at.date(), self.pick(TIMES_OF_DAY), UTC)
        return {
            "check_id": check_id,
            "feed": self.pick(["base", "Base", ""]),
            "requested_at": requested_at,
            "checked_at": self.pick(
                [None, checked_at, checked_at, checked_at + timedelta(days=1)]
            ),
            "succeeded": self.pick([True, True, False, None]),
            "state": self.number(4),
        }

    def delivery_lines(self) -> list[dict]:
        feeds_by_uri = {
            f"store://one.example/{key}": feed for key, feed in self.keys([25, 30, 31])
        }
        feeds_by_uri |= {
            f"store://Two_2.example/{key}": feed for key, feed in self.keys([31])
        }
        for invalid_uri in (
            "offers.csv",
            "store:///offers/offers.csv",
            "ftp://x/offers/offers.csv",
        ):
            feeds_by_uri[invalid_uri] = feeds.OFFERS

        times = [
            jan_timestamp(25, "15:00"),
            jan_timestamp(30, "15:00:00.000001"),
            jan_timestamp(31, "09:00"),
            jan_timestamp(31, "15:00"),
        ]
        return [
            {
                "uri": uri,
                "delivered_at": delivered_at,
                "line_no": line_no,
                "line_text": text,
            }
            for uri, feed in feeds_by_uri.items()
            for delivered_at in self.random.sample(
                times, self.pick([0, 1, 1, 1, 1, 1, 2, 2])
            )
            for line_no, text in enumerate(self.file(feed), 1)
            if not self.chance(0.03)
        ]

    def keys(self, days: list[int]):
        for feed in feeds.FEEDBACK_FEEDS.values():
            for day in map(jan, days):
                partition_dir = "" if feed is feeds.ONBOARDING else f"dt={day}/"
                yield f"feedback/{partition_dir}{feed.name}_{day:%Y%m%d}.csv", feed
        yield "feedback/dt=2024-01-30/callme_post_20240131.csv", feeds.CALLME_POST
        yield "feedback/dt=2024-01-31/callme_post_20240131.csv.tmp", feeds.CALLME_POST
        yield "feedback/dt=2024-02-30/callme_post_20240230.csv", feeds.CALLME_POST
        yield "feedback/dt=2024-01-31/onboarding_20240131.csv", feeds.ONBOARDING
        yield "old/feedback/onboarding_20240131.csv", feeds.ONBOARDING
        for name in ("fixed", "a b+c%20*", "año", "回線" * 25, "x.csv", "_hidden"):
            yield f"snapshots/{name}.csv", feeds.SNAPSHOT_EXTRACTS
            yield f"markers/{name}.csv", feeds.DATE_MARKERS
        for name in ("offers.csv", "Offers.csv", "zz.txt"):
            yield f"offers/{name}", feeds.OFFERS
        for day in ("20240129", "20240130", "2024013"):
            yield f"scores/scores_{day}.jsonl", feeds.SCORES

    def file(self, feed: feeds.Feed) -> list[str]:
        if feed is feeds.SCORES:
            return [self.score_line() for _ in range(60)]
        num_lines = 150 if feed is feeds.OFFERS else self.pick([0, 25, 25, 25, 25])
        header = self.pick(["", "id,value", self.csv_line(feed)])
        lines = [self.csv_line(feed) for _ in range(num_lines)]
        return [header, *lines, *lines[:2]]

    def csv_line(self, feed: feeds.Feed) -> str:
        cells = [self.cell(field) for field in feed.fields]
        if self.chance(0.12):
            cells = self.pick(
                [[], [" "], cells[:-1], [*cells, ""], [*cells, "surplus"]]
            )
        return ",".join(map(self.quoted, cells))

    def quoted(self, cell: str) -> str:
        needs_quotes = "," in cell or '"' in cell or self.chance(0.1)
        return '"' + cell.replace('"', '""') + '"' if needs_quotes else cell

    def cell(self, field: str) -> str:
        if self.chance(0.03):
            return self.pick(BAD_CELLS)
        value = {
            "subscriber_id": self.subscriber(),
            "response_id": self.number(90),
            "campaign_id": self.number(2),
            "code": self.pick(CODES),
            "status": self.pick(STATUSES),
            "remark": self.pick(TEXTS),
            "ts": self.pick([None, *[f"{self.instant():%Y-%m-%d %H:%M:%S}"] * 9]),
            "dt": self.pick(SNAPSHOT_DAYS),
            "marker_dt": self.pick(
                [None, "0000-00-00", "20240130", *SNAPSHOT_DAYS[:6]]
            ),
            "balance": self.amount(),
            "promised_amount": self.pick([self.amount(), "7", "7.5", "1" * 11]),
            "score": self.pick([self.score()] * 9 + ["10.00"]),
        }.get(field, self.number(6))
        return "" if value is None else str(value)

    def score_line(self) -> str:
        record = {
            "scored_at": f"{self.instant():%Y-%m-%dT%H:%M:%SZ}",
            "score_id": self.number(5),
            "subscriber_id": self.subscriber(),
            "score": self.pick([None, 0, 0.1, 0.29, 0.57, 1]),
        }
        if self.chance(0.25):
            edge_case_values = [None, "", "1", "n/a", True, [1], {"a": 1}, 10.5, 10**20]
            record[self.pick([*record, "other"])] = self.pick(edge_case_values)
        if self.chance(0.1):
            del record[self.pick(list(record))]
        line = json.dumps(record)
        malformed_lines = [
            "",
            " ",
            "null",
            "7",
            f"[{line}]",
            line[:-1],
            line * 2,
            f"{line},{line}",
        ]
        malformed_lines += [
            f"{line}]}}",
            f"{line}}}",
            f'{line}, "x": 1',
            line.replace('"', "'"),
        ]
        return self.pick(malformed_lines) if self.chance(0.2) else line
