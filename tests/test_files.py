"""Test file ingestion and extracts. The malformed lines are synthetic test data."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from subscriber_mart import filesystem, plans, reports, streaming
from subscriber_mart.sinks import extracts
from subscriber_mart.sinks.raw_files import read_raw_files, write_raw_files
from subscriber_mart.sources import feeds
from subscriber_mart.sources.depot import FolderDepot
from subscriber_mart.sources.lake import DELIVERY_LINES
from subscriber_mart.sources.parsing import parse_csv, parse_scores
from tests.awkward_lake import MULTILINE_TEXTS, TEXTS
from tests.support import (
    HOST,
    SimulatedOutage,
    jan_timestamp,
    raise_outage,
    create_df,
    jan,
    money,
    rows,
    sql_rows,
    values,
)

LINE_COLUMNS = ["uri", "delivered_at", "line_no", "line_text"]


def lines_of(spark, feed: feeds.Feed, texts):
    numbered_lines = [
        (feed.name, line_no, text) for line_no, text in enumerate(texts, 2)
    ]
    return create_df(
        spark, "feed STRING, line_no BIGINT, line_text STRING", numbered_lines
    )


def put_file(root: Path, uri: str, text: str, delivered_at=jan_timestamp(31)) -> None:
    path = root / uri.removeprefix("store://")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (delivered_at.timestamp(),) * 2)


def test_invalid_csv_lines_have_reject_reason(spark):
    expected_reasons = {
        '1,"2",0.5': None,
        "1,2": "wrong number of fields",
        "1,2,0.5,": "wrong number of fields",
        " ": "wrong number of fields",
        "1,2,0.5\r" * 20_000: "wrong number of fields",
        "1,12x4,0.5": "invalid offer_id",
        "1,2,10.00": "invalid score",
        '1,2,"0,5"': "invalid score",
        '"",2,0.5': "missing subscriber_id",
    }
    parsed_df = parse_csv(
        lines_of(spark, feeds.OFFERS, expected_reasons),
        [feeds.OFFERS],
        ["subscriber_id"],
    )
    assert dict(rows(parsed_df, "line_text", "reject_reason")) == expected_reasons


def test_each_line_is_parsed_with_its_feed_schema(spark):
    lines = lines_of(spark, feeds.ONBOARDING, ["1,2,2024-01-30 08:00:00,DONE"]).union(
        lines_of(spark, feeds.COLLECTIONS, ["3,4,,PAID,5,6.5"])
    )
    parsed_df = parse_csv(lines, [feeds.ONBOARDING, feeds.COLLECTIONS])
    assert rows(
        parsed_df,
        "response_id",
        "subscriber_id",
        "ts",
        "campaign_id",
        "promised_amount",
    ) == [
        (1, 2, jan_timestamp(30, "08:00"), None, None),
        (4, 3, None, 5, money(6.5)),
    ]


def test_invalid_score_lines_have_reject_reason(spark):
    valid_line = '{"score_id": 1, "subscriber_id": 2, "scored_at": "2024-01-30T00:00:00Z", "score": 0.5}'
    expected_reasons = {
        valid_line: None,
        valid_line.replace("0.5", "null"): None,
        valid_line.replace("0.5", "12.5"): "invalid score",
        valid_line.replace("0.5", '"0.5"'): "not one score object",
        valid_line.replace("T00:00:00Z", ""): "invalid scored_at",
        valid_line.replace('"score_id": 1, ', ""): "missing score_id",
        f"{valid_line} and more": "not one score object",
        f'{valid_line}, "whole": true': "not one score object",
        "<h1>Busy</h1>": "not one score object",
    }
    parsed_df = parse_scores(lines_of(spark, feeds.SCORES, expected_reasons))
    assert dict(rows(parsed_df, "line_text", "reject_reason")) == expected_reasons


def test_raw_files_preserve_lines_and_order_across_part_files(spark, tmp_path):
    texts = [text for text in TEXTS if text is not None] * 4 + ["ends in return\r", ""]
    lines = sorted(
        (f"{HOST}/snapshots/{name}.csv", delivered_at, line_no, text)
        for name in ("plain", "a b+%2F*ñ_")
        for delivered_at in (jan_timestamp(30), jan_timestamp(30, "00:00:00.000001"))
        for line_no, text in enumerate(texts, 1)
    )
    shuffled_df = (
        create_df(spark, DELIVERY_LINES, lines).orderBy(F.rand(1)).repartition(5)
    )
    write_raw_files(shuffled_df, str(tmp_path), lines_per_piece=20)

    assert len(list(tmp_path.rglob("*.txt"))) == 4 * 4
    stored_df = read_raw_files(spark, str(tmp_path), [feeds.SNAPSHOT_EXTRACTS])
    assert rows(stored_df, *LINE_COLUMNS) == lines


def test_part_file_size_is_bounded(spark, tmp_path):
    lines = [
        (f"{HOST}/snapshots/a.csv", jan_timestamp(1), n, str(n) * 1_000)
        for n in range(1, 10)
    ]
    write_raw_files(
        create_df(spark, DELIVERY_LINES, lines), str(tmp_path), bytes_per_piece=2_000
    )
    assert max(file.stat().st_size for file in tmp_path.rglob("*.txt")) < 3_000
    stored_df = read_raw_files(spark, str(tmp_path), [feeds.SNAPSHOT_EXTRACTS])
    assert rows(stored_df, *LINE_COLUMNS) == lines


def test_ingests_file_with_very_long_name(spark, lake):
    key = f"snapshots/{'año ' * 200}.csv"
    lake.deliver(key, jan_timestamp(31), ["header", "1,2,2024-01-30,3,ACTIVE,4.00,"])
    landed_df = plans.land_snapshot(spark, lake.root)
    assert rows(landed_df, "uri", "rejected") == [(f"{HOST}/{key}", False)]


def test_marker_date_is_parsed_regardless_of_trailing_fields(spark, lake):
    lake.deliver(
        "markers/wide.csv",
        jan_timestamp(31),
        ["header", '"2024-01-29"' + ",x" * 20_000],
    )
    lake.deliver(
        "markers/worded.csv", jan_timestamp(31), ["header", '"2024-01-29,or so"']
    )
    markers = rows(plans.read_date_markers(spark, lake.root), "marker", "marker_dt")
    assert markers == [("wide", jan(29)), ("worded", None)]


def test_unmatched_file_is_not_opened_with_many_hosts(spark, lake, tmp_path):
    depot = tmp_path / "depot"
    for host in range(201):
        put_file(
            depot, f"store://host{host}/offers/offers.csv", f"header\n{host},1,0.5\n"
        )
    put_file(depot, "store://host0/old/stray.csv.gz", "fails any job that opens it")
    assert plans.land_offers(spark, lake.root, depot_dir=str(depot)).count() == 201


def test_line_numbers_are_sequential_across_input_splits(spark, tmp_path):
    uri = f"{HOST}/snapshots/a b+c%20.csv"
    put_file(tmp_path, uri, "".join(f"line {line_no}\r\n" for line_no in range(1, 501)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)

    lines = FolderDepot(session, str(tmp_path)).all_lines()
    assert rows(lines, *LINE_COLUMNS) == [
        (uri, jan_timestamp(31), n, f"line {n}") for n in range(1, 501)
    ]


@pytest.fixture(scope="module")
def depot_folder(sample_lake, tmp_path_factory) -> str:
    """Write the sample lake's deliveries to disk, keeping the latest delivery for each URI."""
    root = tmp_path_factory.mktemp("depot")
    deliveries_sql = """
        SELECT delivered_at, uri, string_agg(line_text || chr(10), '' ORDER BY line_no)
        FROM delivery_lines GROUP BY ALL"""
    for delivered_at, uri, text in sql_rows(sample_lake, deliveries_sql):
        put_file(root, uri, text, delivered_at)
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        plans.fixed_feedback_history,
        plans.land_snapshot,
        plans.read_date_markers,
        reports.pick_delivery,
    ],
)
def test_folder_source_matches_delivery_lines_table(
    spark, sample_lake, depot_folder, job
):
    assert rows(job(spark, sample_lake, depot_dir=depot_folder)) == rows(
        job(spark, sample_lake)
    )


def test_overwritten_file_is_ingested_as_new_delivery(spark, lake, warehouse, tmp_path):
    depot = tmp_path / "depot"
    lake.add_snapshot("PREPAID", jan(20), {1: {}})
    put_file(depot, f"{HOST}/offers/stray.csv.gz", "fails any job that opens it")
    for day in (29, 30, 30):
        put_file(
            depot,
            f"{HOST}/offers/offers.csv",
            f"header\n1,{day},0.5\n",
            jan_timestamp(day),
        )
        staged_df = streaming.ingest_on_arrival(
            spark, lake.root, warehouse.root, depot_dir=str(depot)
        )

    assert rows(staged_df, "delivered_at", "offer_id") == [
        (jan_timestamp(29), 29),
        (jan_timestamp(30), 30),
    ]
    assert len(list(depot.rglob("*.csv*"))) == 2


def test_overwritten_score_file_adds_to_landed_scores(spark, lake, warehouse, tmp_path):
    depot = tmp_path / "depot"
    uri = f"{HOST}/scores/scores_20240105.jsonl"
    put_file(depot, f"{HOST}/scores/scores_20240104.jsonl", "?\n", jan_timestamp(4))
    for day in (29, 30, 30):
        score = {
            "score_id": 1,
            "subscriber_id": day,
            "scored_at": "2024-01-05T00:00:00Z",
        }
        put_file(depot, uri, f"{json.dumps(score)}\n?\n", jan_timestamp(day))
        landed_df = plans.land_scores(
            spark, lake.root, warehouse.root, depot_dir=str(depot)
        )
    assert values(landed_df, "subscriber_id") == [29, 30]
    assert values(warehouse.rejected_lines.read(), "delivered_at") == [
        jan_timestamp(4),
        jan_timestamp(29),
        jan_timestamp(30),
    ]


def test_scans_selected_feedback_feeds_and_date_range(spark, lake):
    for day in (3, 4):
        lake.deliver(
            f"feedback/onboarding_2024010{day}.csv",
            jan_timestamp(day),
            ["h", f"{day},1,,DONE"],
        )
    scanned_df = plans.scan_dated_feed(
        spark, lake.root, feed_names=["onboarding"], first_day=jan(4), last_day=jan(9)
    )
    assert rows(scanned_df, "file_dt", "response_id", "code") == [(jan(4), 4, "DONE")]


def test_published_extract_preserves_text_and_overwrites_previous_version(
    spark, tmp_path
):
    schema = "number INT, text STRING"
    target = str(tmp_path / "published")
    texts = [text for text in TEXTS + MULTILINE_TEXTS if text != ""]
    for content in (["stale"], texts):
        export_dir = extracts.export_csv(
            create_df(spark, schema, list(enumerate(content))), str(tmp_path)
        )
        extracts.publish_extract(spark, export_dir, target, str(tmp_path / "writes"))
    published_df = extracts.read_extract(spark, target, schema)
    assert rows(published_df) == [
        (number, text, None) for number, text in enumerate(texts)
    ]


def test_extract_publish_is_atomic_and_byte_identical(spark, tmp_path, monkeypatch):
    def read_part_files(folder: str) -> list[bytes]:
        return sorted(file.read_bytes() for file in Path(folder).glob("part-*"))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50)
    records = create_df(
        session, "n INT, text STRING", list(enumerate(TEXTS + MULTILINE_TEXTS + [""]))
    )
    first_export, second_export = (
        extracts.export_csv(records.repartition(n), str(tmp_path)) for n in (3, 1)
    )
    target = str(tmp_path / "published")
    workspace = str(tmp_path / "writes")
    extracts.publish_extract(session, first_export, target, workspace)
    assert read_part_files(target) == read_part_files(first_export)

    original_move = filesystem.move
    monkeypatch.setattr(
        filesystem,
        "move",
        lambda *args: (raise_outage if args[1].endswith("new") else original_move)(
            *args
        ),
    )
    with pytest.raises(SimulatedOutage):
        extracts.publish_extract(session, second_export, target, workspace)
    assert read_part_files(target) == read_part_files(first_export)


def test_malformed_extract_record_preserves_raw_text(spark, tmp_path):
    (tmp_path / "part.csv").write_text("number,text\n1,fine\nx,broken\n")
    records = extracts.read_extract(spark, str(tmp_path), "number INT, text STRING")
    assert [raw and raw.strip() for _, _, raw in rows(records)] == ["x,broken", None]


def test_rejected_lines_are_stored_once_with_source_uri(spark, lake, warehouse):
    lake.add_snapshot("PREPAID", jan(30), {1: {}})
    lake.deliver(
        "offers/offers.csv",
        jan_timestamp(31),
        ["header", "1,5,0.50", "1,6,", "2,5,0.90"],
    )
    for _ in range(2):
        assert values(
            plans.offer_intake(spark, lake.root, warehouse.root), "offer_id"
        ) == [5]
    assert rows(warehouse.rejected_lines.read(), "uri", "line_no", "reject_reason") == [
        (f"{HOST}/offers/offers.csv", 3, "missing score")
    ]
    assert warehouse.landed_offers.read().count() == 2
