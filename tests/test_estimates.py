"""Compare approximate aggregations with exact results."""

import pytest

from subscriber_mart import reports
from tests.support import rows, sql_rows


@pytest.fixture(params=["large_lake", "awkward_lake", "empty_lake"])
def lake_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1) if count else 0


def test_campaign_reach(spark, lake_dir):
    exact_sql = """
        SELECT
            campaign_id,
            count(DISTINCT subscriber_id) FILTER (code = 'SENT'),
            count(DISTINCT subscriber_id) FILTER (code <> 'SENT'),
            max(ts)
        FROM (SELECT *, upper(trim(kind, ' ')) AS code FROM mail_events)
        WHERE code IN ('SENT', 'OPEN', 'CLICK') AND subscriber_id + campaign_id IS NOT NULL
        GROUP BY ROLLUP (campaign_id)
        HAVING count(*) > 0"""
    assert rows(reports.approx_campaign_reach(spark, lake_dir)) == [
        (campaign_id, approx_count(reached), approx_count(engaged), last_event_ts)
        for campaign_id, reached, engaged, last_event_ts in sql_rows(
            lake_dir, exact_sql
        )
    ]


def test_active_rechargers(spark, lake_dir):
    exact_sql = """
        WITH active AS (
            SELECT DISTINCT ts::DATE AS day, subscriber_id FROM recharges
            WHERE subscriber_id IS NOT NULL
        )
        SELECT
            dt,
            count(DISTINCT subscriber_id) FILTER (dt = day),
            count(DISTINCT subscriber_id) FILTER (dt - day < 7),
            count(DISTINCT subscriber_id)
        FROM (SELECT DISTINCT day AS dt FROM active)
        JOIN active ON day BETWEEN dt - 27 AND dt
        GROUP BY dt"""
    assert rows(reports.approx_active_rechargers(spark, lake_dir)) == [
        (day, *map(approx_count, counts))
        for day, *counts in sql_rows(lake_dir, exact_sql)
    ]


def test_balance_quantiles(spark, lake_dir):
    exact_sql = """
        SELECT market, dt, list(balance ORDER BY balance)
        FROM (
            FROM subscriber_snapshots WHERE subscriber_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY market, dt, subscriber_id ORDER BY -row_id) = 1
        )
        WHERE balance IS NOT NULL
        GROUP BY ALL"""
    estimated_rows = rows(reports.approx_balance_quantiles(spark, lake_dir))
    for row, (market, day, balances) in zip(
        estimated_rows, sql_rows(lake_dir, exact_sql), strict=True
    ):
        size = len(balances)
        assert row[:5] == (market, day, size, balances[0], balances[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            ranks = [
                rank for rank, value in enumerate(balances, 1) if value == estimate
            ]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.002 * size + 1
            )
