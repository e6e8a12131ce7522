-- Each market's last day in the lake and in the published view, and its state.
WITH days AS (
    SELECT market, if(
        market = 'FIXED',
        dt,
        try_strptime(regexp_extract(snap_key::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE
    ) AS day
    FROM subscriber_snapshots
),
pairs AS (
    SELECT
        market,
        (SELECT max(day) FROM days WHERE days.market = m.market) AS src,
        (SELECT max(data_dt) FROM published_view p WHERE p.market = m.market) AS tgt,
        DATE '2024-01-31' - if(market = 'FIXED', 2, 1) AS expected
    FROM (VALUES ('FIXED'), ('POSTPAID'), ('PREPAID')) m (market)
)
SELECT
    *,
    CASE
        WHEN market = 'PREPAID' AND tgt = expected THEN 2
        WHEN market = 'PREPAID' THEN if(src = expected, 1, 0)
        WHEN src > coalesce(tgt, DATE '-infinity') THEN 1
        ELSE if(tgt = expected, 2, 0)
    END AS state
FROM pairs
