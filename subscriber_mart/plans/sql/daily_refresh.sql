-- Each market's check and action at 14:00, and its published date and size afterwards.
WITH pairs AS (
    SELECT
        market,
        (
            SELECT max(dt) FROM subscriber_snapshots s
            WHERE s.market = m.market AND dt <= DATE '2024-01-31'
        ) AS src,
        (SELECT max(data_dt) FROM published_view p WHERE p.market = m.market) AS tgt,
        DATE '2024-01-31' - if(market = 'FIXED', 2, 1) AS expected
    FROM (VALUES ('FIXED'), ('POSTPAID'), ('PREPAID')) m (market)
),
checks AS (
    SELECT
        *,
        CASE
            WHEN market = 'PREPAID' AND tgt = expected THEN 2
            WHEN market = 'PREPAID' THEN if(src = expected, 1, 0)
            WHEN src > coalesce(tgt, DATE '-infinity') THEN 1
            ELSE if(tgt = expected, 2, 0)
        END AS state
    FROM pairs
)
SELECT
    market, src, tgt, state,
    ['WAIT', 'FULL', 'DERIVED_ONLY'][state + 1] AS action,
    if(state = 1, src, tgt) AS data_dt,
    if(
        state = 1,
        (
            SELECT count(DISTINCT subscriber_id) FROM subscriber_snapshots s
            WHERE s.market = c.market AND s.dt = c.src
        ),
        (SELECT count(*) FROM published_view p WHERE p.market = c.market)
    ) AS subscribers
FROM checks c
