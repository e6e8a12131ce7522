-- The published view merged with every line's latest snapshot row.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
incoming AS (
    SELECT *, min(dt) OVER line AS first_dt
    FROM staged
    WHERE dt <= DATE '2024-01-31'
    WINDOW line AS (PARTITION BY market, subscriber_id)
    QUALIFY dt = max(dt) OVER line
)
SELECT
    market,
    subscriber_id,
    greatest(p.data_dt, i.dt) AS data_dt,
    if(p.data_dt > i.dt OR i.dt IS NULL, p.account_id, i.account_id) AS account_id,
    if(p.data_dt > i.dt OR i.dt IS NULL, p.plan_id, i.plan_id) AS plan_id,
    if(p.data_dt > i.dt OR i.dt IS NULL, p.status, i.status) AS status,
    if(p.data_dt > i.dt OR i.dt IS NULL, p.balance, i.balance) AS balance,
    least(p.first_seen, i.first_dt) AS first_seen,
    CASE
        WHEN p.data_dt IS NULL THEN 'INSERTED'
        WHEN i.dt >= p.data_dt THEN 'REPLACED'
        ELSE 'KEPT'
    END AS outcome
FROM published_view p
FULL JOIN incoming i USING (market, subscriber_id)
