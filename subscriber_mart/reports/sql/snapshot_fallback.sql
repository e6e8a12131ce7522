-- Each market's latest snapshot up to 2024-01-24, and its age.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
base AS (
    SELECT *
    FROM staged
    WHERE (market, dt) IN (
        SELECT (market, max(dt))
        FROM subscriber_snapshots
        WHERE dt <= DATE '2024-01-24'
        GROUP BY market
    )
)
SELECT
    market, subscriber_id, dt AS data_dt, (DATE '2024-01-24' - dt)::INT AS stale_days,
    account_id, plan_id, status, balance
FROM base
