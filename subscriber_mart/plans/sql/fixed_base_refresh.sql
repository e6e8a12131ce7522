-- The lines of the last two fixed-line snapshots, each as it was last seen.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
last_two AS (
    SELECT DISTINCT dt
    FROM subscriber_snapshots
    WHERE market = 'FIXED' AND dt <= DATE '2024-01-31'
    ORDER BY dt DESC
    LIMIT 2
),
lines AS (
    SELECT *, (SELECT max(dt) FROM last_two) AS data_dt
    FROM staged
    WHERE market = 'FIXED' AND dt IN (FROM last_two)
    QUALIFY dt = max(dt) OVER (PARTITION BY subscriber_id)
)
SELECT
    subscriber_id, account_id, plan_id, status, balance,
    dt <> data_dt AS churned,
    data_dt,
    (DATE '2024-01-31' - data_dt)::INT AS stale_days
FROM lines
