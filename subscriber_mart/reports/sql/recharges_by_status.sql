-- Monthly recharges by the subscriber's last prepaid snapshot row before each.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
topups AS (
    SELECT DISTINCT *, ts::DATE AS dt FROM recharges
),
stated AS (
    SELECT t.*, s.dt IS NOT NULL AS matched, plan_id, status
    FROM topups t
    LEFT JOIN staged s ON s.subscriber_id = t.subscriber_id AND market = 'PREPAID' AND s.dt <= t.dt
    QUALIFY row_number() OVER (PARTITION BY recharge_id ORDER BY s.dt DESC) = 1
)
SELECT
    date_trunc('month', dt)::DATE AS recharge_month, matched, plan_id, status,
    count(*) AS topups,
    count(DISTINCT subscriber_id) AS subscribers,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM stated
GROUP BY ALL
