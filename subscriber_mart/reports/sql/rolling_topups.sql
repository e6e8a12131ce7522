-- Every prepaid line and day with the recharges before that day.
WITH present AS (
    SELECT DISTINCT market, subscriber_id, dt
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
),
topups AS (
    SELECT DISTINCT *, ts::DATE AS dt FROM recharges
)
SELECT
    p.subscriber_id,
    p.dt,
    count(*) FILTER (p.dt - t.dt <= 28) AS topups_28d,
    coalesce(sum(amount) FILTER (p.dt - t.dt <= 28), 0)::DECIMAL(22, 2) AS amount_28d,
    topups_28d = 0 AS no_recharge,
    min(p.dt - t.dt)::INT AS days_since
FROM present p
LEFT JOIN topups t ON t.subscriber_id = p.subscriber_id AND t.dt < p.dt
WHERE market = 'PREPAID'
GROUP BY p.subscriber_id, p.dt
