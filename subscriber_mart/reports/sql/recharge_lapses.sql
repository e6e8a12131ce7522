-- Gaps of at least 28 days after a subscriber's recharge days.
WITH topups AS (
    SELECT DISTINCT *, ts::DATE AS dt FROM recharges
),
days AS (
    SELECT subscriber_id, dt, sum(amount)::DECIMAL(22, 2) AS amount
    FROM topups
    WHERE subscriber_id IS NOT NULL AND dt < DATE '2024-01-31'
    GROUP BY ALL
)
SELECT
    days.subscriber_id,
    days.dt AS last_topup_dt,
    later.dt AS return_dt,
    (coalesce(later.dt, DATE '2024-01-31') - days.dt - 1)::INT AS idle_days,
    later.amount AS return_amount
FROM days
ASOF LEFT JOIN days later ON later.subscriber_id = days.subscriber_id AND days.dt < later.dt
WHERE idle_days >= 28
