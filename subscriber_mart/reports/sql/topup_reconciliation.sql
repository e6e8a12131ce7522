-- Subscriber days on which recharges and top-up events differ in number or amount.
WITH booked AS (
    SELECT subscriber_id, ts::DATE AS dt, count(*) AS entries, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM recharges)
    GROUP BY ALL
),
signalled AS (
    SELECT subscriber_id, ts::DATE AS dt, count(*) AS entries, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM account_events WHERE kind = 'TOPUP')
    GROUP BY ALL
)
SELECT
    subscriber_id,
    dt,
    coalesce(booked.entries, 0) AS recharge_count,
    coalesce(signalled.entries, 0) AS event_count,
    coalesce(booked.amount, 0)::DECIMAL(22, 2) AS recharge_amount,
    coalesce(signalled.amount, 0)::DECIMAL(22, 2) AS event_amount,
    CASE
        WHEN event_count < recharge_count THEN 'MISSING_EVENT'
        WHEN event_count > recharge_count THEN 'MISSING_RECHARGE'
        ELSE 'AMOUNT'
    END AS finding
FROM booked
FULL JOIN signalled USING (subscriber_id, dt)
WHERE subscriber_id IS NOT NULL
    AND dt BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
    AND (recharge_count <> event_count OR recharge_amount <> event_amount)
