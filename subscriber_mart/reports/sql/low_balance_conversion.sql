-- Each low-balance event with the first recharge of the 24 hours after it.
SELECT
    event_id, e.subscriber_id, e.ts AS event_at,
    recharge_id IS NOT NULL AS converted, recharge_id, r.ts AS recharged_at, r.amount
FROM account_events e
LEFT JOIN recharges r
    ON r.subscriber_id = e.subscriber_id AND r.ts > e.ts AND r.ts <= e.ts + INTERVAL 24 HOURS
WHERE kind = 'LOWBALANCE' AND e.subscriber_id IS NOT NULL AND e.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY r.ts, recharge_id) = 1
