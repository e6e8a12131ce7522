-- The lake's own totals of each finished day and kind of event.
SELECT
    kind,
    ts::DATE AS dt,
    count(*) AS row_count,
    count(DISTINCT event_id) AS event_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM account_events
WHERE kind IN ('LOWBALANCE', 'ADJUSTMENT', 'TOPUP') AND ts < DATE '2024-01-31'
GROUP BY ALL
