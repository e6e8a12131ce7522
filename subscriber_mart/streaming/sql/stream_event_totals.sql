-- Distinct events by the hour in which they happened and their kind.
SELECT
    date_trunc('hour', ts) AS hour_start,
    kind,
    count(*) AS event_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    count(*) FILTER (arrived_at > ts + INTERVAL 72 HOURS) AS late_events
FROM (SELECT DISTINCT * FROM account_events WHERE ts IS NOT NULL)
GROUP BY ALL
