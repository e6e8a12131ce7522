-- Timely low-balance events, grouped wherever they are at most six hours apart.
WITH timely AS (
    SELECT DISTINCT *
    FROM account_events
    WHERE kind = 'LOWBALANCE' AND subscriber_id IS NOT NULL AND arrived_at <= ts + INTERVAL 72 HOURS
),
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY subscriber_id ORDER BY ts) + INTERVAL 6 HOURS AS opens
    FROM timely
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY subscriber_id ORDER BY ts) AS episode
    FROM marked
)
SELECT
    subscriber_id,
    min(ts) AS started_at,
    max(ts) AS ended_at,
    count(*) AS event_count,
    min(amount) AS lowest_amount
FROM numbered
GROUP BY subscriber_id, episode
