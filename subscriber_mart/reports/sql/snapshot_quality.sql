-- Counts of each kind of fault in each snapshot.
WITH versioned AS (
    SELECT *, count(DISTINCT row_id) OVER (PARTITION BY market, dt, subscriber_id) AS versions
    FROM subscriber_snapshots
)
SELECT
    market,
    dt,
    count(*) AS row_count,
    count(*) - count(DISTINCT row_id) AS repeated_rows,
    count(DISTINCT subscriber_id) AS subscribers,
    count(DISTINCT subscriber_id) FILTER (versions > 1) AS corrected_subscribers,
    count(DISTINCT row_id) FILTER (subscriber_id IS NULL) AS null_keys,
    count(DISTINCT row_id) FILTER (coalesce(trim(status, ' '), '') = '') AS missing_statuses,
    count(DISTINCT row_id) FILTER (
        plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM rate_plans)
    ) AS unknown_plans,
    count(DISTINCT row_id) FILTER (
        snap_key IS DISTINCT FROM strftime(dt, '%Y%m%d')::INT
    ) AS wrong_day_keys
FROM versioned
GROUP BY market, dt
