-- Each market's lines from one snapshot to the next.
WITH present AS (
    SELECT DISTINCT market, subscriber_id, dt
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
),
calendar AS (
    SELECT market, dt, lag(dt) OVER days AS previous_dt, lead(dt) OVER days AS next_dt
    FROM (SELECT DISTINCT market, dt FROM subscriber_snapshots)
    WINDOW days AS (PARTITION BY market ORDER BY dt)
),
lines AS (
    SELECT market, list(dt) AS days, min(dt) AS first_dt FROM present GROUP BY market, subscriber_id
),
seen AS (
    SELECT *, list_contains(days, previous_dt) AS was_in, list_contains(days, dt) AS is_in
    FROM calendar
    LEFT JOIN lines USING (market)
    WHERE previous_dt IS NOT NULL
)
SELECT
    market, dt, previous_dt,
    count(*) FILTER (was_in) AS opening,
    count(*) FILTER (first_dt = dt) AS joined,
    count(*) FILTER (is_in AND NOT was_in AND first_dt < dt) AS returned,
    count(*) FILTER (was_in AND NOT is_in) AS churned,
    count(*) FILTER (is_in) AS closing,
    churned / nullif(opening, 0) AS churn_rate
FROM seen
GROUP BY market, dt, previous_dt
