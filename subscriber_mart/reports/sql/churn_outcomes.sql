-- Each departure with the subscriber's next appearance in any market.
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
departures AS (
    SELECT s.*, c.next_dt AS churn_dt
    FROM present s
    JOIN calendar c USING (market, dt)
    WHERE c.next_dt IS NOT NULL AND NOT EXISTS (
        FROM present n
        WHERE n.market = s.market AND n.subscriber_id = s.subscriber_id AND n.dt = c.next_dt
    )
)
SELECT
    d.market, d.subscriber_id, d.churn_dt,
    if(n.dt IS NULL, 'LOST', if(n.market = d.market, 'RETURNED', 'MOVED')) AS outcome,
    n.market AS next_market,
    n.dt AS next_dt,
    (n.dt - d.churn_dt)::INT AS days_away
FROM departures d
LEFT JOIN present n ON n.subscriber_id = d.subscriber_id AND n.dt >= d.churn_dt
QUALIFY row_number() OVER (
    PARTITION BY d.market, d.subscriber_id, d.churn_dt
    ORDER BY n.dt, n.market <> d.market, n.market
) = 1
