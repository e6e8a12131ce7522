-- Lines that are missing from their market's next snapshot.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
calendar AS (
    SELECT market, dt, lag(dt) OVER days AS previous_dt, lead(dt) OVER days AS next_dt
    FROM (SELECT DISTINCT market, dt FROM subscriber_snapshots)
    WINDOW days AS (PARTITION BY market ORDER BY dt)
),
departures AS (
    SELECT s.*, c.next_dt AS churn_dt
    FROM staged s
    JOIN calendar c USING (market, dt)
    WHERE c.next_dt IS NOT NULL AND NOT EXISTS (
        FROM staged n
        WHERE n.market = s.market AND n.subscriber_id = s.subscriber_id AND n.dt = c.next_dt
    )
)
SELECT market, subscriber_id, churn_dt, dt AS last_seen_dt, plan_id, balance
FROM departures
