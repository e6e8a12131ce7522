-- Every snapshot's size, and whether it is recent or closes a month.
SELECT
    market,
    dt,
    count(*) AS row_count,
    dt >= DATE '2024-01-25' OR dt = max(dt) OVER (PARTITION BY market, last_day(dt)) AS kept
FROM subscriber_snapshots
WHERE dt <= DATE '2024-01-31'
GROUP BY market, dt
