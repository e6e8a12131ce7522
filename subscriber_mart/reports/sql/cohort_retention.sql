-- Each month's intake in the closing snapshot of that and each later month.
WITH present AS (
    SELECT DISTINCT market, subscriber_id, dt
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
),
members AS (
    SELECT market, subscriber_id, date_trunc('month', min(dt))::DATE AS cohort_month
    FROM present
    GROUP BY ALL
),
closings AS (
    SELECT market, date_trunc('month', dt)::DATE AS report_month, max(dt) AS dt
    FROM subscriber_snapshots
    GROUP BY 1, 2
)
SELECT
    market, cohort_month, report_month,
    count(*) AS cohort_size,
    count(present.dt) AS retained,
    retained / cohort_size AS retention
FROM members
JOIN closings USING (market)
LEFT JOIN present USING (market, subscriber_id, dt)
WHERE report_month >= cohort_month
GROUP BY market, cohort_month, report_month
