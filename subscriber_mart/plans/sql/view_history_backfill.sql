-- The postpaid view's history after replaying ten run dates one by one.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
runs AS (
    SELECT
        day::DATE AS run_dt,
        (SELECT max(dt) FROM subscriber_snapshots WHERE market = 'POSTPAID' AND dt <= day) AS dt
    FROM generate_series(DATE '2024-01-22', DATE '2024-01-31', INTERVAL 1 DAY) days (day)
)
SELECT
    dt AS data_dt, subscriber_id, run_dt, plan_id, status, balance,
    (
        SELECT count(DISTINCT response_id) FROM response_history r
        WHERE r.subscriber_id = staged.subscriber_id
            AND feed = 'collections_postpaid'
            AND ts < run_dt
    ) AS response_count
FROM staged
JOIN (SELECT dt, max(run_dt) AS run_dt FROM runs GROUP BY dt) USING (dt)
WHERE market = 'POSTPAID'
