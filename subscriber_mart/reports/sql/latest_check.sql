-- Each feed's attempts per day, and the action of its last successful check.
WITH checks AS (
    SELECT *, requested_at::DATE AS run_dt FROM freshness_checks
),
last_checks AS (
    SELECT *
    FROM checks
    WHERE succeeded AND checked_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed, run_dt ORDER BY checked_at DESC, check_id DESC
    ) = 1
)
SELECT
    feed, run_dt, attempts, check_id, checked_at, state,
    CASE
        WHEN check_id IS NULL OR checked_at <= requested_at THEN 'ERROR'
        WHEN state = 1 THEN 'FULL'
        WHEN state = 2 OR checked_at > checked_at::DATE + INTERVAL 15 HOURS THEN 'DERIVED_ONLY'
        WHEN state = 0 THEN 'WAIT'
        ELSE 'ERROR'
    END AS action
FROM (SELECT feed, run_dt, count(*) AS attempts FROM checks GROUP BY ALL)
LEFT JOIN last_checks USING (feed, run_dt)
