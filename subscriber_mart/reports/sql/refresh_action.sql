-- The action that each successful check calls for.
SELECT
    check_id, feed, state,
    checked_at > checked_at::DATE + INTERVAL 15 HOURS AS past_deadline,
    CASE
        WHEN checked_at IS NULL OR checked_at <= requested_at THEN 'ERROR'
        WHEN state = 1 THEN 'FULL'
        WHEN state = 0 AND NOT past_deadline THEN 'WAIT'
        WHEN state = 2 OR past_deadline THEN 'DERIVED_ONLY'
        ELSE 'ERROR'
    END AS action
FROM freshness_checks
WHERE succeeded
