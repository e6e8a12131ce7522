-- Every plan in force or in use, with its subscribers.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
base AS (
    SELECT *
    FROM staged
    WHERE (market, dt) IN (
        SELECT (market, max(dt))
        FROM subscriber_snapshots
        WHERE dt <= DATE '2024-01-31'
        GROUP BY market
    )
),
plans AS (
    SELECT * EXCLUDE (market)
    FROM rate_plans
    WHERE valid_from <= DATE '2024-01-31'
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY valid_from DESC, version_id DESC) = 1
)
SELECT
    plan_id, version_id IS NOT NULL AS in_catalogue, version_id, valid_from, plan_name, family, fee,
    count(DISTINCT subscriber_id) AS subscribers
FROM plans
FULL JOIN base USING (plan_id)
WHERE plan_id IS NOT NULL
GROUP BY ALL
