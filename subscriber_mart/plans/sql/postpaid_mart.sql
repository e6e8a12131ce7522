-- The postpaid base with its plans, the start of its status and its number of plan changes.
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
),
steps AS (
    SELECT
        subscriber_id,
        dt,
        lag(dt) OVER days IS NULL OR status IS DISTINCT FROM lag(status) OVER days AS new_status,
        plan_id <> lag(plan_id IGNORE NULLS) OVER days AS new_plan
    FROM staged
    WHERE market = 'POSTPAID' AND dt <= DATE '2024-01-31'
    WINDOW days AS (PARTITION BY subscriber_id ORDER BY dt)
),
histories AS (
    SELECT
        subscriber_id,
        max(dt) FILTER (new_status) AS status_since,
        count(*) FILTER (new_plan) AS plan_changes
    FROM steps
    GROUP BY subscriber_id
)
SELECT
    subscriber_id, dt AS data_dt, base.account_id, base.plan_id, base.status, base.balance,
    plan_name, family, fee, version_id IS NULL AS unknown_plan, status_since, plan_changes,
    least(dt, first_seen) AS first_seen
FROM base
LEFT JOIN plans USING (plan_id)
LEFT JOIN histories USING (subscriber_id)
LEFT JOIN published_view USING (market, subscriber_id)
WHERE market = 'POSTPAID'
