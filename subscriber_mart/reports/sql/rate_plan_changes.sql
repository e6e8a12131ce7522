-- Postpaid moves between plans, priced on the day of the move.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
changes AS (
    SELECT
        subscriber_id,
        dt AS change_dt,
        lag(plan_id) OVER (PARTITION BY subscriber_id ORDER BY dt) AS old_plan_id,
        plan_id AS new_plan_id
    FROM staged
    WHERE market = 'POSTPAID' AND plan_id IS NOT NULL
    QUALIFY old_plan_id <> new_plan_id
),
priced AS (
    SELECT *, ((
        SELECT fee FROM rate_plans WHERE plan_id = new_plan_id AND valid_from <= change_dt
        ORDER BY valid_from DESC, version_id DESC LIMIT 1
    ) - (
        SELECT fee FROM rate_plans WHERE plan_id = old_plan_id AND valid_from <= change_dt
        ORDER BY valid_from DESC, version_id DESC LIMIT 1
    ))::DECIMAL(13, 2) AS fee_difference
    FROM changes
)
SELECT
    *,
    coalesce(['DOWNGRADE', 'LATERAL', 'UPGRADE'][sign(fee_difference) + 2], 'UNKNOWN') AS direction
FROM priced
