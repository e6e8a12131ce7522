-- The last correction of every line and day, cleaned.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
)
SELECT
    market, subscriber_id, dt, account_id, plan_id, status, balance,
    nullif(trim(district, ' '), '') AS district,
    nullif(trim(remark, ' '), '') AS remark
FROM staged
