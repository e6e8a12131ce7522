-- Each line's runs of equal status.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
starts AS (
    SELECT *
    FROM staged
    WINDOW days AS (PARTITION BY market, subscriber_id ORDER BY dt)
    QUALIFY lag(dt) OVER days IS NULL
        OR status IS DISTINCT FROM lag(status) OVER days
)
SELECT
    market,
    subscriber_id,
    dt AS valid_from,
    lead(dt) OVER (PARTITION BY market, subscriber_id ORDER BY dt) AS valid_to,
    status
FROM starts
