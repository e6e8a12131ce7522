-- The postpaid base with its collections feedback.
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
responses AS (
    SELECT
        subscriber_id,
        count(*) OVER (PARTITION BY subscriber_id) AS responses,
        nullif(upper(trim(code, ' ')), '') AS last_code,
        ts AS last_response_at
    FROM (SELECT DISTINCT * FROM response_history)
    WHERE feed = 'collections_postpaid' AND ts < DATE '2024-01-31'
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_id ORDER BY ts DESC, response_id DESC, feed DESC
    ) = 1
)
SELECT
    subscriber_id, account_id, plan_id, status, balance, dt AS data_dt,
    coalesce(responses, 0) AS response_count, last_code, last_response_at
FROM base
LEFT JOIN responses USING (subscriber_id)
WHERE market = 'POSTPAID'
