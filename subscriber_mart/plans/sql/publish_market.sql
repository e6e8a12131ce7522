-- The published view with its postpaid rows replaced by the latest snapshot.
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
)
SELECT
    market, subscriber_id, base.account_id, dt AS data_dt, base.plan_id, base.status, base.balance,
    least(dt, first_seen) AS first_seen
FROM base
LEFT JOIN published_view USING (market, subscriber_id)
WHERE market = 'POSTPAID'
UNION ALL BY NAME
SELECT * FROM published_view WHERE market <> 'POSTPAID'
