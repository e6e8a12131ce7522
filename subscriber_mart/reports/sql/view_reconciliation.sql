-- The lines on which the published view and the newest snapshots differ.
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
published AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status) FROM published_view
)
SELECT
    market,
    subscriber_id,
    if(p.data_dt IS NULL, 'ADDED', if(b.dt IS NULL, 'REMOVED', 'CHANGED')) AS difference,
    p.plan_id AS old_plan_id, b.plan_id AS new_plan_id,
    p.status AS old_status, b.status AS new_status,
    p.balance AS old_balance, b.balance AS new_balance
FROM published p
FULL JOIN base b USING (market, subscriber_id)
WHERE difference <> 'CHANGED'
    OR p.plan_id IS DISTINCT FROM b.plan_id
    OR p.status IS DISTINCT FROM b.status
    OR p.balance IS DISTINCT FROM b.balance
