-- Each snapshot's active lines and their fees, by plan family and in total.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
priced AS (
    SELECT s.market, dt, family, fee
    FROM staged s
    LEFT JOIN rate_plans p ON p.plan_id = s.plan_id AND valid_from <= dt
    WHERE status = 'ACTIVE'
    QUALIFY row_number() OVER (
        PARTITION BY s.market, dt, subscriber_id ORDER BY valid_from DESC, version_id DESC
    ) = 1
),
twice AS (
    SELECT market, dt, false AS is_total, family, fee FROM priced
    UNION ALL
    SELECT market, dt, true, NULL, fee FROM priced
)
SELECT
    market, dt, is_total, family,
    count(*) AS active_lines,
    count(*) - count(fee) AS unpriced_lines,
    coalesce(sum(fee), 0)::DECIMAL(22, 2) AS monthly_fees
FROM twice
GROUP BY ALL
