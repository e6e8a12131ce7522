-- Each account's lines, balances and fees over the three markets.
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
    account_id,
    count(*) FILTER (market = 'FIXED') AS fixed_lines,
    count(*) FILTER (market = 'POSTPAID') AS postpaid_lines,
    count(*) FILTER (market = 'PREPAID') AS prepaid_lines,
    count(*) FILTER (status = 'ACTIVE') AS active_lines,
    fixed_lines > 0 AND postpaid_lines > 0 AS is_convergent,
    coalesce(sum(balance) FILTER (market <> 'PREPAID'), 0)::DECIMAL(22, 2) AS billed_balance,
    coalesce(sum(fee), 0)::DECIMAL(22, 2) AS monthly_fees
FROM base
LEFT JOIN plans USING (plan_id)
WHERE market IN ('FIXED', 'POSTPAID', 'PREPAID') AND account_id IS NOT NULL
GROUP BY account_id
