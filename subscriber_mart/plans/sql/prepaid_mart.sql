-- The prepaid base with its plans and four weeks of top-ups and events.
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
topups AS (
    SELECT
        subscriber_id,
        count(*) FILTER (ts >= DATE '2024-01-03') AS recent,
        sum(amount) FILTER (ts >= DATE '2024-01-03') AS paid,
        max(ts)::DATE AS last_topup_dt
    FROM (SELECT DISTINCT * FROM recharges WHERE ts < DATE '2024-01-31')
    GROUP BY subscriber_id
),
network_events AS (
    SELECT
        subscriber_id,
        count(DISTINCT event_id) FILTER (kind = 'LOWBALANCE') AS low_balances,
        count(DISTINCT event_id) FILTER (kind = 'ADJUSTMENT') AS adjustments
    FROM account_events
    WHERE ts >= DATE '2024-01-03' AND ts < DATE '2024-01-31'
    GROUP BY subscriber_id
)
SELECT
    subscriber_id, dt AS data_dt, base.plan_id, base.status, base.balance, plan_name, fee,
    coalesce(recent, 0) AS topups_28d,
    coalesce(paid, 0)::DECIMAL(22, 2) AS amount_28d,
    coalesce(recent, 0) = 0 AS no_recharge,
    last_topup_dt,
    coalesce(low_balances, 0) AS low_balance_28d,
    coalesce(adjustments, 0) AS adjustments_28d,
    least(dt, first_seen) AS first_seen
FROM base
LEFT JOIN plans USING (plan_id)
LEFT JOIN topups USING (subscriber_id)
LEFT JOIN network_events USING (subscriber_id)
LEFT JOIN published_view USING (market, subscriber_id)
WHERE market = 'PREPAID'
