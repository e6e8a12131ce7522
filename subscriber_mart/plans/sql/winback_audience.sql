-- Prepaid subscribers without a recharge in four weeks, with their best current offer.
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
earlier AS (
    SELECT * FROM recharges WHERE ts < DATE '2024-01-31'
),
best AS (
    SELECT *
    FROM offer_scores
    WHERE batch_dt = (SELECT max(batch_dt) FROM offer_scores WHERE batch_dt <= DATE '2024-01-31')
        AND offer_id IS NOT NULL
        AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY score DESC, offer_id) = 1
)
SELECT
    subscriber_id,
    status,
    (SELECT max(ts)::DATE FROM earlier WHERE subscriber_id = base.subscriber_id) AS last_topup_dt,
    offer_id,
    score
FROM base
ANTI JOIN (FROM earlier WHERE ts >= DATE '2024-01-03') USING (subscriber_id)
LEFT JOIN best USING (subscriber_id)
WHERE market = 'PREPAID'
