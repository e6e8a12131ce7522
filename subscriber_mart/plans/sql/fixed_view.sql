-- The fixed-line base with its accounts' postpaid lines, current scores and feedback.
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
accounts AS (
    SELECT account_id, count(*) AS lines, sum(balance) AS owed
    FROM base
    WHERE market = 'POSTPAID'
    GROUP BY account_id
),
responses AS (
    SELECT
        subscriber_id,
        count(*) OVER (PARTITION BY subscriber_id) AS responses,
        nullif(upper(trim(code, ' ')), '') AS last_code,
        ts AS last_response_at
    FROM (SELECT DISTINCT * FROM response_history)
    WHERE feed <> 'collections_postpaid' AND ts < DATE '2024-01-31'
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_id ORDER BY ts DESC, response_id DESC, feed DESC
    ) = 1
)
SELECT
    subscriber_id, account_id, plan_id, status, balance, dt AS data_dt,
    coalesce(lines, 0) AS postpaid_lines,
    coalesce(owed, 0)::DECIMAL(22, 2) AS postpaid_balance,
    lines IS NOT NULL AS is_convergent,
    (
        SELECT score FROM model_scores m
        WHERE m.subscriber_id = base.subscriber_id
            AND score IS NOT NULL
            AND scored_at::DATE BETWEEN dt - 30 AND dt
        ORDER BY scored_at DESC, score_id DESC
        LIMIT 1
    ) AS score,
    coalesce(responses, 0) AS response_count,
    last_code
FROM base
LEFT JOIN accounts USING (account_id)
LEFT JOIN responses USING (subscriber_id)
WHERE market = 'FIXED'
