-- Households, found by passing the smallest subscriber id along links until nothing changes.
WITH RECURSIVE staged AS (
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
stars AS (
    SELECT subscriber_id AS a, min(subscriber_id) OVER (PARTITION BY account_id) AS b
    FROM base
    WHERE account_id IS NOT NULL
    UNION
    SELECT subscriber_id, min(subscriber_id) OVER (PARTITION BY contact_id)
    FROM base
    WHERE contact_id IS NOT NULL
),
links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
),
smallest (subscriber_id, household_id) USING KEY (subscriber_id) AS (
    SELECT DISTINCT subscriber_id, subscriber_id FROM base
    UNION ALL
    SELECT links.b, min(changed.household_id)
    FROM smallest changed
    JOIN links ON links.a = changed.subscriber_id
    JOIN recurring.smallest known ON known.subscriber_id = links.b
    WHERE changed.household_id < known.household_id
    GROUP BY links.b
)
SELECT
    market, subscriber_id, household_id,
    count(*) OVER household AS household_lines,
    bool_or(market = 'FIXED') OVER household AND bool_or(market = 'POSTPAID') OVER household
        AS is_convergent
FROM base
JOIN smallest USING (subscriber_id)
WINDOW household AS (PARTITION BY household_id)
