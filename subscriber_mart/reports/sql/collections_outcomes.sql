-- Changes in balance in the two weeks after collections contacts, by outcome code.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
contacts AS (
    SELECT DISTINCT *, if(feed = 'collections', 'FIXED', 'POSTPAID') AS market, ts::DATE AS day
    FROM response_history
    WHERE feed IN ('collections', 'collections_postpaid')
        AND subscriber_id IS NOT NULL
        AND ts IS NOT NULL
),
followed AS (
    SELECT feed, nullif(upper(trim(code, ' ')), '') AS code, (
        SELECT balance FROM staged s
        WHERE s.market = c.market
            AND s.subscriber_id = c.subscriber_id
            AND dt - day BETWEEN 1 AND 14
        ORDER BY dt DESC LIMIT 1
    ) - (
        SELECT balance FROM staged s
        WHERE s.market = c.market AND s.subscriber_id = c.subscriber_id AND dt <= day
        ORDER BY dt DESC LIMIT 1
    ) AS change
    FROM contacts c
)
SELECT
    feed,
    code,
    count(*) AS responses,
    count(change) AS measured,
    count(*) FILTER (change < 0) AS reduced,
    coalesce(sum(change), 0)::DECIMAL(23, 2) AS balance_change
FROM followed
GROUP BY feed, code
