-- Subscribers who have unsubscribed, whose last mail bounced, or who had two mails this week.
WITH mail AS (
    SELECT DISTINCT * REPLACE (nullif(upper(trim(kind, ' ')), '') AS kind) FROM mail_events
),
subscribers AS (
    SELECT
        subscriber_id,
        bool_or(kind = 'UNSUBSCRIBE') AS unsubscribed,
        last(kind ORDER BY ts, kind = 'BOUNCE')
            FILTER (kind IN ('OPEN', 'CLICK', 'BOUNCE')) AS last_sign,
        count(*) FILTER (kind = 'SENT' AND ts >= DATE '2024-01-24') AS sends_7d
    FROM mail
    WHERE subscriber_id IS NOT NULL AND ts < DATE '2024-01-31'
    GROUP BY subscriber_id
)
SELECT
    subscriber_id,
    CASE
        WHEN unsubscribed THEN 'UNSUBSCRIBED'
        WHEN last_sign = 'BOUNCE' THEN 'BOUNCING'
        WHEN sends_7d >= 2 THEN 'MAILED_ENOUGH'
    END AS reason,
    sends_7d
FROM subscribers
WHERE reason IS NOT NULL
