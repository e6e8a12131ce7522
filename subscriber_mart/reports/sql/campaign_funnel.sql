-- Each mail campaign's subscribers through send, open and click, step by step.
WITH mail AS (
    SELECT DISTINCT * REPLACE (nullif(upper(trim(kind, ' ')), '') AS kind) FROM mail_events
),
sends AS (
    SELECT market, campaign_id, subscriber_id, min(ts) AS sent_at
    FROM mail
    WHERE kind = 'SENT' AND subscriber_id IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL
),
opens AS (
    SELECT market, campaign_id, subscriber_id, min(ts) AS opened_at
    FROM mail
    JOIN sends USING (market, campaign_id, subscriber_id)
    WHERE kind = 'OPEN' AND ts >= sent_at
    GROUP BY ALL
),
clicks AS (
    SELECT market, campaign_id, subscriber_id, min(ts) AS clicked_at
    FROM mail
    JOIN opens USING (market, campaign_id, subscriber_id)
    WHERE kind = 'CLICK' AND ts >= opened_at
    GROUP BY ALL
),
bounces AS (
    SELECT market, campaign_id, subscriber_id, min(ts) AS bounced_at
    FROM mail
    JOIN sends USING (market, campaign_id, subscriber_id)
    WHERE kind = 'BOUNCE' AND ts >= sent_at
    GROUP BY ALL
)
SELECT
    market,
    campaign_id,
    count(*) AS sent,
    count(opened_at) AS opened,
    count(clicked_at) AS clicked,
    count(bounced_at) AS bounced,
    clicked / sent AS click_rate
FROM sends
LEFT JOIN opens USING (market, campaign_id, subscriber_id)
LEFT JOIN clicks USING (market, campaign_id, subscriber_id)
LEFT JOIN bounces USING (market, campaign_id, subscriber_id)
GROUP BY market, campaign_id
