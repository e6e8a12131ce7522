-- Opens, clicks, bounces and the last of them per line and campaign.
WITH mail AS (
    SELECT DISTINCT * REPLACE (nullif(upper(trim(kind, ' ')), '') AS kind) FROM mail_events
)
SELECT
    market, subscriber_id, campaign_id,
    count(*) FILTER (kind = 'OPEN') AS open_count,
    count(*) FILTER (kind = 'CLICK') AS click_count,
    count(*) FILTER (kind = 'BOUNCE') AS bounce_count,
    max(ts) AS last_event_at,
    last(kind ORDER BY ts, event_id) AS last_kind
FROM mail
WHERE kind IN ('OPEN', 'CLICK', 'BOUNCE') AND subscriber_id IS NOT NULL AND ts < DATE '2024-01-31'
GROUP BY ALL
