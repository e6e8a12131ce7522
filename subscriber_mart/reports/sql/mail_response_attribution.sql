-- Each response with the last click, or else open, of the 168 hours up to it.
WITH mail AS (
    SELECT DISTINCT * REPLACE (nullif(upper(trim(kind, ' ')), '') AS kind) FROM mail_events
)
SELECT
    feed, response_id, r.subscriber_id, r.campaign_id,
    coalesce(kind, 'NONE') AS touch, event_id, m.ts AS touched_at
FROM response_history r
LEFT JOIN mail m
    ON m.subscriber_id = r.subscriber_id
    AND m.campaign_id = r.campaign_id
    AND kind IN ('CLICK', 'OPEN')
    AND m.ts BETWEEN r.ts - INTERVAL 168 HOURS AND r.ts
QUALIFY row_number() OVER (
    PARTITION BY feed, response_id ORDER BY kind = 'CLICK' DESC, m.ts DESC, event_id DESC
) = 1
