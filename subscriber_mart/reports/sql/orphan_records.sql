-- Per table, the rows whose subscriber is missing or in no snapshot.
WITH facts (table_name, subscriber_id) AS (
    SELECT 'recharges', subscriber_id FROM recharges
    UNION ALL SELECT 'account_events', subscriber_id FROM account_events
    UNION ALL SELECT 'mail_events', subscriber_id FROM mail_events
    UNION ALL SELECT 'response_history', subscriber_id FROM response_history
    UNION ALL SELECT 'model_scores', subscriber_id FROM model_scores
    UNION ALL SELECT 'offer_scores', subscriber_id FROM offer_scores
),
judged AS (
    SELECT *, NOT EXISTS (
        FROM subscriber_snapshots s WHERE s.subscriber_id = facts.subscriber_id
    ) AS unknown
    FROM facts
),
names AS (
    SELECT unnest([
        'recharges', 'account_events', 'mail_events', 'response_history', 'model_scores',
        'offer_scores'
    ]) AS table_name
)
SELECT
    table_name,
    count(unknown) AS row_count,
    row_count - count(subscriber_id) AS keyless_rows,
    count(subscriber_id) FILTER (unknown) AS orphan_rows,
    count(DISTINCT subscriber_id) FILTER (unknown) AS orphan_subscribers
FROM names
LEFT JOIN judged USING (table_name)
GROUP BY table_name
