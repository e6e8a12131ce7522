-- Each lake table's last day up to the run date.
WITH dated (table_name, day) AS (
    SELECT 'subscriber_snapshots', dt FROM subscriber_snapshots
    UNION ALL SELECT 'published_view', data_dt FROM published_view
    UNION ALL SELECT 'offer_scores', batch_dt FROM offer_scores
    UNION ALL SELECT 'recharges', ts::DATE FROM recharges
    UNION ALL SELECT 'account_events', ts::DATE FROM account_events
    UNION ALL SELECT 'mail_events', ts::DATE FROM mail_events
    UNION ALL SELECT 'response_history', ts::DATE FROM response_history
    UNION ALL SELECT 'model_scores', scored_at::DATE FROM model_scores
    UNION ALL SELECT 'rate_plans', valid_from FROM rate_plans
    UNION ALL SELECT 'feed_loads', loaded_at::DATE FROM feed_loads
    UNION ALL SELECT 'freshness_checks', requested_at::DATE FROM freshness_checks
    UNION ALL SELECT 'delivery_lines', delivered_at::DATE FROM delivery_lines
),
names AS (
    SELECT unnest([
        'subscriber_snapshots', 'published_view', 'offer_scores', 'recharges', 'account_events',
        'mail_events', 'response_history', 'model_scores', 'rate_plans', 'feed_loads',
        'freshness_checks', 'delivery_lines'
    ]) AS table_name
)
SELECT
    table_name,
    count(dated.table_name) AS row_count,
    row_count - count(day) AS undated_rows,
    count(*) FILTER (day > DATE '2024-01-31') AS future_rows,
    max(day) FILTER (day <= DATE '2024-01-31') AS watermark,
    (DATE '2024-01-31' - watermark)::INT AS days_behind
FROM names
LEFT JOIN dated USING (table_name)
GROUP BY table_name
