-- The lake's own postpaid totals by day, if its last day is not published yet.
WITH postpaid AS (
    SELECT *, max(dt) OVER () AS src FROM subscriber_snapshots WHERE market = 'POSTPAID'
)
SELECT
    dt,
    'postpaid_' || src AS extract_name,
    count(*) AS row_count,
    count(DISTINCT subscriber_id) AS subscribers,
    coalesce(sum(balance), 0)::DECIMAL(22, 2) AS total_balance,
    coalesce(sum(length(remark)), 0)::BIGINT AS remark_chars
FROM postpaid
WHERE NOT EXISTS (FROM published_view p WHERE p.market = 'POSTPAID' AND p.data_dt >= src)
GROUP BY dt, src
