-- Each subscriber's recharges in three periods before the run date.
WITH aged AS (
    SELECT DISTINCT *, DATE '2024-01-31' - ts::DATE AS age
    FROM recharges
    WHERE subscriber_id IS NOT NULL AND ts < DATE '2024-01-31'
)
SELECT
    subscriber_id,
    count(*) FILTER (age <= 7) AS topups_7d,
    count(*) FILTER (age <= 28) AS topups_28d,
    count(*) FILTER (age <= 90) AS topups_90d,
    coalesce(sum(amount) FILTER (age <= 7), 0)::DECIMAL(22, 2) AS amount_7d,
    coalesce(sum(amount) FILTER (age <= 28), 0)::DECIMAL(22, 2) AS amount_28d,
    coalesce(sum(amount) FILTER (age <= 90), 0)::DECIMAL(22, 2) AS amount_90d,
    max(ts)::DATE AS last_topup_dt,
    min(age)::INT AS days_since
FROM aged
GROUP BY subscriber_id
