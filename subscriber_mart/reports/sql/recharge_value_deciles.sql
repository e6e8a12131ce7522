-- Subscribers ranked by the value of their recharges in 90 days.
WITH topups AS (
    SELECT DISTINCT *, ts::DATE AS dt FROM recharges
),
valued AS (
    SELECT subscriber_id, sum(amount)::DECIMAL(22, 2) AS amount_90d
    FROM topups
    WHERE subscriber_id IS NOT NULL AND dt BETWEEN DATE '2023-11-02' AND DATE '2024-01-30'
    GROUP BY subscriber_id
    HAVING amount_90d > 0
)
SELECT
    *,
    rank() OVER best_first AS value_rank,
    (1 + 10 * (rank() OVER best_first - 1) // count(*) OVER ())::INT AS decile,
    (sum(amount_90d) OVER best_first)::DOUBLE / (sum(amount_90d) OVER ())::DOUBLE
        AS cumulative_share
FROM valued
WINDOW best_first AS (ORDER BY amount_90d DESC)
