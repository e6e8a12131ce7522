-- Purchases of each recommended offer in the week from its batch on.
WITH ranked AS (
    SELECT
        batch_dt, subscriber_id,
        row_number() OVER (
            PARTITION BY batch_dt, subscriber_id ORDER BY max(score) DESC, offer_id
        )::INT AS offer_rank,
        offer_id,
        max(score) AS score
    FROM offer_scores
    WHERE subscriber_id IS NOT NULL AND offer_id IS NOT NULL AND score IS NOT NULL
    GROUP BY batch_dt, subscriber_id, offer_id
    QUALIFY offer_rank <= 3
),
topups AS (
    SELECT DISTINCT *, ts::DATE AS dt FROM recharges
),
followed AS (
    SELECT batch_dt, r.subscriber_id, r.offer_id, offer_rank, count(dt) AS buys, sum(amount) AS paid
    FROM ranked r
    LEFT JOIN topups t
        ON t.subscriber_id = r.subscriber_id
        AND t.offer_id = r.offer_id
        AND t.dt - batch_dt BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT
    batch_dt, offer_id, offer_rank,
    count(*) AS recommended,
    count(*) FILTER (buys > 0) AS taken,
    taken / recommended AS uptake,
    coalesce(sum(paid), 0)::DECIMAL(22, 2) AS revenue
FROM followed
GROUP BY batch_dt, offer_id, offer_rank
