-- Each batch's three best offers for the subscribers of the prepaid snapshot of its day.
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
prepaid AS (
    SELECT subscriber_id, dt FROM subscriber_snapshots WHERE market = 'PREPAID'
),
served AS (
    SELECT *, (SELECT max(p.dt) FROM prepaid p WHERE p.dt <= batch_dt) AS dt FROM ranked
)
SELECT batch_dt, subscriber_id, offer_rank, offer_id, score
FROM served
SEMI JOIN prepaid USING (subscriber_id, dt)
