-- Every line and day with its latest score of that day or the 30 before.
WITH present AS (
    SELECT DISTINCT market, subscriber_id, dt
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
)
SELECT market, p.subscriber_id, dt, score_id, score, (dt - scored_at::DATE)::INT AS age_days
FROM present p
LEFT JOIN model_scores m
    ON m.subscriber_id = p.subscriber_id
    AND score IS NOT NULL
    AND dt - scored_at::DATE BETWEEN 0 AND 30
QUALIFY row_number() OVER (
    PARTITION BY market, p.subscriber_id, dt ORDER BY scored_at DESC, score_id DESC
) = 1
