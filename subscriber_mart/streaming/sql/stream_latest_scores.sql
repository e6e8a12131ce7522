-- Each subscriber's latest score.
SELECT subscriber_id, score_id, score, scored_at
FROM model_scores
WHERE subscriber_id IS NOT NULL AND score IS NOT NULL AND scored_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY scored_at DESC, score_id DESC) = 1
