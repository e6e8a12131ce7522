-- January's churn by the band of each line's score at the end of December.
WITH staged AS (
    SELECT * REPLACE (nullif(upper(trim(status, ' ')), '') AS status)
    FROM subscriber_snapshots
    WHERE subscriber_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, subscriber_id, dt ORDER BY row_id DESC) = 1
),
december AS (
    SELECT *
    FROM staged
    WHERE (market, dt) IN (
        SELECT (market, max(dt))
        FROM subscriber_snapshots
        WHERE dt <= DATE '2023-12-31'
        GROUP BY market
    )
),
january AS (
    SELECT *
    FROM staged
    WHERE (market, dt) IN (
        SELECT (market, max(dt))
        FROM subscriber_snapshots
        WHERE dt <= DATE '2024-01-31'
        GROUP BY market
    )
),
bands AS (
    SELECT subscriber_id, least(greatest(floor(score * 10), 0), 9)::INT AS band
    FROM model_scores
    WHERE score IS NOT NULL AND scored_at < DATE '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY subscriber_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
population AS (
    SELECT market, band, january.dt IS NULL AS gone
    FROM december
    LEFT JOIN january USING (market, subscriber_id)
    LEFT JOIN bands USING (subscriber_id)
),
markets AS (
    SELECT market, count(*) FILTER (gone) / count(*) AS market_rate FROM population GROUP BY market
)
SELECT
    market,
    band,
    count(*) AS subscribers,
    count(*) FILTER (gone) AS churned,
    churned / subscribers AS churn_rate,
    churn_rate / nullif(market_rate, 0) AS lift
FROM population
JOIN markets USING (market)
GROUP BY market, band, market_rate
