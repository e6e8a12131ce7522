-- The population stability index of each week's score bands against the week before.
WITH banded AS (
    SELECT DISTINCT
        score_id,
        date_trunc('week', scored_at)::DATE AS week_start,
        least(greatest(floor(score * 10), 0), 9) AS band
    FROM model_scores
    WHERE score IS NOT NULL AND scored_at IS NOT NULL
),
bands AS (
    SELECT week_start, count(*) AS scores, unnest(range(10)) AS band
    FROM banded
    GROUP BY week_start
),
shares AS (
    SELECT week_start, scores, band, (count(score_id) + 1) / (scores + 10) AS share
    FROM bands
    LEFT JOIN banded USING (week_start, band)
    GROUP BY week_start, scores, band
)
SELECT
    this.week_start,
    this.scores,
    round(sum((this.share - earlier.share) * ln(this.share / earlier.share)), 6) AS stability_index
FROM shares this
LEFT JOIN shares earlier ON earlier.week_start = this.week_start - 7 AND earlier.band = this.band
GROUP BY ALL
