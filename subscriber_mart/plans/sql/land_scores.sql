-- The valid lines of every delivery of the score files.
WITH file_lines AS (
    SELECT *
    FROM delivery_lines
    WHERE regexp_full_match(uri, 'store://[^/]+/scores/scores_\d{8}\.jsonl')
        AND try_strptime(uri[-14:-7], '%Y%m%d') IS NOT NULL
),
objects AS (
    SELECT uri, TRY_CAST(line_text AS JSON) AS sent FROM file_lines
),
landed AS (
    SELECT
        uri,
        TRY_CAST(regexp_extract(sent -> 'subscriber_id', '^-?\d+$') AS BIGINT) AS subscriber_id,
        TRY_CAST(regexp_extract(sent -> 'score_id', '^-?\d+$') AS BIGINT) AS score_id,
        TRY_CAST(regexp_extract(sent -> 'score', '^-?[\d.]+$') AS DECIMAL(3, 2)) AS score,
        try_strptime(sent ->> 'scored_at', '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ AS scored_at
    FROM objects
    WHERE subscriber_id IS NOT NULL
        AND score_id IS NOT NULL
        AND scored_at IS NOT NULL
        AND (score IS NULL) = ((sent ->> 'score') IS NULL)
)
SELECT * FROM landed
